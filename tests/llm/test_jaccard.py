"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from hourlake.llm import jaccard
from hourlake.llm.jaccard import (
    SimilarityConfig,
    SimilarPairs,
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from hourlake.llm.queries import near_copy_components
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_words,
    with_extra_columns,
    make_docs_with_ids,
)


def shingle_set(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    count = max(len(words) - width + 1, bool(words))
    return frozenset(tuple(words[i : i + width]) for i in range(count))


def brute_force_components(
    texts: dict[int, str | None], similarity: SimilarityConfig = SimilarityConfig()
):
    """Return the shingle sets, similar pairs (smaller ID first) and expected component rows."""
    shingles = {
        doc_id: shingle_set(text, similarity.width) for doc_id, text in texts.items()
    }
    links = [
        (a, b)
        for a, b in combinations(sorted(shingles), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= similarity.percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    roots = {doc_id: doc_id for doc_id in shingles}
    while unmerged_links := [(a, b) for a, b in links if roots[a] != roots[b]]:
        for a, b in unmerged_links:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return (
        shingles,
        links,
        [(doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in sorted(shingles)],
    )


def make_near_duplicate_corpus(seed: int) -> list[str | None]:
    """Generate chains of slightly edited copies, so many pairs fall near any threshold."""
    rng = Random(seed)
    passage = random_words(seed, 40)
    word_lists = [
        passage * (n % 2) + random_words(seed + n, rng.randrange(1, 90))
        for n in range(1, 13)
    ]
    for i in range(300):
        words = list(rng.choice(word_lists))
        pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[pos : pos + rng.randrange(5)] = random_words(i % 40, rng.randrange(5))
        word_lists.append(words)
    rng.shuffle(word_lists)
    texts = [rng.choice(" \n").join(words) for words in word_lists]
    return [
        *texts,
        texts[0].upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "àéî İstanbul ẞ Σίσυφος",
        "ONE",
    ]


@pytest.mark.parametrize(
    "seed, similarity",
    [
        (1, SimilarityConfig()),
        (2, SimilarityConfig(2, 60)),
        (3, SimilarityConfig(1, 100)),
    ],
)
def test_components_match_brute_force(spark, monkeypatch, seed, similarity):
    monkeypatch.setattr(jaccard, "SLICE_GROUPS", 3)
    texts = make_near_duplicate_corpus(seed)
    *_, expected = brute_force_components(dict(enumerate(texts)), similarity)
    assert (
        collect_sorted_rows(
            find_similar_components(documents(spark, texts), similarity)
        )
        == expected
    )


def test_links_are_deduplicated_and_link_counts_include_duplicates(spark):
    texts = make_near_duplicate_corpus(4)
    shingles, links, _ = brute_force_components(dict(enumerate(texts)))
    representatives = {
        n: min(m for m in shingles if shingles[m] == shingles[n]) if shingles[n] else n
        for n in shingles
    }
    pairs = find_similar_pairs(documents(spark, texts))
    assert (
        dict(collect_sorted_rows(pairs.members, "doc_id", "representative"))
        == representatives
    )
    assert collect_sorted_rows(pairs.links, "other_id", "doc_id", "jaccard") == [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in links
        if (representatives[a], representatives[b]) == (a, b)
    ]
    degrees = Counter(doc_id for link in links for doc_id in link)
    assert collect_sorted_rows(pairs.link_counts(), "doc_id", "n_links") == [
        (n, degrees[n]) for n in shingles
    ]
    assert SimilarPairs(*(df.limit(0) for df in pairs)).link_counts().isEmpty()


def test_verification_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    original_verified = jaccard._verified
    pair_counts = []

    def verified_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verified_spy)
    base = random_words(1, 150)
    passage = random_words(2, 60)
    near_duplicates = [
        [*base[: n % 150], f"edit{n}", *base[n % 150 + 1 :]] for n in range(1500)
    ]
    partial_overlaps = [passage + random_words(100 + n, 12) for n in range(1500)]
    components = find_similar_components(
        documents(spark, map(" ".join, near_duplicates + partial_overlaps))
    )
    assert [row.component_id for row in collect_sorted(components)] == [
        0
    ] * 1500 + list(range(1500, 3000))
    assert sum(pair_counts) < 5 * 1500


@pytest.mark.parametrize("own_words", [(30, 30), (11, 42)])
def test_large_clusters_with_shared_text_avoid_pairwise_comparison(
    spark, monkeypatch, own_words
):
    original_meetings = jaccard._meetings
    candidate_counts = []

    def meetings_spy(*args):
        candidates = original_meetings(*args)
        candidate_counts.append(candidates.count())
        return candidates

    monkeypatch.setattr(jaccard, "_meetings", meetings_spy)
    template, size = random_words(1, 200), 600
    originals = [
        template + random_words(2 + n, n_words) for n, n_words in enumerate(own_words)
    ]
    # Members share an ending in pairs, so each cluster has many distinct prefixes.
    texts = [
        " ".join([*original, f"ending{cluster}-{n // 2}", f"serial{n}"])
        for cluster, original in enumerate(originals)
        for n in range(size)
    ]
    components = find_similar_components(documents(spark, texts))
    assert [row.component_id for row in collect_sorted(components)] == [0] * size + [
        size
    ] * size
    assert sum(candidate_counts) < size


def test_keeps_one_row_per_component_with_edge_case_ids_and_extra_columns(spark):
    words = random_words(1, 104)
    long_doc = random_words(2, 200_000)
    rows = [
        (7, words),
        (3, words[:84]),
        (3, words[:84]),
        (9, words[21:]),
        (11, long_doc),
        (10, [*long_doc[:150_000], "changed", *long_doc[150_000:]]),
        (12, [*long_doc[:100_000], *random_words(3, 100_000)]),
        (20, random_words(4, 30)),
        (20, random_words(5, 30)),
        (21, []),
        (22, []),
        (None, words),
    ]
    docs = make_docs_with_ids(
        spark, [(doc_id, " ".join(text)) for doc_id, text in rows] + [(23, None)]
    )
    extra_columns = ("place", "component_id", "shingles", "version", "group")
    deduplicated = collect_sorted(
        drop_near_duplicates(with_extra_columns(docs, *extra_columns))
    )
    assert [row.doc_id for row in deduplicated] == [3, 9, 10, 12, 20, 21, 22, 23, None]
    assert {row[2:] for row in deduplicated} == {extra_columns}
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_sample_components_match_brute_force(spark, sample_dir, sample):
    *_, expected = brute_force_components({doc.doc_id: doc.text for doc in sample})
    assert collect_sorted_rows(near_copy_components(spark, sample_dir)) == expected
