"""Test token attribution against offsets from a reference tokenizer, using synthetic texts."""

from random import Random

import pytest
from tokenizers import Tokenizer

from hourlake.llm.queries import BYTE_RANKS, sentence_tokens, tokenizer_file
from hourlake.llm.token_counts import (
    LINE_PATTERN,
    SENTENCE_PATTERN,
    OverlapPolicy,
    attribute_tokens,
    join_fields,
    load_encoding,
)
from tests.builders import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    with_extra_columns,
    make_docs_with_ids,
)

SECTIONED_DOCS_SCHEMA = (
    "doc_id long, text string, sections array<struct<start: int, end: int>>"
)


@pytest.fixture(scope="module")
def encoding():
    return load_encoding(tokenizer_file(BYTE_RANKS))


@pytest.fixture(scope="module")
def offsets():
    """Return a function giving token character spans from another library with the same vocabulary."""
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def compute_expected_allocation(token_spans, sections, policy):
    allocations = [0.0] * len(sections)
    n_crossing = 0
    n_outside = 0
    for start, end in token_spans:
        overlaps = {
            i: (max(start, a), min(end, b)) for i, (a, b) in enumerate(sections)
        }
        overlaps = {
            i: (left, right) for i, (left, right) in overlaps.items() if left < right
        }
        n_crossing = n_crossing + (len(overlaps) > 1)
        n_outside = n_outside + (not overlaps)
        sizes = {i: right - left for i, (left, right) in overlaps.items()}
        if policy == OverlapPolicy.PROPORTIONAL:
            for i, size in sizes.items():
                allocations[i] += size / sum(sizes.values())
        elif overlaps:
            priority_keys = {
                "first": lambda i: -overlaps[i][0],
                "last": lambda i: overlaps[i][1],
            }
            allocations[max(overlaps, key=priority_keys.get(policy, sizes.get))] += 1
    return len(token_spans), n_crossing, n_outside, pytest.approx(allocations)


def figures(row):
    return row.n_tokens, row.n_crossing, row.n_outside, [s.tokens for s in row.sections]


@pytest.mark.parametrize("crossing", OverlapPolicy)
def test_random_sections_match_reference_allocation(spark, encoding, offsets, crossing):
    rng = Random(0)
    fragments = [
        "international",
        " don't",
        " 🙂",
        "é",
        "  ",
        "\n",
        " 2026",
        "<|endoftext|>",
        " " * 600,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(200)]
    rows = []
    for doc_id, text in enumerate(texts + EDGE_CASE_TEXTS):
        bounds = range(len(text or "") + 1)
        spans = [
            tuple(sorted(rng.choices(bounds, k=2))) for _ in range(rng.randrange(6))
        ]
        rows.append((doc_id, text, spans))
    result_df = attribute_tokens(
        frame(spark, SECTIONED_DOCS_SCHEMA, rows), encoding, "sections", crossing
    )
    for row, (_, text, spans) in zip(collect_sorted(result_df), rows, strict=True):
        assert figures(row) == compute_expected_allocation(
            offsets(text), spans, crossing
        )


def test_attributes_tokens_of_concatenated_text_to_fields(spark, encoding):
    df = frame(
        spark,
        "title string, note string, body string",
        [("inter", None, "national law")],
    )
    concatenated_df = join_fields(df, df.columns, separator="")
    assert figures(attribute_tokens(concatenated_df, encoding, "sections").first()) == (
        2,
        1,
        0,
        [0, 0, 2],
    )
    separated_df = attribute_tokens(
        join_fields(df, ["title", "body"]), encoding, "sections"
    )
    assert figures(separated_df.first()) == (4, 0, 1, [1, 2])


def test_invalid_sections_are_clipped_or_empty(spark, encoding):
    spans = [(-5, 3), (3, 99), (6, 2), (None, 4), None]
    df = frame(
        spark,
        SECTIONED_DOCS_SCHEMA,
        [(0, "one two", spans), (1, "three", None), (2, None, spans)],
    )
    results = collect_sorted(attribute_tokens(df.coalesce(1), encoding, "sections"))
    expected = [(2, 0, 0, [1, 1, 0, 0, 0]), (1, 0, 1, []), (0, 0, 0, [0] * 5)]
    assert list(map(figures, results)) == expected


@pytest.mark.parametrize("pattern", [LINE_PATTERN, SENTENCE_PATTERN])
def test_built_in_patterns_cover_edge_case_and_long_texts(
    spark, encoding, offsets, pattern
):
    texts = [
        *EDGE_CASE_TEXTS,
        "Hm... v1.2 is out!\n\n?! yes. ",
        " " * 1_100_000 + "a",
        "." * 100_000,
    ]
    results = collect_sorted(
        attribute_tokens(documents(spark, texts), encoding, pattern)
    )
    for row, text in zip(results, texts, strict=True):
        assert "".join(text[s.start : s.end] for s in row.sections) == (text or "")
        assert sum(s.tokens for s in row.sections) == row.n_tokens == len(offsets(text))


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, encoding):
    df = make_docs_with_ids(spark, [(1, "a b"), (1, "a b"), (None, "c")])
    docs_df = with_extra_columns(df, "n_tokens", "sections")
    assert [
        row.n_tokens for row in collect_sorted(attribute_tokens(docs_df, encoding))
    ] == [2, 2, 1]
    assert attribute_tokens(docs_df.limit(0), encoding).isEmpty()


def test_sample_counts_match_reference_tokenizer(spark, sample_dir, sample, offsets):
    for row, doc in zip(
        collect_sorted(sentence_tokens(spark, sample_dir)), sample, strict=True
    ):
        tokens = offsets(doc.text)
        spans = [section[:2] for section in row.sections]
        assert sum(section.tokens for section in row.sections) == len(tokens)
        if len(tokens) < 500:
            assert figures(row) == compute_expected_allocation(
                tokens, spans, OverlapPolicy.MAJORITY
            )
