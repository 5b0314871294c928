"""Test cross-entropy difference scoring against pure-Python models. The texts are synthetic."""

from collections import Counter
from math import log
from statistics import fmean

import pytest

from hourlake.llm import lm_scoring
from hourlake.llm.lm_scoring import fit_model_pair, score_documents
from hourlake.llm.queries import likeness_to_conversations
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_words,
    with_extra_columns,
    make_docs_with_ids,
)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def fit_reference_model(texts, vocabulary):
    """Fit a Kneser-Ney bigram model on ``texts`` and return its mean per-word loss function."""

    def bigrams(text):
        tokens = [word if word in vocabulary else "unknown" for word in words(text)]
        return list(zip(["start", *tokens], tokens))

    bigram_counts = Counter(bigram for text in texts for bigram in bigrams(text))
    discounted = {
        bigram: count - 0.75 for bigram, count in bigram_counts.items() if count > 1
    }
    context_counts = Counter()
    backoff_mass = Counter()
    for bigram, count in bigram_counts.items():
        context_counts[bigram[0]] += count
        backoff_mass[bigram[0]] += count - discounted.get(bigram, 0)
    continuation_counts = Counter(word for _, word in bigram_counts)

    def probability(context, word):
        continuation = (continuation_counts[word] + 1) / (
            len(bigram_counts) + len(vocabulary) + 1
        )
        if not context_counts[context]:
            return continuation
        return (
            discounted.get((context, word), 0) + backoff_mass[context] * continuation
        ) / context_counts[context]

    assert sum(
        probability("start", word) for word in [*vocabulary, "unknown"]
    ) == pytest.approx(1)
    return lambda text: (
        fmean(-log(probability(*b)) for b in bigrams(text)) if words(text) else None
    )


TARGET = [
    " ".join(word[:3] for word in random_words(n, 80, "abcd")) for n in range(60)
] + EDGE_CASE_TEXTS
IN_DOMAIN_TEXTS = [
    " ".join(word[:3] for word in random_words(n, 60, "abcd")) for n in range(100, 130)
]
OUT_OF_DOMAIN_TEXTS = [
    " ".join(word[:3] for word in random_words(n, 60, "cdef")) for n in range(200, 230)
]
CORPUS = [*IN_DOMAIN_TEXTS, *OUT_OF_DOMAIN_TEXTS, *EDGE_CASE_TEXTS, "aaa bbb " * 2000]


@pytest.mark.parametrize("common_share", [1e-6, 3e-4, 1.0])
def test_losses_match_reference_for_any_common_share(spark, common_share):
    word_counts = [
        Counter(word for text in texts for word in words(text))
        for texts in (TARGET, CORPUS)
    ]
    vocabulary = {
        word for counts in word_counts for word, count in counts.items() if count >= 5
    }
    target_loss = fit_reference_model(TARGET, vocabulary)
    background_loss = fit_reference_model(CORPUS, vocabulary)
    models = fit_model_pair(
        documents(spark, TARGET), documents(spark, CORPUS), 1e-6, common_share
    )
    assert models.common.num_rows <= 1 / common_share

    texts = [*CORPUS, " ".join(word[:3] for word in random_words(7, 300_000, "abcde"))]
    scored = collect_sorted(score_documents(documents(spark, texts), models))
    for row, text in zip(scored, texts, strict=True):
        assert row[1:4] == pytest.approx(
            (len(words(text)), target_loss(text), background_loss(text))
        )
    assert max(row.score for row in scored[:30]) < min(
        row.score for row in scored[30:60]
    )


def test_losses_match_reference_with_replicated_shards_and_small_batches(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    monkeypatch.setattr(lm_scoring, "WAITING_COUNTS", 5)
    docs = documents(session, CORPUS)
    models = fit_model_pair(documents(session, TARGET), docs, common_share=1.0)
    vocabulary = {word.encode() for word in models.vocabulary.words.to_pylist()}
    target_loss = fit_reference_model(TARGET, vocabulary)
    background_loss = fit_reference_model(CORPUS, vocabulary)

    monkeypatch.setattr(lm_scoring, "SHARD_BYTES", 10_000 // models.shards)
    for row, text in zip(
        collect_sorted(score_documents(docs, models)), CORPUS, strict=True
    ):
        assert row[1:4] == pytest.approx(
            (len(words(text)), target_loss(text), background_loss(text))
        )


@pytest.mark.parametrize("word_share", [0.016, 1.0])
def test_rare_words_retain_their_counts_and_bigrams(spark, word_share):
    corpus = [*CORPUS, *["five times"] * 5, *["aaa four bbb"] * 4]
    word_counts = [
        Counter(word for text in texts for word in words(text))
        for texts in (TARGET, corpus)
    ]
    vocabulary = {
        word for counts in word_counts for word, count in counts.items() if count >= 5
    }
    target_loss = fit_reference_model(TARGET, vocabulary)
    background_loss = fit_reference_model(corpus, vocabulary)
    models = fit_model_pair(
        documents(spark, TARGET), documents(spark, corpus), word_share, 3e-4
    )

    texts = [*corpus, "times never five four five times aaa"]
    scored = collect_sorted(score_documents(documents(spark, texts), models))
    for row, text in zip(scored, texts, strict=True):
        assert row[1:4] == pytest.approx(
            (len(words(text)), target_loss(text), background_loss(text))
        )
    assert (
        models.vocabulary.rare.count()
        == len(vocabulary) - len(models.vocabulary.words)
        > 0
    )


def test_word_share_limits_broadcast_vocabulary(spark):
    target = documents(spark, ["a a a a b c "] * 9)
    background = documents(spark, ["c c d a c"] * 9)
    models = fit_model_pair(target, background, word_share=0.25)
    assert models.vocabulary.words.to_pylist() == ["a", "c"]
    assert sorted(row.word for row in models.vocabulary.rare.collect()) == ["b", "d"]


def test_aggregates_duplicate_ids_and_drops_null_ids(spark):
    base_docs = make_docs_with_ids(
        spark, [(1, "a b a"), (1, "a b a"), (-2, "a b a"), (None, "a b")]
    )
    docs = with_extra_columns(
        base_docs, "score", "shard", "target", "is_target", "word", "count"
    )
    single, duplicated = collect_sorted(
        score_documents(docs, fit_model_pair(docs, docs))
    )
    assert (single.doc_id, single.n_tokens, duplicated.n_tokens) == (-2, 3, 6)
    assert single[2:] == pytest.approx(duplicated[2:]) and single.score == 0


def test_empty_corpora_produce_uniform_models(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, ["some words", None])
    models = fit_model_pair(empty_docs, empty_docs)
    assert collect_sorted(score_documents(docs, models)) == [
        (0, 2, 0, 0, 0),
        (1, 0, None, None, None),
    ]
    assert score_documents(empty_docs, models).isEmpty()


def test_high_quality_sample_documents_score_better_than_low_quality(
    spark, sample_dir, sample
):
    scored = list(
        zip(
            collect_sorted(likeness_to_conversations(spark, sample_dir)),
            sample,
            strict=True,
        )
    )
    good_scores, bad_scores = (
        [row.score for row, doc in scored if doc.quality == label] for label in (1, 0)
    )
    assert fmean(a < b for a in good_scores for b in bad_scores) > 0.85
