"""Test domain posteriors and fitted sampling rates. Synthetic languages use disjoint alphabets."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hourlake.llm.domains import DomainClassifier, document_key, fit_domain_classifier
from hourlake.llm.mixing import fit_mixture
from hourlake.llm.queries import LANGUAGE_WEIGHTS, sampling_rates
from tests.builders import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_words,
    with_extra_columns,
    make_docs_with_ids,
)

DOMAIN_ALPHABETS = {"a": "abc", "b": "def", "c": "ghi"}


def make_domain_text(domain: str, seed: int, n_words: int = 40) -> str:
    return " ".join(
        word[:3] for word in random_words(seed, n_words, DOMAIN_ALPHABETS[domain])
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (make_domain_text(domain, n), domain)
        for domain in DOMAIN_ALPHABETS
        for n in range(20)
    ]
    rows += [(None, "a"), ("", "unseen"), ("abc", None)]
    return fit_domain_classifier(frame(spark, "text string, domain string", rows))


class StubPosteriorModel(DomainClassifier):
    """Stub classifier that reads token counts and posteriors from the input columns."""

    def posteriors(self, docs):
        keyed = docs.withColumns({"document": document_key(), "n_rows": lit(1)})
        return keyed.drop("doc_id", "text")


def fit_soft_mixture(spark, weights, **options):
    """Return the fitted mixture, the domain-by-document token matrix and the sampling rates."""
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 300)
    posteriors = rng.dirichlet([1.5, 0.6, 0.3], 300)
    rows = [(n, "", int(token_counts[n]), posteriors[n].tolist()) for n in range(300)]
    docs = frame(
        spark, "doc_id long, text string, n_tokens long, posterior array<double>", rows
    )
    mixture = fit_mixture(
        docs, StubPosteriorModel(tuple(DOMAIN_ALPHABETS), (), docs), weights, **options
    )
    rates = [
        row.rate
        for row in collect_sorted(mixture.rates.select("document.doc_id", "rate"))
    ]
    return mixture, token_counts * posteriors.T, np.array(rates)


def test_posteriors_reflect_domain_proportions(spark, classifier):
    mixed_text = f"{make_domain_text('a', 52)} {make_domain_text('b', 52)}"
    docs = documents(
        spark,
        [
            make_domain_text("a", 50),
            make_domain_text("c", 51, 200_000),
            mixed_text,
            "zzz",
        ],
    )
    actual = collect_sorted(
        classifier.posteriors(docs).select("document.doc_id", "posterior")
    )
    assert classifier.domains == ("a", "b", "c")
    expected = [[1, 0, 0], [0, 0, 1], [0.5, 0.5, 0], [1 / 3] * 3]
    assert np.array([row.posterior for row in actual]) == pytest.approx(
        np.array(expected), abs=0.01
    )


def test_feasible_targets_are_met_when_rates_hit_both_bounds(spark):
    weights = {"a": 4, "b": 3, "c": 3}
    mixture, domain_tokens, rates = fit_soft_mixture(
        spark, weights, total_tokens=70_000, max_rate=3
    )
    assert mixture.converged and 0 <= rates.min() < 0.001 and rates.max() == 3
    assert domain_tokens @ rates == pytest.approx([28_000, 21_000, 21_000], rel=1e-3)
    assert domain_tokens @ rates == pytest.approx(list(mixture.expected.values()))


def test_infeasible_targets_converge_to_least_squares_optimum(spark):
    mixture, domain_tokens, rates = fit_soft_mixture(
        spark, {"c": 1}, total_tokens=50_000, max_rate=2
    )
    targets = np.array([0, 0, 50_000])
    posteriors = domain_tokens / domain_tokens.sum(axis=0)
    inverse, ref_rates = np.linalg.inv(domain_tokens @ posteriors.T), np.ones(300)
    for _ in range(20_000):
        ref_rates = np.clip(
            ref_rates - posteriors.T @ inverse @ (domain_tokens @ ref_rates - targets),
            0,
            2,
        )
    residual, ref_residual = (
        domain_tokens @ solution - targets for solution in (rates, ref_rates)
    )
    assert residual @ inverse @ residual == pytest.approx(
        ref_residual @ inverse @ ref_residual, rel=1e-4
    )
    assert mixture.expected["c"] < mixture.wanted["c"]


def test_resampling_meets_target_shares_regardless_of_partitioning(spark, classifier):
    domains = "a" * 2400 + "b" * 450 + "c" * 150
    docs = documents(
        spark, [make_domain_text(domain, n) for n, domain in enumerate(domains)]
    )
    mixture = fit_mixture(docs, classifier, {"a": 2, "b": 1, "c": 1, "unknown": 5})
    sampled_ids = [row.doc_id for row in collect_sorted(mixture.resample(docs))]
    expected_counts = {"a": 1500, "b": 750, "c": 750}
    assert Counter(domains[n] for n in sampled_ids) == pytest.approx(
        expected_counts, rel=0.05
    )
    assert sampled_ids == [
        row.doc_id for row in collect_sorted(mixture.resample(docs.repartition(3)))
    ]
    assert sampled_ids != [
        row.doc_id for row in collect_sorted(mixture.resample(docs, seed=1))
    ]

    capped_mixture = fit_mixture(docs, classifier, {"a": 2, "c": 1}, max_rate=1)
    assert capped_mixture.expected == pytest.approx(
        {"a": 12_000, "b": 0, "c": 6000}, abs=1
    )


@pytest.mark.usefixtures("any_ansi_mode")
def test_duplicate_and_null_id_rows_count_per_occurrence(spark, classifier):
    a = make_domain_text("a", 1)
    b = make_domain_text("b", 2)
    base_docs = make_docs_with_ids(
        spark, [(1, a), (1, a), (1, b), (None, a), (None, b), (2, None), (3, " ")]
    )
    docs = with_extra_columns(
        base_docs, "document", "copy", "rate", "copies", "words", "feature"
    )
    resampled = fit_mixture(
        docs, classifier, {"a": 3, "b": 4}, total_tokens=280
    ).resample(docs)
    assert resampled.columns == docs.columns
    row_counts = Counter(row[:2] for row in resampled.collect())
    assert row_counts == {(1, a): 2, (1, b): 2, (None, a): 1, (None, b): 2}


def test_skips_reweighting_without_labels_or_documents(spark, classifier):
    untrained = fit_domain_classifier(frame(spark, "text string, domain string", []))
    docs = documents(spark, EDGE_CASE_TEXTS)
    resampled = fit_mixture(docs, untrained, {"a": 1}).resample(docs)
    assert [row.text for row in collect_sorted(resampled)] == EDGE_CASE_TEXTS[4:]
    assert fit_mixture(docs.limit(0), classifier, {"a": 1}).rates.isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        fit_mixture(docs, classifier, {"a": -1})


def test_sample_meets_targets_by_ground_truth_language(spark, sample_dir, sample):
    rows_with_docs = list(
        zip(collect_sorted(sampling_rates(spark, sample_dir)), sample, strict=True)
    )
    held_out = [(row, doc) for row, doc in rows_with_docs if doc.quality != 1]
    is_correct = [dict(row.memberships)[doc.lang] > 0.5 for row, doc in held_out]
    assert np.mean(is_correct) > 0.95
    total_tokens = sum(row.n_tokens for row, _ in rows_with_docs)
    for language, weight in LANGUAGE_WEIGHTS.items():
        tokens = sum(
            row.rate * row.n_tokens
            for row, doc in rows_with_docs
            if doc.lang == language
        )
        assert tokens / total_tokens == pytest.approx(weight, abs=0.015)
