"""Rule-based URL filtering with a character language model fallback for unmatched URLs.

One Markov model with Witten-Bell smoothing is trained on accepted URLs and another on rejected
URLs. The models are variable-order: a long context is retained wherever it is repeated. A URL's
score is its per-character log-likelihood ratio, which is calibrated to a probability by Platt
scaling on held-out URLs.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    when,
    xxhash64,
)

from hourlake.llm.batches import with_arrow_columns
from hourlake.llm.columns import ascii_lower, null_to_empty, unique_column_name
from hourlake.llm.staging import StagingArea, save_result
from hourlake.operators.dimensions import broadcast_if_small

_BEGIN, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
HOLDOUT_MODULUS = 5
MIN_COUNT = 2
# Models with more n-grams than this are joined as a table instead of being sent to every task.
# Scores are the same either way.
MAX_SENT_GRAMS = 1_000_000


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MarkovModel:
    """Character n-gram model. ``direct`` maps each retained n-gram to the discounted probability
    of its last character given its context. ``escape`` maps each context to its backoff weight.
    """

    direct: dict[str, float]
    escape: dict[str, float]

    def log_probability(self, ngram: str) -> float:
        """Return the log probability of the last character of ``ngram`` given its context."""
        probability = _UNSEEN_CHAR_PROBABILITY
        for start in reversed(range(len(ngram))):
            probability *= self.escape.get(ngram[start:-1], 1.0)
            probability += self.direct.get(ngram[start:], 0.0)
        return log(probability)


@dataclass(frozen=True)
class UrlClassifier:
    """Two Markov models with up to ``order`` characters of context, plus calibration parameters.

    If the models are too large to send to every task, they are left empty and ``table`` holds their
    n-grams instead.
    """

    accepted: MarkovModel
    rejected: MarkovModel
    order: int
    slope: float = 1.0
    intercept: float = 0.0
    table: DataFrame | None = None

    def score(self, pages: DataFrame, url_col: str = "url") -> DataFrame:
        """Add the per-character ``log_ratio`` (positive for acceptable URLs) and ``p_allow``.

        Both are null for a null or empty URL, and for every URL if either model had no training
        data. ``p_allow`` assumes equal class priors.
        """
        accepted = self.accepted
        rejected = self.rejected
        order = self.order

        def score_batch(urls: pa.Array) -> list[pa.Array]:
            ratio_cache: dict[str, float] = {}

            def mean_log_ratio(url: str) -> float:
                padded = _BEGIN * order + url + _END
                ngrams = [padded[i : i + order + 1] for i in range(len(url) + 1)]
                for ngram in set(ngrams).difference(ratio_cache):
                    ratio_cache[ngram] = accepted.log_probability(ngram)
                    ratio_cache[ngram] -= rejected.log_probability(ngram)
                return sum(map(ratio_cache.get, ngrams)) / len(ngrams)

            is_trained = accepted.direct and rejected.direct
            scores = [
                mean_log_ratio(url) if url and is_trained else None
                for url in urls.to_pylist()
            ]
            return [pa.array(scores, pa.float64())]

        odds_against = exp(-self.slope * col("log_ratio") - self.intercept)
        if self.table is None:
            scored_df = with_arrow_columns(
                pages, [url_col], score_batch, "log_ratio double"
            )
        else:
            scored_df = _join_log_ratios(pages, url_col, self.table, order)
        return scored_df.withColumn("p_allow", 1 / (1 + odds_against))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add a ``verdict`` for each ``url`` from its matching rule, falling back to the classifier.

    If no ``classifier`` is given, one is trained on the URLs that match a rule. URLs it cannot
    score, such as nulls, are allowed. Rows are never dropped or duplicated, and are not shuffled if
    the models have at most ``MAX_SENT_GRAMS`` n-grams. Adds the columns of :func:`apply_rules` and
    :meth:`UrlClassifier.score`, replacing any existing columns with the same names.
    """
    labelled_df = apply_rules(pages, rules)
    if classifier is None:
        classifier = fit_url_classifier(
            labelled_df.withColumn("accepted", col("verdict") == "allow")
        )
    prediction = when(col("p_allow") < min_probability, "block").otherwise("allow")
    return classifier.score(labelled_df).withColumn(
        "verdict", coalesce("verdict", prediction)
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host follows the first ``://`` and is ASCII-lowercased. The path excludes the query and
    fragment. Both are empty for a null URL or one without ``://``. Block rules win ties on length.
    The rules are inlined in the query plan, so there should be no more than a few hundred.
    """
    url_pattern = r"://([^/?#]*)([^?#]*)"
    host, path = (
        regexp_extract(null_to_empty("url"), url_pattern, group) for group in (1, 2)
    )

    def matches(rule: UrlRule) -> Column:
        in_domain = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
        return in_domain & col("path").startswith(rule.path)

    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    null_string = lit(None).cast("string")
    match_cols = {
        "rule": coalesce(
            *(when(matches(r), r.host + r.path) for r in ranked_rules), null_string
        ),
        "verdict": coalesce(
            *(when(matches(r), r.verdict) for r in ranked_rules), null_string
        ),
    }
    return pages.withColumns({"host": ascii_lower(host), "path": path}).withColumns(
        match_cols
    )


def fit_url_classifier(
    labelled_df: DataFrame, order: int = 4, min_share: float = 0
) -> UrlClassifier:
    """Train a classifier on all rows with a non-empty ``url`` and a non-null ``accepted`` label.

    A fifth of the URLs, selected by hash, is held out for calibration. By default, a model retains
    every n-gram that occurs at least ``MIN_COUNT`` times, regardless of input size. For a smaller,
    coarser model of at most ``(order + 1) / min_share`` n-grams, set ``min_share`` to the minimum
    n-gram count as a fraction of that model's training characters.
    """
    examples = labelled_df.select("url", "accepted").filter(
        "url != '' AND accepted IS NOT NULL"
    )
    is_holdout = pmod(xxhash64("url"), lit(HOLDOUT_MODULUS)) == 0
    models = {label: MarkovModel({}, {}) for label in (True, False)}
    ngrams = _frequent_ngrams(examples.filter(~is_holdout), order, min_share)
    table = None
    model_sizes = dict(ngrams.groupBy("accepted").count().collect())
    if sum(model_sizes.values()) <= MAX_SENT_GRAMS:
        for label, ngram, direct in zip(
            *ngrams.toArrow().sort_by("gram").to_pydict().values()
        ):
            models[label].direct[ngram] = direct
            models[label].escape[ngram[:-1]] = (
                models[label].escape.get(ngram[:-1], 1.0) - direct
            )
    elif len(model_sizes) == len(models):
        table = ngrams
    classifier = UrlClassifier(models[True], models[False], order, table=table)
    holdout_df = classifier.score(examples.filter(is_holdout))
    # Log ratios lie within a few tens of nats, so rounding bounds the size of the histogram.
    histogram = holdout_df.groupBy(
        F.round("log_ratio", 3).alias("ratio"), "accepted"
    ).count()
    coefs = _fit_platt_scaling(
        np.array(sorted(histogram.dropna().collect()), float).reshape(-1, 3)
    )
    return replace(classifier, slope=coefs[0], intercept=coefs[1])


def _explode_char_ngrams(order: int) -> Column:
    """Explode ``url`` into n-grams of length ``order + 1``, one per character and end marker."""
    padded = concat(lit(_BEGIN * order), "url", lit(_END))
    windows = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    return explode(windows).alias("window")


def _join_log_ratios(
    pages: DataFrame, url_col: str, ngrams: DataFrame, order: int
) -> DataFrame:
    """Add ``log_ratio`` by joining the n-gram table, scoring each distinct character window once."""
    urls = pages.select(col(url_col).alias("url")).filter("url != ''").distinct()
    windows = urls.select("url", _explode_char_ngrams(order))
    labels = explode(lit([True, False])).alias("accepted")
    probabilities = windows.select("window").distinct().select("window", labels)
    probabilities = probabilities.withColumn("p", lit(_UNSEEN_CHAR_PROBABILITY))
    for size in range(1, order + 2):
        current_ngrams = ngrams.filter(length("gram") == size)
        context = left("gram", lit(size - 1))
        context_mass = current_ngrams.groupBy("accepted", context.alias("context")).agg(
            expr("sum(direct) used")
        )
        probabilities = (
            probabilities.withColumn("gram", right("window", lit(size)))
            .withColumn("context", context)
            .join(broadcast_if_small(current_ngrams), ["accepted", "gram"], "left")
            .join(broadcast_if_small(context_mass), ["accepted", "context"], "left")
            .selectExpr(
                "window", "accepted", "p * (1 - nvl(used, 0)) + nvl(direct, 0) AS p"
            )
        )
    log_ratios = probabilities.groupBy("window").agg(
        expr("sum(if(accepted, ln(p), -ln(p))) AS ratio")
    )
    join_key = unique_column_name(pages, "address")
    per_url = windows.join(log_ratios, "window").groupBy(col("url").alias(join_key))
    scores = per_url.agg(avg("ratio").alias("log_ratio"))
    return (
        pages.drop("log_ratio")
        .join(scores, col(url_col) == col(join_key), "left")
        .drop(join_key)
    )


def _frequent_ngrams(examples: DataFrame, order: int, min_share: float) -> DataFrame:
    """Return the label, text and discounted probability of n-grams that meet the count threshold."""
    windows = examples.select("accepted", _explode_char_ngrams(order))
    suffixes = array(*(right("window", lit(size)) for size in range(1, order + 2)))
    with StagingArea(examples.sparkSession) as staging:
        ngram_counts = staging.save(
            windows.groupBy("accepted", "window")
            .count()
            .select("accepted", explode(suffixes).alias("gram"), "count")
            .groupBy("accepted", "gram")
            .agg(F.sum("count").alias("seen"))
        )
        totals = dict(
            ngram_counts.filter(length("gram") == 1)
            .groupBy("accepted")
            .sum("seen")
            .collect()
        )
        total_chars = when(col("accepted"), totals.get(True, 0)).otherwise(
            totals.get(False, 0)
        )
        # A context has one row per distinct next character, so window partitions stay small.
        context_window = Window.partitionBy(
            "accepted", left("gram", length("gram") - 1)
        )
        direct = col("seen") / F.sum(col("seen") + 1).over(context_window)
        is_frequent = col("seen") >= greatest(min_share * total_chars, lit(MIN_COUNT))
        return save_result(
            ngram_counts.withColumn("direct", direct).filter(is_frequent).drop("seen")
        )


def _fit_platt_scaling(histogram: np.ndarray) -> tuple[float, float]:
    """Fit the Platt slope and intercept to (score, label, count) rows with balanced class weights.

    Returns the identity transform if either class is missing or the fitted slope is not positive.
    """
    score = histogram[:, 0]
    is_accepted = histogram[:, 1] > 0
    count = histogram[:, 2]
    n_accepted = count[is_accepted].sum()
    n_rejected = count[~is_accepted].sum()
    if not n_accepted or not n_rejected:
        return 1.0, 0.0
    weight = count / np.where(is_accepted, n_accepted, n_rejected)
    # Label smoothing keeps the slope finite when the classes are perfectly separable.
    target = np.where(
        is_accepted, (n_accepted + 1) / (n_accepted + 2), 1 / (n_rejected + 2)
    )
    features = np.column_stack((score, np.ones(len(score))))
    coefs = np.zeros(2)
    for _ in range(200):
        fitted = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T * (weight * fitted * (1 - fitted)) @ features
        coefs += (
            0.5 * np.linalg.pinv(hessian) @ features.T @ (weight * (target - fitted))
        )
    return tuple(coefs.tolist()) if coefs[0] > 0 else (1.0, 0.0)
