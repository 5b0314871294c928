"""Resample a corpus to target domain weights using soft domain assignments.

A document with ``t`` tokens, posterior ``p`` and sampling rate ``r`` contributes an expected
``r * t * p[d]`` tokens to domain ``d``. Rates are fitted to the target totals by least squares,
using accelerated projected gradient descent from the uniform rate. Each iteration is a single
aggregation over a narrow table: rates stay distributed and only one value per domain is collected.
No Python runs on the executors.

Residuals are weighted by the inverse of the domain overlap matrix. This makes a unit step size
suitable for domains of any size, and converges in one step as long as no rate reaches a bound.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import inf, isfinite

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zip_with,
)

from hourlake.llm.columns import unique_column_name
from hourlake.llm.domains import DomainClassifier, document_key
from hourlake.llm.staging import StagingArea, save_result

# Iterations between rate checkpoints. Updates since the last checkpoint are replayed.
CHECKPOINT_INTERVAL = 8


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``rates``, with target (``wanted``) and ``expected`` tokens per domain."""

    rates: DataFrame
    wanted: dict[str, float]
    expected: dict[str, float]
    converged: bool

    def draws(self, seed: int = 0) -> DataFrame:
        """Return ``n_tokens``, ``posterior``, ``rate`` and sampled ``copies`` per ``document``.

        Sampling uses a hash of the document and ``seed``, so task retries are deterministic.
        """
        uniform = shiftrightunsigned(xxhash64("document", lit(seed)), 11) / float(
            1 << 53
        )
        return self.rates.withColumn("copies", floor(col("rate") + uniform))

    def resample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Repeat each row of the fitted ``docs`` by its sampled count, with columns unchanged."""
        key_col = unique_column_name(docs, "document")
        copies_col = unique_column_name(docs, "copy")
        sampled = (
            self.draws(seed)
            .filter("copies > 0")
            .select("document", "copies")
            .toDF(key_col, copies_col)
        )
        matched = docs.withColumn(key_col, document_key()).join(sampled, key_col)
        return matched.withColumn(
            copies_col, explode(sequence(lit(1), copies_col))
        ).drop(key_col, copies_col)


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = inf,
    tolerance: float = 1e-5,
    max_iterations: int = 100,
) -> Mixture:
    """Fit per-document sampling rates between 0 and ``max_rate`` to match domain ``weights``.

    Tokens are words. Weights are normalized over the classifier's domains, and missing weights
    default to zero. ``total_tokens`` defaults to the corpus size, reduced if a domain would
    otherwise need a rate above ``max_rate``. Infeasible targets are approximated; compare
    ``expected`` with ``wanted``. Fitting stops when the token-weighted mean change in rates over
    an iteration is below ``tolerance`` times the uniform rate.

    Rows are keyed by ``doc_id`` and ``text``, either of which may be null. Duplicate rows are
    counted each time and share one rate. Texts without words contribute no tokens and get rate 0.
    If no known domain has a weight, all other rows keep the uniform rate.
    """
    if max_rate <= 0 or any(
        weight < 0 or not isfinite(weight) for weight in weights.values()
    ):
        raise ValueError(
            "The highest rate must be positive, and weights finite and not negative"
        )
    domains = classifier.domains
    shares = np.array([weights.get(domain, 0.0) for domain in domains], float)
    shares /= shares.sum() or 1
    with StagingArea(docs.sparkSession) as staging:
        posteriors = staging.save(classifier.posteriors(docs))
        corpus_tokens, overlap = _total_tokens_and_overlap(posteriors, len(domains))
        domain_tokens = overlap.sum(axis=1)
        if total_tokens is None:
            limits = (
                max_rate * available / w
                for available, w in zip(domain_tokens, shares)
                if w and available >= 1
            )
            total_tokens = min([corpus_tokens, *limits])
        uniform_rate = float(min(total_tokens / max(corpus_tokens, 1), max_rate))
        targets = (
            shares * total_tokens if shares.any() else uniform_rate * domain_tokens
        )
        initial_state = _state(lit(uniform_rate), lit(uniform_rate))
        descent = _Descent(posteriors.withColumn("state", initial_state), max_rate)
        inverse_overlap = np.linalg.pinv(overlap, rcond=1e-9, hermitian=True)
        totals = prev_totals = uniform_rate * domain_tokens
        converged = False
        for iteration in range(max_iterations):
            momentum = iteration / (iteration + 3)
            lookahead = totals + momentum * (totals - prev_totals)
            descent = descent.after(
                momentum, inverse_overlap @ (lookahead - targets), staging
            )
            prev_totals, (totals, token_change) = totals, descent.totals(len(domains))
            if (
                min(token_change, np.abs(totals - targets).sum())
                <= tolerance * uniform_rate * corpus_tokens
            ):
                converged = True
                break
        rate = when(col("n_tokens") > 0, col("state.rate")).otherwise(0.0)
        rates = save_result(descent.rows().withColumn("rate", rate).drop("state"))
    return Mixture(
        rates,
        dict(zip(domains, targets.tolist())),
        dict(zip(domains, totals.tolist())),
        converged,
    )


def _token_count() -> Column:
    return col("n_rows") * col("n_tokens")


def _total_tokens_and_overlap(
    posteriors: DataFrame, n_domains: int
) -> tuple[int, np.ndarray]:
    """Return the total token count and token-weighted sums of posterior products per domain pair."""
    posterior = col("posterior")
    indices = range(n_domains)
    products = (
        F.sum(_token_count() * posterior[a] * posterior[b])
        for a in indices
        for b in indices
    )
    corpus_tokens, *overlap = (
        value or 0 for value in posteriors.agg(F.sum(_token_count()), *products).first()
    )
    return corpus_tokens, np.array(overlap, float).reshape(n_domains, n_domains)


def _state(rate: Column, previous: Column) -> Column:
    return struct(rate.alias("rate"), previous.alias("previous"))


@dataclass(frozen=True)
class _Descent:
    """Gradient descent state: rows with their checkpointed rate ``state``, plus pending updates."""

    saved: DataFrame
    max_rate: float
    pending: tuple[Column, ...] = ()

    def after(
        self, momentum: float, gradient: np.ndarray, staging: StagingArea
    ) -> "_Descent":
        update = struct(
            lit(momentum).alias("momentum"),
            lit(gradient.tolist()).cast("array<double>").alias("gradient"),
        )
        if len(self.pending) < CHECKPOINT_INTERVAL:
            return _Descent(self.saved, self.max_rate, (*self.pending, update))
        return _Descent(staging.save(self.rows()), self.max_rate, (update,))

    def rows(self) -> DataFrame:
        def apply_update(state: Column, update: Column) -> Column:
            lookahead = state["rate"] + update["momentum"] * (
                state["rate"] - state["previous"]
            )
            gradient_terms = zip_with(
                "posterior", update["gradient"], lambda prob, grad: prob * grad
            )
            unclipped = aggregate(
                gradient_terms, lookahead, lambda acc, term: acc - term
            )
            projected = least(greatest(unclipped, lit(0.0)), lit(float(self.max_rate)))
            return _state(projected, state["rate"])

        if not self.pending:
            return self.saved
        return self.saved.withColumn(
            "state", aggregate(array(*self.pending), "state", apply_update)
        )

    def totals(self, n_domains: int) -> tuple[np.ndarray, float]:
        """Return expected tokens per domain and the last iteration's absolute change in tokens."""
        rate = col("state.rate")
        token_change = F.sum(_token_count() * F.abs(rate - col("state.previous")))
        expected = (
            F.sum(_token_count() * rate * col("posterior")[d]) for d in range(n_domains)
        )
        sums = [
            value or 0.0 for value in self.rows().agg(token_change, *expected).first()
        ]
        return np.array(sums[1:]), sums[0]
