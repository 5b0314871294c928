"""Ordinary least squares regression in a single distributed pass."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

# Singular values of the feature correlation matrix below this relative cutoff are rounding noise.
COLLINEARITY_TOLERANCE = 1e-9


class LinearFit(NamedTuple):
    """A fitted linear model. If rank-deficient, it is the minimum-norm fit and ``is_unique`` is false."""

    intercept: float
    weights: dict[str, float]
    is_unique: bool

    def predict(self) -> Column:
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def fit_linear(df: DataFrame, features: Sequence[str], target: str) -> LinearFit:
    """Regress ``target`` on ``features`` with an intercept. These columns must not contain nulls.

    Spark aggregates the sums of all columns and their pairwise products; only that single row is
    collected to solve on the driver. Unlike ``LinearRegression``, this reports whether the solution
    is unique and accepts empty input.
    """
    columns = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    stats = df.agg(
        count("*").alias("rows"),
        array(*[F.sum(name) for name in columns]).alias("sums"),
        array(
            *[F.sum(col(columns[i]) * col(columns[j])) for i, j in index_pairs]
        ).alias("products"),
        array(*[F.min(name) < F.max(name) for name in features]).alias("varies"),
    ).first()
    if not stats.rows:
        return LinearFit(0.0, dict.fromkeys(features, 0.0), is_unique=False)

    means = np.array(stats.sums) / stats.rows
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), product_sum in zip(index_pairs, stats.products):
        covariance[i, j] = covariance[j, i] = (
            product_sum / stats.rows - means[i] * means[j]
        )
    variance = np.diag(covariance)[:-1]
    stddev = np.sqrt(
        np.where(np.logical_and(stats.varies, variance > 0), variance, np.inf)
    )
    correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
    scaled_weights, _, rank, _ = np.linalg.lstsq(
        correlation, covariance[:-1, -1] / stddev, COLLINEARITY_TOLERANCE
    )
    weights = scaled_weights / stddev
    intercept = float(means[-1] - weights @ means[:-1])
    return LinearFit(
        intercept, dict(zip(features, weights.tolist())), bool(rank == len(features))
    )
