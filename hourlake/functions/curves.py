"""Comfort scores from 0 to 1 along trapezoid and half-trapezoid curves."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, least, lit, try_divide, when

from hourlake.comfort import CURVES, OPTIMAL_RANGES

Slope = tuple[Column | float, Column | float]


def score(value: Column, pos_slope: Slope | None, neg_slope: Slope | None) -> Column:
    """Score ``value`` as the minimum of a rising (0 to 1) and a falling (1 to 0) slope.

    Each slope is a (start, end) pair and is ignored if it is missing or has a null bound. A
    zero-width slope is a step function that scores 1 at the threshold. Null and NaN return null.
    """
    slope_scores = []
    if pos_slope:
        start, end = (lit(bound).cast("double") for bound in pos_slope)
        slope_scores.append(_slope_fraction(value - start, end - start, value >= end))
    if neg_slope:
        start, end = (lit(bound).cast("double") for bound in neg_slope)
        slope_scores.append(_slope_fraction(end - value, end - start, value <= start))
    min_score = least(lit(1.0), *slope_scores) if slope_scores else lit(1.0)
    return when(value.isNotNull() & ~isnan(value), min_score)


def _slope_fraction(offset: Column, width: Column, is_at_peak: Column) -> Column:
    """Interpolate linearly from a slope's zero end; null if the slope does not limit the score."""
    fraction = when(offset <= 0, 0.0).otherwise(try_divide(offset, width))
    return when(width.isNotNull() & ~is_at_peak, fraction)


def built_in_score(metric: str, value: Column | None = None) -> Column:
    """Score ``value`` (by default the ``metric`` column) using the built-in profile."""
    curve = CURVES[metric]
    return score(
        col(metric) if value is None else value, curve.pos_slope, curve.neg_slope
    )


def profile_slope(metric: str, segment: str) -> tuple[Column, Column]:
    """Return a slope's start and end columns in the thresholds dimension; nulls if it has none."""
    if getattr(CURVES[metric], segment) is None:
        return lit(None).cast("int"), lit(None).cast("int")
    return col(f"{metric}_{segment}_start"), col(f"{metric}_{segment}_end")


def profile_score(metric: str) -> Column:
    """Score the ``metric`` column using the profile bounds in the same row."""
    return score(
        col(metric),
        profile_slope(metric, "pos_slope"),
        profile_slope(metric, "neg_slope"),
    )


def in_optimal_range(metric: str) -> Column:
    """Check whether the ``metric`` column is in its built-in optimal range; null for null input."""
    return col(metric).between(*OPTIMAL_RANGES[metric])
