"""Scores for the seven comfort KPIs. There is no combined score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from hourlake.comfort import METRICS, PRESSURE_DELTA
from hourlake.functions.curves import (
    built_in_score,
    profile_score,
    profile_slope,
    score,
)
from hourlake.functions.reshape import stack_columns, posexplode_columns, with_names
from hourlake.operators.dimensions import broadcast_if_small, join_site_profiles
from hourlake.operators.facts import with_pressure_delta
from hourlake.operators.series import CLOCK_COLUMN, change_over, merge_hours


def metric_hours(history: DataFrame) -> DataFrame:
    """Return one row per site and hour, with a column for each of the seven metrics."""
    return with_pressure_delta(merge_hours(history), order=[CLOCK_COLUMN])


def with_scores(hourly_df: DataFrame) -> DataFrame:
    """Add ``<metric>_score`` for every metric using the built-in profile."""
    return hourly_df.withColumns(
        {f"{metric}_score": built_in_score(metric) for metric in METRICS}
    )


def with_profile_scores(df: DataFrame) -> DataFrame:
    """Add ``<metric>_score`` for every metric using each row's profile threshold columns."""
    return df.withColumns(
        {f"{metric}_score": profile_score(metric) for metric in METRICS}
    )


def pressure_slopes(hourly_df: DataFrame) -> DataFrame:
    """Return the pressure delta from the previous row, plus the 24-hour delta and its score."""
    delta_24h = change_over("surface_pressure", 24).alias("surface_pressure_delta_24h")
    slopes = hourly_df.select(
        "site_id", "time", "surface_pressure", PRESSURE_DELTA, delta_24h
    )
    slope_score = built_in_score(PRESSURE_DELTA, col("surface_pressure_delta_24h"))
    return slopes.withColumn("slope_score", slope_score)


def scores_by_site_profile(
    hourly_df: DataFrame, sites: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row per site, hour and metric, scored with the site's profile.

    Sites without a profile are dropped.
    """
    metric_columns = {m: {"value": col(m), "score": profile_score(m)} for m in METRICS}
    return (
        hourly_df.join(join_site_profiles(sites, profiles), "site_id")
        .select(
            "site_id", "time", "thresholds_id", stack_columns("metric", metric_columns)
        )
        .select("site_id", "time", "metric", "thresholds_id", "value", "score")
    )


def compare_profiles(hourly_df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the mean score and number of zero-score hours per site, profile and metric.

    Values are pre-aggregated per site, so each curve is evaluated once per distinct value rather
    than once per hour.
    """
    value_counts = (
        hourly_df.select("site_id", posexplode_columns("metric", METRICS))
        .filter(col("value").isNotNull())
        .groupBy("site_id", "metric", "value")
        .agg(count("*").alias("hours"))
        .transform(with_names, "metric", METRICS)
    )
    curves = profiles.select(
        "thresholds_id", stack_columns("metric", {m: _slopes(m) for m in METRICS})
    )
    rise = (col("rise_start"), col("rise_end"))
    fall = (col("fall_start"), col("fall_end"))
    return (
        value_counts.join(broadcast_if_small(curves), "metric")
        .withColumn("score", score(col("value"), rise, fall))
        .groupBy("site_id", "thresholds_id", "metric")
        .agg(
            F.sum("hours").alias("hours"),
            (F.sum(col("score") * col("hours")) / F.sum("hours")).alias("mean_score"),
            F.sum(when(col("score") == 0, col("hours")).otherwise(0)).alias(
                "zero_hours"
            ),
        )
    )


def _slopes(metric: str) -> dict[str, Column]:
    bounds = (*profile_slope(metric, "pos_slope"), *profile_slope(metric, "neg_slope"))
    return dict(zip(("rise_start", "rise_end", "fall_start", "fall_end"), bounds))
