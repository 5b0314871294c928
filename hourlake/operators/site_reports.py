"""Per-site comfort reports.

Every grouping key starts with the site, so the aggregations reuse the partitioning from the
pressure delta window and need no additional shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    max_by,
    row_number,
    to_date,
    trunc,
    try_divide,
    when,
)

from hourlake.comfort import METRICS, OPTIMAL_RANGES, SCORE_COLUMNS
from hourlake.feeds import MEASURES
from hourlake.functions.clock import SECONDS_PER_HOUR, seconds_between
from hourlake.functions.curves import built_in_score, in_optimal_range
from hourlake.functions.reshape import aggregate_as_rows, stack_columns
from hourlake.operators.series import find_consecutive_runs


def daily_scorecard(scored_df: DataFrame) -> DataFrame:
    """Compute the row count and each metric's mean score per site and ``day``."""
    means = [avg(name).alias(name) for name in SCORE_COLUMNS]
    return scored_df.groupBy("site_id", "day").agg(
        count("*").alias("fact_rows"), *means
    )


def summarize_by_calendar(scored_df: DataFrame) -> DataFrame:
    """Compute the count, min, mean and max of every measure and score by day, week, month and year.

    Hourly rows are aggregated once by day, and all four grains are rolled up from that result.
    """
    agg_functions = {"hours": count, "low": F.min, "total": F.sum, "high": F.max}
    partial_aggs = {
        name: {stat: aggregate(name) for stat, aggregate in agg_functions.items()}
        for name in MEASURES + SCORE_COLUMNS
    }
    with_day = scored_df.withColumn("day", to_date("time"))
    daily_df = aggregate_as_rows(with_day, ["site_id", "day"], "series", partial_aggs)
    period_starts = {"day": col("day")} | {
        g: trunc("day", g) for g in ("week", "month", "year")
    }
    return (
        daily_df.select(
            "*",
            stack_columns(
                "grain", {g: {"period_start": s} for g, s in period_starts.items()}
            ),
        )
        .groupBy("site_id", "grain", "period_start", "series")
        .agg(
            F.sum("hours").alias("hours"),
            F.min("low").alias("min_value"),
            try_divide(F.sum("total"), F.sum("hours")).alias("mean_value"),
            F.max("high").alias("max_value"),
        )
    )


def get_latest_values(hourly_df: DataFrame, now: Column) -> DataFrame:
    """Return the latest non-null value per site and metric, its score and its lag behind ``now``."""
    latest_aggs = {}
    for metric in METRICS:
        observed_at = when(col(metric).isNotNull(), col("time"))
        latest_aggs[metric] = {
            "time": F.max(observed_at),
            "value": max_by(metric, observed_at),
        }
    value = col("value")
    metric_score = coalesce(
        *[when(col("metric") == m, built_in_score(m, value)) for m in METRICS]
    )
    hours_behind = floor(seconds_between(col("time"), now) / SECONDS_PER_HOUR)
    latest_values = aggregate_as_rows(
        hourly_df, ["site_id"], "metric", latest_aggs
    ).filter(value.isNotNull())
    return latest_values.withColumns(
        {"score": metric_score, "hours_behind": hours_behind}
    )


def limiting_metrics(scored_df: DataFrame) -> DataFrame:
    """Count the hours per site and month in which each metric's score was the lowest and below 1.

    Scores are rounded to six decimal places so that floating-point error does not break ties.
    """
    scaled_scores = {name: floor(col(name) * 1e6 + 0.5) for name in SCORE_COLUMNS}
    min_score = least(*SCORE_COLUMNS)
    hourly_df = scored_df.withColumns(scaled_scores).withColumns(
        {
            "month_start": trunc(to_date("time"), "month"),
            "limit": when(min_score < 1e6, min_score),
        }
    )
    metric_aggs = {}
    for metric, name in zip(METRICS, SCORE_COLUMNS):
        limiting_hours = count_if(col(name) == col("limit"))
        metric_aggs[metric] = {
            "limiting_hours": limiting_hours,
            "share": limiting_hours / count("*"),
        }
    monthly_df = aggregate_as_rows(
        hourly_df, ["site_id", "month_start"], "metric", metric_aggs
    )
    return monthly_df.filter(col("limiting_hours") > 0)


def find_optimal_periods(hourly_df: DataFrame) -> DataFrame:
    """Find continuous periods in the optimal range, flagging the longest per site and metric."""
    states = {metric: when(in_optimal_range(metric), True) for metric in OPTIMAL_RANGES}
    periods = find_consecutive_runs(hourly_df, "metric", states).drop("value")
    longest_first = Window.partitionBy("site_id", "metric").orderBy(
        desc("hours"), "start_time"
    )
    return periods.withColumn("is_longest", row_number().over(longest_first) == 1)
