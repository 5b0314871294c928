"""Validation, date range merging and completion status for backfill requests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    when,
)

from hourlake.feeds import FEEDS, VERSION_COLUMN, Feed
from hourlake.functions.clock import parse_date
from hourlake.operators.coverage import summarize_file_days
from hourlake.operators.versions import StoredFeed


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add the parsed ``first_day`` and ``last_day``, and ``problem``, which is null if valid."""
    first_day = parse_date(col("start_date"))
    last_day = parse_date(col("end_date"))
    validation_error = (
        when(first_day.isNull(), "bad_start_date")
        .when(last_day.isNull(), "bad_end_date")
        .when(first_day > last_day, "reversed_dates")
    )
    return requests.withColumns(
        {"first_day": first_day, "last_day": last_day, "problem": validation_error}
    )


def requested_ranges(validated: DataFrame) -> DataFrame:
    """Merge each site's valid requests into disjoint ranges from ``first_day`` to ``last_day``.

    Ranges are never exploded into days, as a mistyped year can span millions of days.
    """
    valid_requests = validated.filter(col("problem").isNull())
    site_id = col("site_id").cast("long").alias("site_id")
    longest_ranges = valid_requests.groupBy(site_id, "first_day").agg(
        F.max("last_day").alias("last_day")
    )
    site_window = Window.partitionBy("site_id").orderBy("first_day")
    max_previous_end = F.max("last_day").over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        longest_ranges.withColumn("follows_gap", col("first_day") > max_previous_end)
        .withColumn("range", count_if("follows_gap").over(site_window))
        .groupBy("site_id", "range")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("range")
    )


def filter_by_ranges(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Keep the rows whose ``time`` falls within one of their site's ``ranges``."""
    site_ranges = ranges.withColumnRenamed("site_id", "_site")
    join_condition = expr(
        "site_id = _site AND date(time) BETWEEN first_day AND last_day"
    )
    return df.join(site_ranges, join_condition, "left_semi")


def request_outcomes(
    requests: DataFrame, stored: Mapping[Feed, StoredFeed]
) -> DataFrame:
    """Return each request's status and its requested and served day counts.

    A day is served once both feeds have been fetched at or after the request time. Requests are
    joined only to their site's stored days, regardless of the size of the requested range.
    """
    latest_versions = [
        F.max(when(col("feed") == f.name, col(VERSION_COLUMN))).alias(f.name)
        for f in FEEDS
    ]
    fetched_days = (
        summarize_file_days(stored).groupBy("site_id", "day").agg(*latest_versions)
    )
    validated = validate_requests(requests)
    served_counts = (
        validated.join(fetched_days, "site_id")
        .filter("day BETWEEN first_day AND last_day")
        .filter(
            (col("weather") >= col("requested_at")) & (col("aq") >= col("requested_at"))
        )
        .groupBy("request_id")
        .agg(count("*").alias("served"))
    )
    is_valid = col("problem").isNull()
    requested_days = when(is_valid, datediff("last_day", "first_day") + 1).cast("long")
    served_days = when(is_valid, coalesce("served", lit(0)))
    status = (
        when(~is_valid, "invalid")
        .when(served_days == requested_days, "done")
        .when(served_days == 0, "open")
    )
    return validated.join(served_counts, "request_id", "left").select(
        "request_id",
        "site_id",
        status.otherwise("incomplete").alias("status"),
        requested_days.alias("requested_days"),
        served_days.alias("served_days"),
    )
