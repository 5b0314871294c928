"""Reports on the published star schema, used to verify that it is maintained correctly."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, explode, expr, getbit, lit, sequence

from hourlake.comfort import CURVES
from hourlake.feeds import SOURCE_FILE_COLUMN, Feed
from hourlake.functions.clock import SECONDS_PER_HOUR, at_hour_zero, seconds_interval
from hourlake.functions.reshape import union_all
from hourlake.operators.days import DaySet
from hourlake.operators.screens import split_by_membership
from hourlake.operators.versions import get_latest_claims


def get_days_sourced_from(
    documents: Mapping[Feed, DataFrame], readings: Mapping[Feed, DataFrame]
) -> DaySet:
    """Return the site-days on which any feed's current ``readings`` come from ``documents``."""
    latest_claims = (
        _get_latest_claims_for_files(
            documents[feed].select(SOURCE_FILE_COLUMN), readings[feed]
        )
        for feed in documents
    )
    return DaySet.of(union_all(latest_claims), time="day")


def _get_latest_claims_for_files(files: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the latest claims that belong to ``files``, ranking only the days they may cover."""
    candidates, _ = split_by_membership(readings, [SOURCE_FILE_COLUMN], files)
    return get_latest_claims(DaySet.of(candidates).narrow(readings)).join(
        files, SOURCE_FILE_COLUMN, "left_semi"
    )


def compute_daily_means(
    facts: DataFrame, time_dim: DataFrame, backfilled_days: DaySet
) -> DataFrame:
    """Compute the fact row count, ``is_backfilled`` flag and each KPI's mean per site and day."""
    means = {f"{metric}_mean": avg(metric) for metric in CURVES}
    daily_df = (
        facts.join(time_dim, "time")
        .groupBy("site_id", "day")
        .agg(
            count("*").alias("fact_rows"),
            *[mean.alias(name) for name, mean in means.items()],
        )
        .join(
            backfilled_days.frame.withColumn("is_backfilled", lit(True)),
            ["site_id", "day"],
            "left",
        )
    )
    return daily_df.fillna(False).select(
        "site_id", "day", "fact_rows", "is_backfilled", *means
    )


def compute_hourly_totals(facts: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Add site and fact counts, mean pressure and mean air quality to every time dimension row.

    A distinct count would shuffle every fact row, so sites are counted from one bitmask of hours
    per site and day instead.
    """
    with_day_start = facts.filter("site_id IS NOT NULL").withColumn(
        "origin", at_hour_zero(col("time"))
    )
    site_counts = (
        with_day_start.groupBy("site_id", "origin")
        .agg(expr("bit_or(shiftleft(1, hour(time)))").alias("hour_bits"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .filter(getbit("hour_bits", col("hour")) == 1)
        .groupBy(
            (col("origin") + seconds_interval(col("hour") * SECONDS_PER_HOUR)).alias(
                "time"
            )
        )
        .agg(count("*").alias("sites"))
    )
    totals = facts.groupBy("time").agg(
        count("*").alias("fact_rows"),
        *[
            avg(name).alias(f"{name}_mean")
            for name in ("surface_pressure", "european_aqi")
        ],
    )
    joined = time_dim.join(site_counts, "time", "left").join(totals, "time", "left")
    return joined.fillna(0, ["sites", "fact_rows"])
