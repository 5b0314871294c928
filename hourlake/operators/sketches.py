"""Approximate aggregates from mergeable sketches: one pass, fixed memory per group, minimal shuffle.

There are only a few groups, and on a large table a million tasks may each emit a sketch per group.
Sketches are merged in two stages, first per slice of the input partitions, so that no single task
receives them all.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    substring,
    to_date,
    trunc,
    xxhash64,
)

from hourlake.feeds import SOURCE_FILE_COLUMN, MEASURES, Feed
from hourlake.functions.reshape import aggregate_as_rows, union_feeds
from hourlake.operators.dimensions import with_district
from hourlake.operators.groups import NUM_SLICES

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _partition_slice() -> Column:
    return (spark_partition_id() % NUM_SLICES).alias("slice")


def estimate_quantiles(
    df: DataFrame, sites: DataFrame, sketch_size: int = 2048
) -> DataFrame:
    """Estimate each measure's quantiles per district with KLL sketches, without interpolation.

    The rank error is below ``3 * n / sketch_size`` with 99% confidence.
    """
    sketch_aggs = {
        m: {"n": count(m), "sketch": kll_sketch_agg_double(m, sketch_size)}
        for m in MEASURES
    }
    sliced = with_district(df, sites).select("district", _partition_slice(), *MEASURES)
    merged_sketch = kll_merge_agg_double("sketch", sketch_size)
    quantiles = kll_sketch_get_quantile_double(
        merged_sketch, lit(list(QUANTILES.values()))
    )
    estimates = [col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)]
    return (
        aggregate_as_rows(sliced, ["district", "slice"], "measure", sketch_aggs)
        .filter(col("n") > 0)
        .groupBy("district", "measure")
        .agg(F.sum("n").alias("n"), quantiles.alias("quantiles"))
        .select("district", "measure", "n", *estimates)
    )


def estimate_distinct_counts(
    readings: Mapping[Feed, DataFrame], precision_bits: int = 15
) -> DataFrame:
    """Estimate distinct sites, files and site-hours per feed and month, and for period ``all``.

    A feed's overall estimate is the union of its monthly HyperLogLog sketches. The relative
    standard error is about ``1.04 / sqrt(2 ** precision_bits)``, or 0.6% by default.
    """
    distinct_keys = {
        "approx_sites": col("site_id"),
        "approx_files": xxhash64(SOURCE_FILE_COLUMN),
        "approx_site_hours": xxhash64("site_id", "time"),
    }
    sketches = [
        hll_sketch_agg(key, precision_bits).alias(name)
        for name, key in distinct_keys.items()
    ]
    monthly_sketches = (
        union_feeds(readings)
        .filter(col("time").isNotNull())
        .select("feed", _partition_slice(), SOURCE_FILE_COLUMN, "site_id", "time")
        .groupBy("feed", "slice", trunc(to_date("time"), "month").alias("month"))
        .agg(count("*").alias("readings"), *sketches)
    )
    periods = array(substring(col("month").cast("string"), 1, 7), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("feed", "period")
        .agg(
            F.sum("readings").alias("readings"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ],
        )
    )


def find_heavy_hitter_sites(
    readings: Mapping[Feed, DataFrame],
    min_share: float = 0.015,
    max_items_tracked: int = 3000,
) -> DataFrame:
    """Find the sites that account for approximately ``min_share`` or more of a feed's readings.

    The count error is at most ``3.5 / max_items_tracked`` of the feed's readings, regardless of the
    number of sites.
    """
    sketch = expr(f"approx_top_k_accumulate(site_id, {max_items_tracked})")
    merge_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    top_k = expr(f"approx_top_k_estimate({merge_sql}, {int(2 / min_share)})")
    return (
        union_feeds(readings)
        .select("feed", _partition_slice(), "site_id")
        .groupBy("feed", "slice")
        .agg(count("*").alias("readings"), sketch.alias("sketch"))
        .groupBy("feed")
        .agg(F.sum("readings").alias("feed_readings"), top_k.alias("top"))
        .select(
            "feed", inline("top").alias("site_id", "approx_readings"), "feed_readings"
        )
        .filter(col("approx_readings") >= min_share * col("feed_readings"))
    )
