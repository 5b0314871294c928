"""Data quality checks for implausible values in merged hourly data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    first,
    floor,
    get,
    greatest,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_date,
    try_element_at,
    when,
)

from hourlake.comfort import REALISTIC_PRESSURE_CHANGE, REALISTIC_RANGES
from hourlake.functions.reshape import evaluate_once, alias_columns
from hourlake.operators.groups import join_grouped
from hourlake.operators.neighbours import neighbouring_sites
from hourlake.operators.series import change_over, find_consecutive_runs


def flag_out_of_range(hours: DataFrame) -> DataFrame:
    """Flag values and pressure changes outside the realistic ranges. Null inputs get null flags."""
    flags = {
        f"{m}_flag": ~col(m).between(*bounds) for m, bounds in REALISTIC_RANGES.items()
    }
    for span_hours, max_change in REALISTIC_PRESSURE_CHANGE.items():
        flags[f"pressure_{span_hours}h_flag"] = (
            F.abs(change_over("surface_pressure", span_hours)) > max_change
        )
    flagged = hours.select("site_id", "time", *alias_columns(flags))
    return flagged.withColumn("any_flag", greatest(*flags, lit(False)))


def find_stuck_values(
    hours: DataFrame, measures: Sequence[str], min_hours: int = 12
) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours with exactly the same value."""
    runs = find_consecutive_runs(
        hours, "measure", {measure: col(measure) for measure in measures}
    )
    return runs.filter(col("hours") >= min_hours)


def find_neighbour_outliers(
    hours: DataFrame,
    sites: DataFrame,
    measure: str,
    tolerance: float,
    k: int = 5,
    radius: float = 25_000,
    min_neighbours: int = 2,
) -> DataFrame:
    """Find values more than ``tolerance`` from the median of the site's ``k`` nearest neighbours.

    Each site-day is packed into one row before the join, which cuts the shuffled row count by a
    factor of 24. No group exceeds one day of data for ``k + 1`` sites.
    """
    site_days = (
        hours.filter(col(measure).isNotNull())
        .withColumnRenamed("site_id", "neighbour_id")
        .repartition("neighbour_id")
        .groupBy("neighbour_id", to_date("time").alias("day"))
        .agg(map_from_entries(collect_list(struct("time", measure))).alias("by_time"))
    )
    self_pairs = sites.select("site_id", col("site_id").alias("neighbour_id"))
    is_self_pair = col("site_id") == col("neighbour_id")
    neighbourhoods = (
        neighbouring_sites(sites, k, radius)
        .unionByName(self_pairs)
        .transform(join_grouped, site_days, ["neighbour_id"])
        .groupBy("site_id", "day")
        .agg(
            first(when(is_self_pair, col("by_time")), ignorenulls=True).alias("own"),
            collect_list(when(~is_self_pair, col("by_time"))).alias("around"),
        )
    )

    neighbour_values = [try_element_at(get("around", i), col("time")) for i in range(k)]
    exploded = neighbourhoods.select(
        "site_id", "around", explode("own").alias("time", measure)
    )
    with_sorted_values = exploded.withColumn(
        "around", evaluate_once(sort_array(array(*neighbour_values), False))
    )
    neighbour_count = sum(get("around", i).isNotNull().cast("long") for i in range(k))
    median_index = (col("neighbours") - 1) / 2
    mid_left, mid_right = (
        get("around", round_fn(median_index).cast("int")) for round_fn in (floor, ceil)
    )
    return (
        with_sorted_values.withColumn("neighbours", neighbour_count)
        .withColumn("neighbour_median", (mid_left + mid_right) / 2)
        .withColumn("deviation", F.round(col(measure) - col("neighbour_median"), 2))
        .filter(
            (col("neighbours") >= min_neighbours) & (F.abs("deviation") > tolerance)
        )
        .drop("around")
    )
