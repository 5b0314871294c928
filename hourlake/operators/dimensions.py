"""Time and thresholds dimensions, and joins that enrich hourly data with them and with sites."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    month,
    to_date,
    weekofyear,
    when,
    year,
)

from hourlake.comfort import BUILT_IN_PROFILE, CURVES
from hourlake.functions.reshape import stack_columns
from hourlake.schemas import BUILT_IN_BOUNDS

# The attributes of the time dimension. The week is the ISO week, the year the calendar year.
CALENDAR_ATTRIBUTES = {"day": to_date, "week": weekofyear, "month": month, "year": year}


def with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: extract("time") for name, extract in CALENDAR_ATTRIBUTES.items()}
    )


def build_time_dimension(df: DataFrame) -> DataFrame:
    """Return one row per distinct timestamp in ``df``. Gaps are not filled."""
    return with_calendar(df.select("time").distinct())


def build_thresholds_dimension(
    spark: SparkSession, profiles: DataFrame | None = None
) -> DataFrame:
    """Union the built-in profile with user-defined profiles, dropping any that reuse its ID."""
    built_in = spark.range(0, 1, numPartitions=1).select(
        lit(BUILT_IN_PROFILE).alias("thresholds_id"),
        *[lit(value).alias(column) for column, value in BUILT_IN_BOUNDS.items()],
    )
    if profiles is None:
        return built_in
    return built_in.unionByName(
        profiles.filter(col("thresholds_id") != BUILT_IN_PROFILE)
    )


def broadcast_if_small(lookup: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Count a narrow lookup and broadcast it if within ``max_rows``; larger ones are shuffled."""
    return broadcast(lookup) if lookup.count() <= max_rows else lookup


def join_dimensions(
    facts: DataFrame, time_dim: DataFrame, thresholds_dim: DataFrame
) -> DataFrame:
    """Left join the facts to the published time and thresholds dimensions."""
    profiles = broadcast_if_small(thresholds_dim)
    joined = facts.join(time_dim, "time", "left").join(
        profiles, "thresholds_id", "left"
    )
    return joined.select(*facts.columns, *CALENDAR_ATTRIBUTES, *BUILT_IN_BOUNDS)


def join_site_profiles(
    sites: DataFrame, profiles: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each site to the bounds of its profile.

    Hourly data joins the result on the site, because joining on the profile would cause key skew.
    """
    return sites.select("site_id", "thresholds_id").join(profiles, "thresholds_id", how)


def build_wide_view(
    hourly_df: DataFrame, sites: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add calendar attributes and the site's profile to each row. A missing profile gives nulls."""
    joined = with_calendar(hourly_df).join(
        join_site_profiles(sites, profiles, "left"), "site_id", "left"
    )
    return joined.select(
        *hourly_df.columns, *CALENDAR_ATTRIBUTES, "thresholds_id", *BUILT_IN_BOUNDS
    )


def with_district(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add each row's district, which is null if the site is unknown or has no district."""
    return df.join(sites.select("site_id", "district"), "site_id", "left")


def validate_profiles(profiles: DataFrame, sites: DataFrame) -> DataFrame:
    """Return a validation result per profile and curve, with the profile's site count."""
    site_counts = sites.groupBy("thresholds_id").agg(count("*").alias("sites"))
    results = {metric: {"verdict": _validate_curve(metric)} for metric in CURVES}
    return profiles.join(site_counts, "thresholds_id", "left").select(
        "thresholds_id",
        stack_columns("metric", results),
        coalesce("sites", lit(0)).alias("sites"),
    )


def _validate_curve(metric: str) -> Column:
    bounds = {name: col(f"{metric}_{name}") for name in CURVES[metric].bounds()}
    order_checks = []
    continuity_checks = []
    step_checks = []
    for (name, left), (_, right) in pairwise(bounds.items()):
        order_checks.append(left > right)
        if name.endswith("_end"):
            continuity_checks.append(left != right)
        elif "slope" in name:
            step_checks.append(left == right)
    checks_by_error = {
        "missing_bound": [bound.isNull() for bound in bounds.values()],
        "out_of_order": order_checks,
        "detached_peak": continuity_checks,
        "step": step_checks,
    }
    errors = [
        when(array_contains(array(*checks), True), name)
        for name, checks in checks_by_error.items()
    ]
    return coalesce(*errors, lit("ok"))
