"""Hourly time series per site: deduplication, lags, rolling means, gap filling and runs.

Call :func:`merge_hours` first; all other functions here expect its output. It combines duplicates
map-side before the shuffle and leaves at most 8,784 rows per site and year regardless of input
size, which keeps the per-site windows small. Window frames are time-based rather than row-based.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lag,
    last,
    lead,
    lit,
    pmod,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from hourlake.feeds import MEASURES
from hourlake.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    to_epoch_seconds,
    seconds_interval,
)
from hourlake.functions.reshape import stack_columns, alias_columns

CLOCK_COLUMN = "clock"


def merge_hours(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Deduplicate by site and time, taking the maximum of each measure.

    Adds ``clock``, the time in epoch seconds. Rows with a null time are dropped.
    """
    timestamped = df.filter(col("time").isNotNull())
    hourly_df = timestamped.groupBy("site_id", "time").agg(
        *[F.max(m).alias(m) for m in measures]
    )
    return hourly_df.withColumn(CLOCK_COLUMN, to_epoch_seconds(col("time")))


def site_window() -> WindowSpec:
    return Window.partitionBy("site_id").orderBy(CLOCK_COLUMN)


def lead_by_hours(measure: str, hours: int) -> Column:
    """Return the site's value exactly ``hours`` hours later, or null if that hour is missing."""
    if hours == 0:
        return col(measure)
    return F.max(measure).over(
        site_window().rangeBetween(hours * SECONDS_PER_HOUR, hours * SECONDS_PER_HOUR)
    )


def change_over(measure: str, hours: int) -> Column:
    """Return the current value minus the site's value exactly ``hours`` hours earlier."""
    return col(measure) - lead_by_hours(measure, -hours)


def compute_rolling_means(
    hourly_df: DataFrame, window_sizes: Mapping[str, int]
) -> DataFrame:
    """Compute each measure's mean and non-null count over a trailing window sized in hours."""
    rolling_columns = {}
    for measure, window_hours in window_sizes.items():
        trailing_window = site_window().rangeBetween(
            -(window_hours - 1) * SECONDS_PER_HOUR, 0
        )
        rolling_columns[f"{measure}_{window_hours}h"] = avg(measure).over(
            trailing_window
        )
        rolling_columns[f"{measure}_hours"] = count(measure).over(trailing_window)
    return hourly_df.select("site_id", "time", *alias_columns(rolling_columns))


def compute_anomalies(
    hourly_df: DataFrame, measure: str, days: int = 14, min_days: int = 7
) -> DataFrame:
    """Compare each value with the site's mean for that hour over the preceding ``days`` days."""
    value = col(measure)
    same_hour_window = Window.partitionBy("site_id", "time_of_day").orderBy(
        CLOCK_COLUMN
    )
    baseline_window = same_hour_window.rangeBetween(
        -days * SECONDS_PER_DAY, -SECONDS_PER_DAY
    )
    with_baseline = (
        hourly_df.filter(value.isNotNull())
        .withColumn("time_of_day", pmod(CLOCK_COLUMN, SECONDS_PER_DAY))
        .select(
            "site_id",
            "time",
            measure,
            count(value).over(baseline_window).alias("baseline_days"),
            avg(value).over(baseline_window).alias("baseline_mean"),
            stddev_samp(value).over(baseline_window).alias("spread"),
        )
    )
    anomaly = value - col("baseline_mean")
    return (
        with_baseline.filter(col("baseline_days") >= min_days)
        .withColumns({"anomaly": anomaly, "z_score": try_divide(anomaly, "spread")})
        .drop("spread")
    )


def fill_gaps(
    hourly_df: DataFrame, measures: Sequence[str] = MEASURES, max_span_hours: int = 6
) -> DataFrame:
    """Return every hour from a site's first to its last, linearly interpolating short gaps.

    A missing value is filled if the surrounding known values are at most ``max_span_hours`` apart.
    Windows run over existing rows only; each row is then exploded to add the missing hours after it.
    """
    window = site_window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    step = col("step")
    known_points = {}
    neighbors = {}
    coefficients = {}
    values = {}
    filled_flags = []
    for measure in measures:
        value = col(measure)
        known_column = f"{measure}_known"
        before = f"{measure}_before"
        after = f"{measure}_after"
        level = f"{measure}_level"
        slope = f"{measure}_slope"
        known_points[known_column] = when(
            value.isNotNull(), struct(CLOCK_COLUMN, value.alias("value"))
        )
        neighbors[before] = last(known_column, ignorenulls=True).over(cumulative_window)
        neighbors[after] = expr(f"lead({known_column}) ignore nulls").over(window)
        coefficients[level], coefficients[slope] = _interpolate_linear(
            col(before), col(after), max_span_hours
        )
        is_observed = (step == 0) & value.isNotNull()
        values[measure] = when(is_observed, value).otherwise(
            col(level) + col(slope) * step
        )
        filled_flags.append(~is_observed & col(slope).isNotNull())

    missing_hours = (
        ceil((lead(CLOCK_COLUMN).over(window) - col(CLOCK_COLUMN)) / SECONDS_PER_HOUR)
        - 1
    )
    grid = (
        hourly_df.repartition("site_id")
        .sortWithinPartitions("site_id", CLOCK_COLUMN)
        .withColumns(known_points)
        .withColumns(neighbors | {"absent": coalesce(missing_hours, lit(0))})
        .withColumns(coefficients)
        .withColumn("step", explode(sequence(lit(0), "absent")))
    )
    return grid.select(
        "site_id",
        (col("time") + seconds_interval(step * SECONDS_PER_HOUR)).alias("time"),
        *alias_columns(values),
        (step == 0).alias("was_present"),
        sum(flag.cast("int") for flag in filled_flags).alias("filled_measures"),
    )


def _interpolate_linear(
    before: Column, after: Column, max_span_hours: int
) -> tuple[Column, Column]:
    """Interpolate between two points, returning the value at the row's time and the hourly slope."""
    span_hours = (after[CLOCK_COLUMN] - before[CLOCK_COLUMN]) / SECONDS_PER_HOUR
    slope = when(
        span_hours <= max_span_hours,
        try_divide(after["value"] - before["value"], span_hours),
    )
    return (
        before["value"]
        + slope * (col(CLOCK_COLUMN) - before[CLOCK_COLUMN]) / SECONDS_PER_HOUR,
        slope,
    )


def find_consecutive_runs(
    hourly_df: DataFrame, label_column: str, states: Mapping[str, Column]
) -> DataFrame:
    """Find maximal runs of consecutive hours in which a state has the same non-null ``value``.

    ``label_column`` holds the state name. This gaps-and-islands query shares one sort across all
    states and emits each run from its last row, so no aggregation is needed afterwards.
    """
    window = site_window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    has_previous_hour = (
        lag(CLOCK_COLUMN).over(window).eqNullSafe(col(CLOCK_COLUMN) - SECONDS_PER_HOUR)
    )
    has_next_hour = (
        lead(CLOCK_COLUMN).over(window).eqNullSafe(col(CLOCK_COLUMN) + SECONDS_PER_HOUR)
    )
    values = {}
    boundary_flags = {}
    run_starts = {}
    runs = {}
    for name, state in states.items():
        values[f"{name}_state"] = state
        value = col(f"{name}_state")
        boundary_flags[f"{name}_opens"] = ~(
            has_previous_hour & value.eqNullSafe(lag(value).over(window))
        )
        boundary_flags[f"{name}_closes"] = ~(
            has_next_hour & value.eqNullSafe(lead(value).over(window))
        )
        run_starts[f"{name}_start"] = F.max(
            when(col(f"{name}_opens"), col(CLOCK_COLUMN))
        ).over(cumulative_window)
        runs[name] = {
            "start": col(f"{name}_start"),
            "value": when(col(f"{name}_closes"), value),
        }
    flagged = (
        hourly_df.withColumns(values)
        .withColumns(boundary_flags)
        .withColumns(run_starts)
    )
    unpivoted = flagged.select(
        "site_id", "time", CLOCK_COLUMN, stack_columns(label_column, runs)
    )
    duration = col(CLOCK_COLUMN) - col("start")
    return unpivoted.filter(col("value").isNotNull()).select(
        "site_id",
        label_column,
        (col("time") - seconds_interval(duration)).alias("start_time"),
        col("time").alias("end_time"),
        (floor(duration / SECONDS_PER_HOUR) + 1).alias("hours"),
        "value",
    )
