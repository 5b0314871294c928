"""Reports that aggregate sites by district.

Districts can be heavily skewed, so hourly rows are always aggregated map-side first. A window
partitioned by district only processes one row per period, timestamp or distinct value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count_if,
    covar_pop,
    desc,
    explode,
    floor,
    hour,
    row_number,
    sqrt,
    struct,
    to_date,
    trunc,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from hourlake.comfort import METRICS, OPTIMAL_RANGES, SCORE_COLUMNS
from hourlake.feeds import AQ, MEASURES, WEATHER
from hourlake.functions.clock import SECONDS_PER_HOUR, floor_to_hours, seconds_interval
from hourlake.functions.curves import in_optimal_range
from hourlake.functions.reshape import (
    aggregate_as_rows,
    stack_columns,
    alias_columns,
    posexplode_columns,
    with_names,
)
from hourlake.operators.dimensions import with_district
from hourlake.operators.series import lead_by_hours

TILE_HOURS = 24
TILE_STEP_HOURS = 6


def weekly_trend(scores: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute each metric's mean score per district and week, and its week-over-week change."""
    aggregations = {
        metric: {"site_hours": F.count(name), "mean_score": avg(name)}
        for metric, name in zip(METRICS, SCORE_COLUMNS)
    }
    week_start = trunc(to_date("time"), "week")
    hourly_df = with_district(scores, sites).withColumn("week_start", week_start)
    weekly_df = aggregate_as_rows(
        hourly_df, ["district", "week_start"], "metric", aggregations
    )
    trend_window = Window.partitionBy("district", "metric").orderBy(
        unix_date("week_start")
    )
    change = col("mean_score") - F.max("mean_score").over(
        trend_window.rangeBetween(-7, -7)
    )
    return weekly_df.filter(col("site_hours") > 0).withColumn("score_change", change)


def rank_top_sites(
    hourly_df: DataFrame, sites: DataFrame, top_n: int = 3, min_hours: int = 24
) -> DataFrame:
    """Return the top sites per district, month and metric by share of hours in the optimal range."""
    aggregations = {
        m: {
            "hours": F.count(m),
            "optimum_share": avg(in_optimal_range(m).cast("double")),
        }
        for m in OPTIMAL_RANGES
    }
    with_month = hourly_df.withColumn("month_start", trunc(to_date("time"), "month"))
    site_stats = aggregate_as_rows(
        with_month, ["site_id", "month_start"], "metric", aggregations
    )
    partition_keys = ["district", "month_start", "metric"]
    rank_order = [desc("optimum_share"), desc("hours"), "site_id"]
    return (
        site_stats.filter(col("hours") >= min_hours)
        .join(sites, "site_id", "left")
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*partition_keys).orderBy(*rank_order)),
        )
        .filter(col("place") <= top_n)
        .select(
            *partition_keys, "place", "site_id", "site_name", "hours", "optimum_share"
        )
    )


def hour_of_day_stats(hourly_df: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute each measure's mean and exact percentiles per district, month and hour of day."""
    values = with_district(hourly_df, sites).select(
        "district",
        trunc(to_date("time"), "month").alias("month_start"),
        hour("time").alias("hour_of_day"),
        *MEASURES,
    )
    group_keys = ["district", "month_start", "hour_of_day"]
    unpivoted = values.select(*group_keys, posexplode_columns("measure", MEASURES))
    stats = exact_percentiles(
        unpivoted, [*group_keys, "measure"], {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    )
    return with_names(stats, "measure", MEASURES)


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute the count, mean and interpolated percentiles of non-null ``value`` per group.

    Uses a cumulative histogram built with a sort that can spill to disk. The built-in
    ``percentile`` would hold all of a group's distinct values in memory.
    """
    value = col("value")
    count = col("count")
    cumulative_count = col("seen")
    value_window = Window.partitionBy(*keys).orderBy("value")
    cumulative_window = value_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        rows.filter(value.isNotNull())
        .groupBy(*keys, "value")
        .count()
        .withColumns(
            {
                "seen": F.sum(count).over(cumulative_window),
                "total": F.sum(count).over(full_window),
            }
        )
    )
    percentiles = {}
    for name, fraction in fractions.items():
        position = fraction * (col("total") - 1)
        lower = F.min(when(cumulative_count > floor(position), value))
        upper = F.min(when(cumulative_count > ceil(position), value))
        percentiles[name] = lower + (upper - lower) * F.max(position - floor(position))
    return histogram.groupBy(*keys).agg(
        F.sum(count).alias("site_hours"),
        (F.sum(value * count) / F.sum(count)).alias("mean_value"),
        *alias_columns(percentiles),
    )


def find_poor_air_episodes(
    hourly_df: DataFrame, sites: DataFrame, max_gap_hours: int = 3
) -> DataFrame:
    """Find periods in which the AQI exceeded the optimal range at any site in a district.

    Each district's distinct exceedance timestamps are sessionized, then joined back to site rows.
    """
    aqi = col("european_aqi")
    exceedances = with_district(
        hourly_df.filter(aqi > OPTIMAL_RANGES["european_aqi"][1]), sites
    ).select(struct("district").alias("area"), "site_id", "time", aqi)
    district_window = Window.partitionBy("area").orderBy("time")
    continues_episode = col("time") - F.lag("time").over(
        district_window
    ) <= seconds_interval(max_gap_hours * SECONDS_PER_HOUR)
    episodes = (
        exceedances.select("area", "time")
        .distinct()
        .withColumn("opens_at", when(continues_episode, None).otherwise(col("time")))
        .select(
            "area", "time", F.max("opens_at").over(district_window).alias("start_time")
        )
    )
    # The district is wrapped in a struct to make the join null-safe.
    site_stats = (
        exceedances.join(episodes, ["area", "time"])
        .groupBy("site_id", "start_time", "area.district")
        .agg(
            F.max("time").alias("end_time"),
            F.count("*").alias("site_hours"),
            F.min(struct(-aqi, "time", "site_id", aqi)).alias("peak"),
        )
    )
    peak = F.min("peak")
    return site_stats.groupBy("district", "start_time").agg(
        F.max("end_time").alias("end_time"),
        F.sum("site_hours").alias("site_hours"),
        F.count("*").alias("sites"),
        peak["european_aqi"].alias("peak_aqi"),
        peak["time"].alias("peak_time"),
        peak["site_id"].alias("peak_site_id"),
    )


def lagged_correlations(
    hourly_df: DataFrame, sites: DataFrame, lags: Sequence[int] = (0, 6, 24)
) -> DataFrame:
    """Compute Pearson's r of each weather measure with each AQ measure ``lags`` hours later."""
    lead_columns = {
        f"{m}_{lag}": lead_by_hours(m, lag) for m in AQ.measures for lag in lags
    }
    columns_by_lag = {lag: {m: col(f"{m}_{lag}") for m in AQ.measures} for lag in lags}
    pairs = (
        with_district(hourly_df.withColumns(lead_columns), sites)
        .select(
            "district", *WEATHER.measures, stack_columns("lag_hours", columns_by_lag)
        )
        .select("*", posexplode_columns("weather_measure", WEATHER.measures))
    )
    aggregations = {}
    for measure in AQ.measures:
        x = when(col(measure).isNotNull(), col("value"))
        y = col(measure)
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        pearson = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
        aggregations[measure] = {
            "pairs": F.count(y),
            "correlation": when(both_vary, pearson),
        }
    group_keys = ["district", "weather_measure", "lag_hours"]
    return (
        aggregate_as_rows(
            pairs.filter(col("value").isNotNull()),
            group_keys,
            "aq_measure",
            aggregations,
        )
        .filter(col("pairs") > 0)
        .transform(with_names, "weather_measure", WEATHER.measures)
        .select(
            "district",
            "weather_measure",
            "aq_measure",
            "lag_hours",
            "pairs",
            "correlation",
        )
    )


def kpi_tiles(rows: DataFrame) -> DataFrame:
    """Compute each metric's count, optimal count and mean per ``district`` and sliding 24 hours.

    Rows are pre-aggregated into six-hour panes, each of which contributes to four windows.
    """
    aggregations = {
        m: {
            "readings": F.count(m),
            "hits": count_if(in_optimal_range(m)),
            "total": F.sum(m),
        }
        for m in OPTIMAL_RANGES
    }
    with_pane = rows.withColumn("pane", floor_to_hours(col("time"), TILE_STEP_HOURS))
    panes = aggregate_as_rows(with_pane, ["district", "pane"], "metric", aggregations)
    hour_offsets = range(0, TILE_HOURS, TILE_STEP_HOURS)
    window_starts = [
        col("pane") - seconds_interval(offset * SECONDS_PER_HOUR)
        for offset in hour_offsets
    ]
    return (
        panes.filter(col("readings") > 0)
        .withColumn("window_start", explode(array(*window_starts)))
        .groupBy("district", "window_start", "metric")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("hits").alias("optimum_readings"),
            (F.sum("total") / F.sum("readings")).alias("mean_value"),
        )
    )
