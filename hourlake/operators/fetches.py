"""Reports on each site's fetch history, derived from file metadata.

The number of fetches per site is unbounded, so its files are never sorted in one window partition.
They are sorted within daily or hourly buckets, and only the bucket summaries are sorted per site.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lag,
    last,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    to_date,
    when,
)

from hourlake.feeds import FEEDS, SOURCE_FILE_COLUMN, VERSION_COLUMN
from hourlake.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    to_epoch_seconds,
    floor_to_hours,
    seconds_interval,
    seconds_between,
)

SERIES_KEYS = ["feed", "site_id"]


def compute_freshness(
    sites: DataFrame, metadata: DataFrame, max_age_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return the latest fetch and the longest gap between fetches per site and feed.

    Age is relative to the latest version overall. ``metadata`` holds all feeds, keyed by ``feed``.
    """
    version = col(VERSION_COLUMN)
    day_window = Window.partitionBy(*SERIES_KEYS, "day").orderBy(VERSION_COLUMN)
    daily_stats = (
        metadata.groupBy(*SERIES_KEYS, to_date(version).alias("day"), VERSION_COLUMN)
        .agg(count("*").alias("files"))
        .withColumn("gap", seconds_between(lag(version).over(day_window), version))
        .groupBy(*SERIES_KEYS, "day")
        .agg(
            F.sum("files").alias("files"),
            F.min(version).alias("first"),
            F.max(version).alias("last"),
            F.max("gap").alias("gap"),
        )
    )
    previous_version = lag("last").over(Window.partitionBy(*SERIES_KEYS).orderBy("day"))
    series_stats = (
        daily_stats.withColumn(
            "gap", greatest("gap", seconds_between(previous_version, col("first")))
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum("files").alias("files"),
            F.sum(when(col("day").isNull(), col("files"))).alias("undated_files"),
            F.max("last").alias("newest_version"),
            F.max("gap").alias("longest_gap_seconds"),
        )
    )
    expected_series = sites.select(
        "site_id", explode(lit([f.name for f in FEEDS])).alias("feed")
    )
    age = seconds_between(
        col("newest_version"), metadata.select(F.max(version)).scalar()
    )
    return expected_series.join(series_stats, SERIES_KEYS, "left").select(
        "site_id",
        "feed",
        coalesce("files", lit(0)).alias("files"),
        coalesce("undated_files", lit(0)).alias("undated_files"),
        "newest_version",
        age.alias("age_seconds"),
        "longest_gap_seconds",
        coalesce(age > max_age_seconds, lit(True)).alias("is_stale"),
    )


def match_nearest_fetches(
    weather: DataFrame, aq: DataFrame, tolerance_seconds: int = 600
) -> DataFrame:
    """As-of join each versioned weather file to its site's nearest AQ file within the tolerance.

    Ties go to the earlier file, then the smaller path. Both feeds' distinct versions are unioned
    into one timeline per site and hour, so only the previous and next AQ fetch are compared.
    """

    def hour_bucket(offset_seconds: int) -> Column:
        return floor(
            (to_epoch_seconds(col(VERSION_COLUMN)) + offset_seconds) / SECONDS_PER_HOUR
        )

    weather_files = weather.filter(col(VERSION_COLUMN).isNotNull())
    weather_fetches = (
        weather_files.select("site_id", VERSION_COLUMN)
        .distinct()
        .withColumn("hour", hour_bucket(0))
    )
    buckets_in_tolerance = sequence(
        hour_bucket(-tolerance_seconds), hour_bucket(tolerance_seconds)
    )
    aq_fetches = (
        aq.filter(col(VERSION_COLUMN).isNotNull())
        .groupBy("site_id", VERSION_COLUMN)
        .agg(
            struct(
                VERSION_COLUMN, F.min(SOURCE_FILE_COLUMN).alias(SOURCE_FILE_COLUMN)
            ).alias("offer")
        )
        .withColumn("hour", explode(buckets_in_tolerance))
    )

    candidates = []
    for direction in (asc, desc):
        hour_window = Window.partitionBy("site_id", "hour").orderBy(
            direction(VERSION_COLUMN)
        )
        nearest_aq = last("offer", ignorenulls=True).over(hour_window)
        gap = F.abs(nearest_aq[VERSION_COLUMN] - col(VERSION_COLUMN))
        candidate = struct(gap.alias("apart"), nearest_aq.alias("offer"))
        candidates.append(when(gap <= seconds_interval(tolerance_seconds), candidate))
    matches = (
        weather_fetches.unionByName(aq_fetches, allowMissingColumns=True)
        .withColumn("partner", least(*candidates)["offer"])
        .filter(col("offer").isNull())
    )
    return weather_files.join(matches, ["site_id", VERSION_COLUMN]).select(
        col(SOURCE_FILE_COLUMN).alias("weather_file"),
        "site_id",
        col(VERSION_COLUMN).alias("weather_version"),
        col("partner")[SOURCE_FILE_COLUMN].alias("aq_file"),
        seconds_between(col(VERSION_COLUMN), col("partner")[VERSION_COLUMN]).alias(
            "gap_seconds"
        ),
    )


def grid_point_periods(metadata: DataFrame) -> DataFrame:
    """Group consecutive files with the same grid point into validity periods per feed and site.

    ``metadata`` holds all feeds, keyed by ``feed``.
    """
    point = col("point")
    hour_window = Window.partitionBy(*SERIES_KEYS, "hour").orderBy(
        VERSION_COLUMN, SOURCE_FILE_COLUMN
    )
    aggregations = [
        F.max("elevation").alias("elevation"),
        F.min(VERSION_COLUMN).alias(VERSION_COLUMN),
        F.sum("files").alias("files"),
    ]
    segments = (
        metadata.dropna(subset=[VERSION_COLUMN, "latitude", "longitude"])
        .withColumn("hour", floor_to_hours(col(VERSION_COLUMN)))
        .withColumn("point", struct("latitude", "longitude"))
        .withColumn("moved", ~point.eqNullSafe(lag(point).over(hour_window)))
        .withColumns({"piece": count_if("moved").over(hour_window), "files": lit(1)})
        .groupBy(*SERIES_KEYS, "hour", "piece", "point")
        .agg(*aggregations)
    )

    # An hour's first segment continues the previous hour's run unless the grid point changed.
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("hour")
    continues_run = col("opening").eqNullSafe(lag("closing").over(series_window))
    offsets = (
        segments.groupBy(*SERIES_KEYS, "hour")
        .agg(
            min_by(point, "piece").alias("opening"),
            max_by(point, "piece").alias("closing"),
            F.max("piece").alias("pieces"),
        )
        .withColumn("new_runs", col("pieces") - continues_run.cast("int"))
        .withColumn("offset", F.sum("new_runs").over(series_window) - col("pieces"))
        .select(*SERIES_KEYS, "hour", "offset")
    )
    numbered_segments = segments.join(offsets, [*SERIES_KEYS, "hour"]).withColumn(
        "run", (col("offset") + col("piece")).cast("int")
    )

    # Also assign each segment to the previous run, whose valid_to is the next run's first version.
    is_own_run = col("period") == col("run")
    periods = (
        numbered_segments.withColumn("period", explode(array("run", col("run") - 1)))
        .filter(col("period") > 0)
        .groupBy(*SERIES_KEYS, "period")
    )
    return periods.agg(
        F.max(when(is_own_run, point["latitude"])).alias("latitude"),
        F.max(when(is_own_run, point["longitude"])).alias("longitude"),
        F.max(when(is_own_run, col("elevation"))).alias("elevation"),
        F.min(when(is_own_run, col(VERSION_COLUMN))).alias("valid_from"),
        F.min(when(~is_own_run, col(VERSION_COLUMN))).alias("valid_to"),
        F.sum(when(is_own_run, col("files"))).alias("files"),
    )
