"""Hourly coverage of the stored files, and per-site daily reports derived from it.

All reports build on :func:`summarize_file_days`, which aggregates to one row per file and day
before the first shuffle. It reads no measure columns and shuffles 1/24 as many rows as readings.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    getbit,
    hour,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    transform,
    when,
)

from hourlake.feeds import FEEDS, SOURCE_FILE_COLUMN, VERSION_COLUMN, Feed
from hourlake.functions.clock import (
    SECONDS_PER_HOUR,
    at_hour_zero,
    floor_to_hours,
    seconds_interval,
)
from hourlake.functions.reshape import alias_columns, union_feeds
from hourlake.operators.groups import with_sequence
from hourlake.operators.versions import StoredFeed, attach_version, get_latest_per_day

FEED_DAY_KEYS = ["site_id", "day", "feed"]


def summarize_file_days(stored_feeds: Mapping[Feed, StoredFeed]) -> DataFrame:
    """Return one row per feed, versioned file, site and day, with its ``readings`` count.

    Bit ``h`` of the ``hour_bits`` mask is set if there is a reading ``h`` hours after ``origin``.
    The origin is normally midnight; readings that are not on the hour get separate rows.
    """
    hour_bit = call_function("shiftleft", lit(1), hour("time"))
    origin = at_hour_zero(col("time")).alias("origin")
    summaries = {}
    for feed, tables in stored_feeds.items():
        readings, metadata = tables.timed()
        version_columns = [VERSION_COLUMN] if VERSION_COLUMN in readings.columns else []
        file_days = readings.groupBy(
            SOURCE_FILE_COLUMN, "site_id", origin, *version_columns
        ).agg(bit_or(hour_bit).alias("hour_bits"), count("*").alias("readings"))
        summaries[feed] = attach_version(file_days, metadata).filter(
            col(VERSION_COLUMN).isNotNull()
        )
    return union_feeds(summaries).withColumn("day", to_date("origin"))


def _explode_hour_bits(hour_bits: Column) -> Column:
    """Explode an hour bitmask into one timestamp per set bit."""
    hours = F.filter(sequence(lit(0), lit(23)), lambda h: getbit(hour_bits, h) == 1)
    return explode(
        transform(
            hours, lambda h: col("origin") + seconds_interval(h * SECONDS_PER_HOUR)
        )
    )


def _current_hour_bits(stored_feeds: Mapping[Feed, StoredFeed]) -> DataFrame:
    """Pivot each feed's latest bitmask and version into ``<feed>_bits`` and ``<feed>_version``."""
    aggregations = {}
    for feed in FEEDS:
        is_feed = col("feed") == feed.name
        aggregations[f"{feed.name}_bits"] = bit_or(
            when(is_feed, col("hour_bits")).otherwise(0)
        )
        aggregations[f"{feed.name}_version"] = F.max(when(is_feed, col(VERSION_COLUMN)))
    latest = get_latest_per_day(
        summarize_file_days(stored_feeds), ("site_id", "feed"), time="day"
    )
    return latest.groupBy("site_id", "day", "origin").agg(*alias_columns(aggregations))


def fact_times(stored_feeds: Mapping[Feed, StoredFeed]) -> DataFrame:
    """Return the distinct timestamps of the hourly facts without building the fact table."""
    matched_bits = col("weather_bits").bitwiseAND(col("aq_bits"))
    days = (
        _current_hour_bits(stored_feeds)
        .groupBy("origin")
        .agg(bit_or(matched_bits).alias("shared"))
    )
    return days.select(_explode_hour_bits(col("shared")).alias("time"))


def daily_coverage(stored_feeds: Mapping[Feed, StoredFeed]) -> DataFrame:
    """Count the current hours present in both feeds or in only one, per site and day."""
    weather_bits = col("weather_bits")
    aq_bits = col("aq_bits")
    hour_masks = {
        "matched_hours": weather_bits.bitwiseAND(aq_bits),
        "weather_only_hours": weather_bits.bitwiseAND(bitwise_not(aq_bits)),
        "aq_only_hours": aq_bits.bitwiseAND(bitwise_not(weather_bits)),
    }
    return (
        _current_hour_bits(stored_feeds)
        .groupBy("site_id", "day")
        .agg(
            *[F.sum(bit_count(bits)).alias(name) for name, bits in hour_masks.items()],
            F.max("weather_version").alias("weather_version"),
            F.max("aq_version").alias("aq_version"),
        )
    )


def find_incomplete_ranges(coverage: DataFrame) -> DataFrame:
    """Find each site's date ranges with under 24 matched hours a day in :func:`daily_coverage`.

    Dates with no readings are included if they fall between two dates with readings. They are
    never materialized as rows: each covered day's range extends over the gap that follows it.
    """
    site_window = Window.partitionBy("site_id").orderBy("day")
    is_complete = col("matched_hours") >= 24
    ranges = coverage.select(
        "site_id",
        count_if(is_complete).over(site_window).alias("complete_days_so_far"),
        date_add("day", is_complete.cast("int")).alias("first"),
        coalesce(date_sub(lead("day").over(site_window), 1), "day").alias("last"),
        when(is_complete, 0).otherwise(col("matched_hours")).alias("matched_hours"),
    )
    num_days = (datediff(F.max("last"), F.min("first")) + 1).cast("long")
    return (
        ranges.filter(col("first") <= col("last"))
        .groupBy("site_id", "complete_days_so_far")
        .agg(
            F.min("first").alias("start_date"),
            F.max("last").alias("end_date"),
            num_days.alias("days"),
            (24 * num_days - F.sum("matched_hours")).alias("missing_hours"),
        )
        .drop("complete_days_so_far")
    )


def version_history(stored_feeds: Mapping[Feed, StoredFeed]) -> DataFrame:
    """Return every version per feed, site and day, with its validity period.

    The number of fetches for a day is unbounded, so its versions are sorted in hourly buckets.
    """
    version_keys = [*FEED_DAY_KEYS, VERSION_COLUMN]
    is_file_level = col(SOURCE_FILE_COLUMN).isNotNull()
    # Files and hours are distinct counts at different grains; grouping sets get both in one pass.
    subtotals = (
        summarize_file_days(stored_feeds)
        .groupingSets(
            [[*version_keys, SOURCE_FILE_COLUMN], [*version_keys, "origin"]],
            *version_keys,
            SOURCE_FILE_COLUMN,
            "origin",
        )
        .agg(
            F.sum("readings").alias("readings"),
            bit_count(bit_or("hour_bits")).alias("hours"),
        )
    )
    versions = subtotals.groupBy(*version_keys).agg(
        count(SOURCE_FILE_COLUMN).alias("files"),
        F.sum(when(is_file_level, col("readings"))).alias("readings"),
        F.sum(when(~is_file_level, col("hours"))).alias("hours"),
    )
    return with_sequence(
        versions, FEED_DAY_KEYS, VERSION_COLUMN, floor_to_hours(col(VERSION_COLUMN))
    ).select(
        "feed",
        "site_id",
        "day",
        col(VERSION_COLUMN).alias("valid_from"),
        col("next").alias("valid_to"),
        col("position").cast("int").alias("revision"),
        "files",
        "readings",
        "hours",
    )


def find_dropped_hours(stored_feeds: Mapping[Feed, StoredFeed]) -> DataFrame:
    """Find hours dropped from a day's latest version, with the last file that contained them."""
    # Only the latest version of each distinct bitmask matters, which leaves a few rows per day.
    latest_per_mask = _select_latest_file(
        summarize_file_days(stored_feeds), [*FEED_DAY_KEYS, "origin", "hour_bits"]
    )
    day_window = Window.partitionBy(*FEED_DAY_KEYS)
    origin_window = Window.partitionBy(*FEED_DAY_KEYS, "origin")
    bits_if_latest = when(
        col(VERSION_COLUMN) == col("winning_version"), col("hour_bits")
    )
    current_bits = bit_or(bits_if_latest.otherwise(0)).over(origin_window)
    dropped_hours = (
        latest_per_mask.withColumn(
            "winning_version", F.max(VERSION_COLUMN).over(day_window)
        )
        .withColumn("lost_bits", col("hour_bits").bitwiseAND(bitwise_not(current_bits)))
        .filter(col("lost_bits") != 0)
        .withColumn("time", _explode_hour_bits(col("lost_bits")))
    )
    return _select_latest_file(
        dropped_hours, [*FEED_DAY_KEYS, "time", "winning_version"]
    ).select(
        "feed",
        "site_id",
        "time",
        "winning_version",
        col(VERSION_COLUMN).alias("last_version"),
        col(SOURCE_FILE_COLUMN).alias("last_file"),
    )


def _select_latest_file(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest version and its file per ``keys``, breaking ties by smallest path."""
    version_desc_key = lit("1970-01-01").cast("timestamp_ntz") - col(VERSION_COLUMN)
    return df.groupBy(*keys).agg(
        F.max(VERSION_COLUMN).alias(VERSION_COLUMN),
        F.min(struct(version_desc_key, SOURCE_FILE_COLUMN))[SOURCE_FILE_COLUMN].alias(
            SOURCE_FILE_COLUMN
        ),
    )
