"""Enrich stored readings with the units and UTC offset of their source files.

The units and metadata tables have one row per file and grow with the readings, so they are
broadcast only while they are small.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    convert_timezone,
    expr,
    least,
    lit,
    lower,
    posexplode,
    trim,
    when,
)

from hourlake.feeds import SOURCE_FILE_COLUMN, MEASURES, Feed
from hourlake.functions.clock import SECONDS_PER_HOUR, at_hour_zero, seconds_interval
from hourlake.functions.reshape import alias_columns, union_feeds
from hourlake.functions.zones import resolve_timezone
from hourlake.operators.sizing import join_lookup
from hourlake.operators.versions import StoredFeed

# Conversions to °C or km/h, keyed by lowercase source unit.
TO_CELSIUS = {"°c": lambda x: x, "°f": lambda x: (x - 32) / 1.8}
TO_KMH = {
    "km/h": lambda x: x,
    "mp/h": lambda x: x * 1.609344,
    "m/s": lambda x: x * 3.6,
    "kn": lambda x: x * 1.852,
}
CONVERSIONS = {
    "temperature_2m": TO_CELSIUS,
    "apparent_temperature": TO_CELSIUS,
    "wind_speed_10m": TO_KMH,
}


def join_files(readings: DataFrame, files: DataFrame) -> DataFrame:
    """Left join readings to a per-file lookup table on the source file."""
    joined = join_lookup(readings, files, [SOURCE_FILE_COLUMN], "left")
    return joined.select(*readings.columns, *files.drop(SOURCE_FILE_COLUMN).columns)


def with_units(readings: DataFrame, units: DataFrame) -> DataFrame:
    """Add the source file's unit columns, which are null if the file has no units row."""
    return join_files(readings, units)


def with_utc(readings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add the file's UTC offset and ``time_utc``. One offset applies to all readings in a file."""
    joined = join_files(
        readings, metadata.select(SOURCE_FILE_COLUMN, "utc_offset_seconds")
    )
    return joined.withColumn(
        "time_utc", col("time") - seconds_interval(col("utc_offset_seconds"))
    )


def utc_readings(stored: Mapping[Feed, StoredFeed]) -> DataFrame:
    """Union the readings of all feeds, with both local and UTC timestamps."""
    unioned = union_feeds({feed: with_utc(*tables) for feed, tables in stored.items()})
    return unioned.select(
        "feed",
        SOURCE_FILE_COLUMN,
        "site_id",
        "time",
        "utc_offset_seconds",
        "time_utc",
        *MEASURES,
    )


def to_standard_units(readings: DataFrame, units: DataFrame) -> DataFrame:
    """Convert temperatures to °C and wind speed to km/h, and add a ``units_known`` flag.

    A value with an unknown unit becomes null and makes the flag false. Unit names are matched once
    per file, ignoring case and surrounding spaces.
    """
    unit_indices, converted = {}, {}
    for measure, conversions in CONVERSIONS.items():
        normalized_unit = lower(trim(f"{measure}_unit"))
        unit_indices[f"{measure}_unit"] = array_position(
            lit(list(conversions)), normalized_unit
        )
        converted[measure] = coalesce(
            *[
                when(col(f"{measure}_unit") == position, convert(col(measure)))
                for position, convert in enumerate(conversions.values(), start=1)
            ]
        )
    all_known = least(*[coalesce(unit_col, lit(0)) for unit_col in unit_indices]) > 0
    joined = join_files(
        readings, units.select(SOURCE_FILE_COLUMN, *alias_columns(unit_indices))
    )
    return joined.withColumns(converted | {"units_known": all_known}).drop(
        *unit_indices
    )


def find_utc_offset_mismatches(stored: Mapping[Feed, StoredFeed]) -> DataFrame:
    """Find files whose UTC offset differs from their time zone's actual offset for any reading.

    Files without an offset or without an exact IANA zone name are skipped. Readings are aggregated
    per file and day before the shuffle. No zone changes its offset twice in a day, so a day is
    checked hour by hour only if its first or last hour has a mismatch.
    """

    def has_mismatch(local_time: Column) -> Column:
        utc_time = local_time - seconds_interval(col("utc_offset_seconds"))
        return convert_timezone(lit("UTC"), col("zone"), utc_time) != local_time

    day_start = col("origin")
    needs_hourly_check = col("in_doubt")
    count = col("count")
    reading_counts = when(needs_hourly_check, col("by_hour")).otherwise(
        array("readings")
    )
    hour_start = day_start + seconds_interval(col("hour") * SECONDS_PER_HOUR)
    return (
        union_feeds(
            {feed: _file_days_with_zone(tables) for feed, tables in stored.items()}
        )
        .withColumn(
            "in_doubt",
            has_mismatch(day_start)
            | has_mismatch(day_start + seconds_interval(23 * SECONDS_PER_HOUR)),
        )
        .select("*", posexplode(reading_counts).alias("hour", "count"))
        .withColumn(
            "shifted_time",
            when(
                needs_hourly_check & (count > 0) & has_mismatch(hour_start), hour_start
            ),
        )
        .groupBy("feed", SOURCE_FILE_COLUMN, "timezone", "utc_offset_seconds")
        .agg(
            F.sum(count).alias("readings"),
            F.sum(when(col("shifted_time").isNotNull(), count)).alias(
                "shifted_readings"
            ),
            F.min("shifted_time").alias("first_shifted"),
            F.max("shifted_time").alias("last_shifted"),
        )
        .filter(col("shifted_readings") > 0)
    )


def _file_days_with_zone(stored: StoredFeed) -> DataFrame:
    """Count ``readings`` per file and day, in total and ``by_hour``, and add the file's ``zone``."""
    hourly_counts = [expr(f"count_if(hour = {hour})") for hour in range(24)]
    file_days = (
        stored.timed()
        .readings.withColumn("hour", F.hour("time"))
        .groupBy(SOURCE_FILE_COLUMN, at_hour_zero(col("time")).alias("origin"))
        .agg(F.count("*").alias("readings"), array(*hourly_counts).alias("by_hour"))
    )
    zone = resolve_timezone(stored.metadata.sparkSession, "timezone").alias("zone")
    return file_days.join(
        stored.metadata.select(
            SOURCE_FILE_COLUMN, "timezone", "utc_offset_seconds", zone
        ),
        SOURCE_FILE_COLUMN,
    )
