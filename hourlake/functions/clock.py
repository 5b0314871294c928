"""Parsing and arithmetic for timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``date_format``, ``timestampdiff`` and ``unix_timestamp`` all convert through the
session time zone, which shifts timestamps that fall in its DST gap. These helpers avoid that.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    hour,
    lit,
    substring,
    to_date,
    translate,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` as ``timestamp_ntz``; null for other formats or invalid values."""
    well_formed = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z")
    return when(well_formed, text.try_cast("timestamp_ntz"))


def format_time(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm``; the inverse of :func:`parse_time`."""
    return translate(substring(time.cast("string"), 1, 16), " ", "T")


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` as a date; null for other formats or invalid values."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("long")


def to_epoch_seconds(time: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch seconds, for range frames and time buckets."""
    return seconds_between(lit("1970-01-01").cast("timestamp_ntz"), time)


def seconds_interval(seconds: Column | int) -> Column:
    """Convert seconds to an interval to add to a timestamp or compare with a time difference."""
    return expr("INTERVAL 1 SECOND") * seconds


def at_second_of_day(day: Column, second: Column | int) -> Column:
    """Return the ``timestamp_ntz`` that is ``second`` seconds after the start of ``day``."""
    return day.cast("timestamp_ntz") + seconds_interval(second)


def at_hour_zero(time: Column) -> Column:
    """Set the hour to 0, preserving minutes and seconds. A day's hourly rows share this value."""
    return time - seconds_interval(hour(time) * SECONDS_PER_HOUR)


def floor_to_hours(time: Column, hours: int = 1) -> Column:
    """Floor ``time`` to the start of its ``hours``-hour bucket, aligned to midnight."""
    return at_second_of_day(
        to_date(time), floor(hour(time) / hours) * (hours * SECONDS_PER_HOUR)
    )
