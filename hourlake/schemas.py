"""The schemas of the tables that the library reads and writes."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from hourlake.comfort import CURVES, PRESSURE_DELTA
from hourlake.feeds import (
    ENVELOPE_SCHEMA,
    SOURCE_FILE_COLUMN,
    MEASURES,
    VERSION_COLUMN,
    Feed,
)


def columns(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def schema(*field_groups: Iterable[StructField]) -> StructType:
    return StructType([field for group in field_groups for field in group])


SITE_ID = columns(LongType(), "site_id")
TIME = columns(TimestampNTZType(), "time")
LINEAGE = columns(StringType(), SOURCE_FILE_COLUMN) + SITE_ID
FILE_VERSION = columns(TimestampNTZType(), VERSION_COLUMN)
FEED = columns(StringType(), "feed")
PROFILE_ID = columns(StringType(), "thresholds_id")

LANDED_FILES = schema(
    columns(StringType(), "path"),
    SITE_ID,
    columns(TimestampNTZType(), "landed_at"),
    columns(StringType(), "body"),
)
METADATA = schema(LINEAGE, ENVELOPE_SCHEMA, FILE_VERSION)
HOURS = schema(SITE_ID, TIME, columns(DoubleType(), *MEASURES))
FACTS = schema(HOURS, columns(DoubleType(), PRESSURE_DELTA), PROFILE_ID)
FACT_CHANGES = schema(FACTS, columns(LongType(), "change", "update"))
LOADED_DAYS = schema(FEED, SITE_ID, columns(DateType(), "day"), FILE_VERSION)
VERSIONED_HOURS = schema(
    HOURS, columns(TimestampNTZType(), "weather_version", "aq_version")
)
TIMES = schema(
    TIME, columns(DateType(), "day"), columns(IntegerType(), "week", "month", "year")
)
SITES = schema(
    SITE_ID,
    columns(StringType(), "site_name", "district"),
    columns(DoubleType(), "latitude", "longitude"),
    columns(StringType(), "timezone"),
    PROFILE_ID,
)
REQUESTS = schema(
    columns(LongType(), "request_id"),
    SITE_ID,
    columns(StringType(), "start_date", "end_date"),
    columns(TimestampNTZType(), "requested_at"),
)
RANGES = schema(SITE_ID, columns(DateType(), "first_day", "last_day"))

# Semi-structured tables, whose fields are discovered from the source files.
VARIANTS = schema(
    LINEAGE,
    columns(BooleanType(), "is_corrupt"),
    columns(StringType(), "corrupt_text"),
    columns(VariantType(), "content"),
    columns(StringType(), "shape"),
)
MEASURE_READINGS = schema(
    FEED,
    LINEAGE,
    columns(StringType(), "measure"),
    columns(IntegerType(), "position"),
    TIME,
    columns(DoubleType(), "value"),
)
MEASURE_UNITS = schema(
    FEED, columns(StringType(), SOURCE_FILE_COLUMN, "measure", "unit")
)
LOOSE_METADATA = schema(
    FEED,
    LINEAGE,
    columns(MapType(StringType(), StringType()), "envelope"),
    FILE_VERSION,
)

# The bound columns of the thresholds dimension, in table order, with their built-in values.
BUILT_IN_BOUNDS = {
    f"{metric}_{bound}": value
    for metric, curve in CURVES.items()
    for bound, value in curve.bounds(("pos_slope", "neg_slope", "peak")).items()
}
PROFILES = schema(PROFILE_ID, columns(IntegerType(), *BUILT_IN_BOUNDS))


def documents(feed: Feed) -> StructType:
    return schema(LINEAGE, feed.document_schema)


def raw_document_schema(feed: Feed) -> StructType:
    return schema(
        documents(feed),
        columns(BooleanType(), "is_corrupt"),
        columns(StringType(), "corrupt_text"),
    )


def readings(feed: Feed) -> StructType:
    return schema(LINEAGE, TIME, columns(DoubleType(), *feed.measures))


def versioned_readings(feed: Feed) -> StructType:
    return schema(readings(feed), FILE_VERSION)


def units(fields: Iterable[str]) -> StructType:
    return schema(
        columns(
            StringType(), SOURCE_FILE_COLUMN, *[f"{field}_unit" for field in fields]
        )
    )
