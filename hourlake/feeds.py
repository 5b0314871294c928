"""The two feed definitions, their document schemas and the column names shared by all tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

SOURCE_FILE_COLUMN = "_source_file"
VERSION_COLUMN = "source_file_timestamp"

# Key columns that identify a time series. Pass no keys for single-site data.
SITE_KEYS = ("site_id",)

# Document-level metadata describing the fetch and the grid point it returned.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("generationtime_ms", DoubleType()),
        StructField("utc_offset_seconds", IntegerType()),
        StructField("timezone", StringType()),
        StructField("timezone_abbreviation", StringType()),
        StructField("elevation", DoubleType()),
    ]
)


@dataclass(frozen=True)
class Feed:
    """A source of hourly measures whose files are named ``<name>_<UTC fetch time>.json``."""

    name: str
    measures: tuple[str, ...]

    @property
    def fields(self) -> tuple[str, ...]:
        """Names of the parallel arrays under ``hourly``, also the keys of ``hourly_units``."""
        return ("time", *self.measures)

    @property
    def file_glob(self) -> str:
        return f"{self.name}_*.json"

    @property
    def document_schema(self) -> StructType:
        units = StructType([StructField(field, StringType()) for field in self.fields])
        hourly = StructType(
            [StructField("time", ArrayType(StringType()))]
            + [
                StructField(measure, ArrayType(DoubleType()))
                for measure in self.measures
            ]
        )
        return StructType(
            [
                *ENVELOPE_SCHEMA,
                StructField("hourly_units", units),
                StructField("hourly", hourly),
            ]
        )


# Measure names match the field names in each feed's source documents.
WEATHER = Feed(
    "weather",
    (
        "temperature_2m",
        "relative_humidity_2m",
        "apparent_temperature",
        "wind_speed_10m",
        "surface_pressure",
        "cloud_cover",
        "uv_index",
    ),
)
AQ = Feed("aq", ("pm2_5", "ozone", "european_aqi"))

FEEDS = (WEATHER, AQ)
MEASURES = WEATHER.measures + AQ.measures
