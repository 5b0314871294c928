"""Parse landed files into typed documents and flatten them into the three normalized tables.

Parsing and flattening are stateless and need no shuffle, so they support batch and streaming input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    sort_array,
    struct,
    to_date,
    when,
)

from hourlake.feeds import (
    ENVELOPE_SCHEMA,
    SOURCE_FILE_COLUMN,
    SITE_KEYS,
    VERSION_COLUMN,
    Feed,
)
from hourlake.functions.clock import format_time, parse_time
from hourlake.functions.paths import file_version
from hourlake.functions.reshape import evaluate_once
from hourlake.functions.strict_json import (
    parse_with_end_marker,
    extract_single_object,
    strings_to_variants,
    has_valid_string_fields,
)


def with_parsed_document(
    files: DataFrame, feed: Feed, output_column: str, body: str = "body"
) -> DataFrame:
    """Parse ``body`` into ``output_column`` if it is one JSON object matching the feed's schema.

    Missing fields are null, unknown fields are ignored and integers are accepted as doubles. Any
    other type mismatch, such as a quoted number, makes the whole struct null.
    """
    schema = feed.document_schema
    parsed_with_marker = evaluate_once(
        parse_with_end_marker(col(body), strings_to_variants(schema))
    )
    parsed = col(output_column)
    typed = when(has_valid_string_fields(parsed, schema), parsed.try_cast(schema))
    return (
        files.withColumn(output_column, parsed_with_marker)
        .withColumn(output_column, extract_single_object(parsed))
        .withColumn(output_column, evaluate_once(typed))
    )


def parse_documents(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse each landed file into one raw row. Corrupt files keep their text, with null fields."""
    is_corrupt = col("document").isNull()
    return with_parsed_document(files, feed, "document").select(
        col("path").alias(SOURCE_FILE_COLUMN),
        "site_id",
        "document.*",
        is_corrupt.alias("is_corrupt"),
        when(is_corrupt, col("body")).alias("corrupt_text"),
    )


def to_readings(
    documents: DataFrame,
    feed: Feed,
    keys: Sequence[str] = SITE_KEYS,
    allow_missing_arrays: bool = False,
) -> DataFrame:
    """Explode each document's arrays into one reading per index, padding shorter ones with nulls.

    Measures keep their type, and unparseable timestamps become null. A document with a missing
    array produces no readings unless ``allow_missing_arrays`` is set.
    """
    arrays = {field: col("hourly")[field] for field in feed.fields}
    if allow_missing_arrays:
        arrays = {field: coalesce(array, F.array()) for field, array in arrays.items()}
    exploded = inline(arrays_zip(*arrays.values())).alias(*arrays)
    return documents.select(SOURCE_FILE_COLUMN, *keys, exploded).withColumn(
        "time", parse_time(col("time"))
    )


def to_units(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per document with each array's unit, unmodified, in ``<field>_unit``."""
    units = documents.select(SOURCE_FILE_COLUMN, "hourly_units.*").select(
        SOURCE_FILE_COLUMN, *feed.fields
    )
    return units.withColumnsRenamed({field: f"{field}_unit" for field in feed.fields})


def to_metadata(
    documents: DataFrame, feed: Feed, keys: Sequence[str] = SITE_KEYS
) -> DataFrame:
    """Return one row per document with its envelope fields and the version from its file name."""
    versioned = documents.withColumn(
        VERSION_COLUMN, file_version(col(SOURCE_FILE_COLUMN), feed)
    )
    return versioned.select(
        SOURCE_FILE_COLUMN, *keys, *ENVELOPE_SCHEMA.names, VERSION_COLUMN
    )


def to_stamped_readings(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return all readings with the version from their file name, or null if there is none."""
    versioned = documents.withColumn(
        VERSION_COLUMN, file_version(col(SOURCE_FILE_COLUMN), feed)
    )
    return to_readings(versioned, feed, (*SITE_KEYS, VERSION_COLUMN)).select(
        SOURCE_FILE_COLUMN, *SITE_KEYS, *feed.fields, VERSION_COLUMN
    )


def to_versioned_readings(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return the readings eligible for version resolution, each with its file's version.

    Readings without a file version or a valid timestamp are dropped.
    """
    readings = to_stamped_readings(documents, feed).filter(
        col(VERSION_COLUMN).isNotNull()
    )
    return readings.withColumn("time", evaluate_once(col("time"))).filter(
        isnotnull("time")
    )


def to_daily_documents(hourly_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Nest merged hourly rows into one ``hourly`` struct of parallel arrays per site and day.

    Rows are collected as structs, since collecting each measure would drop nulls and misalign the
    arrays. Repartitioning by site and day first avoids shuffling partially aggregated lists.
    """
    sorted_rows = sort_array(collect_list(struct("time", *measures)))
    daily_df = (
        hourly_df.withColumn("day", to_date("time"))
        .repartition("site_id", "day")
        .withColumn("time", format_time(col("time")))
        .groupBy("site_id", "day")
        .agg(sorted_rows.alias("rows"))
    )
    arrays = [col("rows")[field].alias(field) for field in ("time", *measures)]
    return daily_df.select("site_id", "day", struct(*arrays).alias("hourly"))
