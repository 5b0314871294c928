"""Routing, validation and data recovery for landed files."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    exists,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructField, StructType, VariantType

from hourlake.feeds import FEEDS, MEASURES, VERSION_COLUMN, Feed
from hourlake.functions.clock import (
    SECONDS_PER_HOUR,
    floor_to_hours,
    parse_time,
    seconds_interval,
    seconds_between,
)
from hourlake.functions.paths import (
    feed_name,
    file_name,
    file_version,
    infer_file_version,
)
from hourlake.functions.reshape import evaluate_once
from hourlake.functions.strict_json import (
    json_type,
    lenient_number,
    parse_with_end_marker,
    extract_single_object,
)
from hourlake.operators.documents import with_parsed_document


def route_files(files: DataFrame) -> DataFrame:
    """Add each file's name, feed, version and delay in seconds from fetch to landing."""
    path = col("path")
    routed = files.withColumns(
        {
            "file_name": file_name(path),
            "feed": feed_name(path),
            VERSION_COLUMN: infer_file_version(path),
        }
    )
    return routed.withColumn(
        "delay_seconds", seconds_between(col(VERSION_COLUMN), col("landed_at"))
    )


def arrivals_per_hour(
    files: DataFrame, late_after_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count files, bytes, undated and late files per feed and landing hour (batch or streaming)."""
    is_late = col("landed_at") - col(VERSION_COLUMN) > seconds_interval(
        late_after_seconds
    )
    return (
        route_files(files)
        .groupBy(
            coalesce("feed", lit("other")).alias("feed"),
            floor_to_hours(col("landed_at")).alias("hour_start"),
        )
        .agg(
            count("*").alias("files"),
            F.sum(octet_length("body")).alias("body_bytes"),
            count_if(col(VERSION_COLUMN).isNull()).alias("undated_files"),
            count_if(is_late).alias("late_files"),
            F.max("delay_seconds").alias("max_delay_seconds"),
        )
    )


def with_validation_verdict(files: DataFrame) -> DataFrame:
    """Add ``verdict``: the first validation check that a file fails, or ``ok``.

    The checks catch files that would be skipped or would introduce bad data.
    """
    routed = files.withColumn("_feed", feed_name(col("path")))
    verdict = when(col("_feed").isNull(), "stray_name")
    for feed in FEEDS:
        is_feed = col("_feed") == feed.name
        with_feed_body = routed.withColumn("_body", when(is_feed, col("body")))
        routed = with_parsed_document(
            with_feed_body, feed, f"_{feed.name}", body="_body"
        )
        verdict = verdict.when(is_feed, _validate_document(col(f"_{feed.name}"), feed))
    return routed.select(*files.columns, evaluate_once(verdict).alias("verdict"))


def _validate_document(document: Column, feed: Feed) -> Column:
    hourly = document["hourly"]
    times = hourly["time"]
    lengths = [array_size(hourly[field]) for field in feed.fields]
    return (
        when(document.isNull(), "corrupt")
        .when(file_version(col("path"), feed).isNull(), "no_version")
        .when(hourly.isNull(), "no_hourly")
        .when(reduce(or_, (length.isNull() for length in lengths)), "missing_array")
        .when(least(*lengths) != greatest(*lengths), "ragged")
        .when(array_size(times) == 0, "no_hours")
        .when(exists(times, lambda text: parse_time(text).isNull()), "bad_time")
        .when(array_size(array_distinct(times)) < array_size(times), "repeated_hour")
        .otherwise("ok")
    )


def recover_readings(files: DataFrame) -> DataFrame:
    """Recover readings that strict parsing drops because of a missing array or quoted numbers.

    Returns one row per element of the file's time array. Quoted plain decimals are cast to
    numbers, and any other non-numeric value becomes null.
    """
    variant_schema = StructType(
        [StructField(field, VariantType()) for field in ("time", *MEASURES)]
    )
    parsed = parse_with_end_marker(
        col("body"), StructType([StructField("hourly", variant_schema)])
    )
    documents = (
        files.withColumn("feed", feed_name(col("path")))
        .filter(col("feed").isNotNull())
        .withColumn("framed", evaluate_once(parsed))
        .withColumn("hourly", extract_single_object(col("framed"))["hourly"])
    )

    malformed_conditions, arrays = [], {}
    for feed in FEEDS:
        is_feed = col("feed") == feed.name
        for measure in feed.measures:
            malformed_conditions.append(
                is_feed & _is_malformed_array(col("hourly")[measure])
            )
            numbers = transform(
                _variant_elements(col("hourly")[measure]), lenient_number
            )
            arrays[measure] = coalesce(when(is_feed, numbers), array())

    times = _variant_elements(col("hourly.time"))
    exploded_readings = posexplode(arrays_zip("time", *MEASURES)).alias(
        "position", "reading"
    )
    return (
        documents.filter(reduce(or_, malformed_conditions))
        .withColumns(arrays | {"time": times, "hours": array_size(times)})
        .select("path", "site_id", "feed", "hours", exploded_readings)
        .filter(col("position") < col("hours"))
        .select("path", "position", "site_id", "feed", "reading.*")
        .withColumn("time", parse_time(col("time").try_cast("string")))
    )


def _variant_elements(variant: Column) -> Column:
    return try_variant_get(variant, "$", "array<variant>")


def _is_malformed_array(variant: Column) -> Column:
    """Check whether a variant is not an array or contains a string.

    Only string and mixed-type arrays need their elements inspected.
    """
    variant_type = json_type(variant)
    contains_string = exists(
        _variant_elements(variant), lambda element: json_type(element) == "STRING"
    )
    return when(
        variant_type.isin("ARRAY<STRING>", "ARRAY<VARIANT>"), contains_string
    ).otherwise(~variant_type.startswith("ARRAY"))
