"""Lineage audits that find incomplete, superseded and duplicate stored files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from hourlake.feeds import SOURCE_FILE_COLUMN, VERSION_COLUMN, Feed
from hourlake.functions.reshape import union_feeds, union_all
from hourlake.operators.groups import with_group_summary
from hourlake.operators.versions import StoredFeed
from hourlake.sources.workspace import ScratchDir


def incomplete_files(stored: Mapping[Feed, StoredFeed], units: DataFrame) -> DataFrame:
    """Find files that are in some but not all of the readings, metadata and units tables.

    The tables are unioned and grouped once, so readings are pre-aggregated before the shuffle.
    """
    file_refs = [units.select(SOURCE_FILE_COLUMN, lit(1).alias("units"))]
    for readings, metadata in stored.values():
        file_refs.append(
            readings.select(SOURCE_FILE_COLUMN, "site_id", lit(1).alias("reading"))
        )
        file_refs.append(
            metadata.select(SOURCE_FILE_COLUMN, "site_id", lit(1).alias("metadata"))
        )
    files = (
        union_all(file_refs)
        .groupBy(SOURCE_FILE_COLUMN)
        .agg(
            F.min("site_id").alias("site_id"),
            count("reading").alias("readings"),
            (count("metadata") > 0).alias("has_metadata"),
            (count("units") > 0).alias("has_units"),
        )
    )
    return files.filter(
        (col("readings") == 0) | ~col("has_metadata") | ~col("has_units")
    )


def file_statuses(claims: DataFrame, latest_claims: DataFrame) -> DataFrame:
    """Classify the files of all feeds by how many of their readings are still current."""
    is_usable = col(VERSION_COLUMN).isNotNull() & col("day").isNotNull()
    stored_counts = claims.select(
        "feed",
        SOURCE_FILE_COLUMN,
        "readings",
        when(is_usable, col("readings")).alias("usable_readings"),
    )
    current_counts = latest_claims.select(
        "feed", SOURCE_FILE_COLUMN, col("readings").alias("kept_readings")
    )
    count_cols = ["readings", "usable_readings", "kept_readings"]
    num_usable = col("usable_readings")
    num_current = col("kept_readings")
    status = (
        when(num_usable == 0, "unusable")
        .when(num_current == 0, "superseded")
        .when(num_current == num_usable, "current")
        .otherwise("mixed")
    )
    return (
        union_all([stored_counts, current_counts])
        .groupBy("feed", SOURCE_FILE_COLUMN)
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols])
        .withColumn("status", status)
    )


def compute_fingerprints(readings: DataFrame, feed: Feed) -> DataFrame:
    """Compute each file's reading count and a ``fingerprint`` of its timestamps and values.

    The fingerprint sums two independent 64-bit hashes of every reading, so it is order-independent
    but sensitive to duplicates. The hashes are summed in 32-bit halves to avoid overflow.
    """
    # xxhash64 skips nulls, so include a bitmask of the null fields.
    null_mask = sum(
        col(field).isNull().cast("int") * 2**i for i, field in enumerate(feed.fields)
    )
    hashes = {
        f"hash_{salt}": xxhash64(lit(salt), null_mask, *feed.fields) for salt in (1, 2)
    }
    hash_sums = [
        F.sum(half)
        for name in hashes
        for half in (shiftrightunsigned(name, 32), col(name).bitwiseAND(0xFFFFFFFF))
    ]
    return (
        readings.withColumns(hashes)
        .groupBy("site_id", SOURCE_FILE_COLUMN)
        .agg(count("*").alias("readings"), array(*hash_sums).alias("fingerprint"))
    )


def repeated_files(
    readings: Mapping[Feed, DataFrame], scratch: ScratchDir
) -> DataFrame:
    """Find files whose readings duplicate those of another file for the same feed and site."""
    fingerprints = union_feeds(
        {feed: compute_fingerprints(df, feed) for feed, df in readings.items()}
    )
    content_keys = ["site_id", "feed", "readings", "fingerprint"]
    grouped = with_group_summary(
        scratch.save(fingerprints), content_keys, SOURCE_FILE_COLUMN
    )
    return grouped.filter(col("size") > 1).select(
        "feed",
        "site_id",
        SOURCE_FILE_COLUMN,
        col("smallest").alias("first_file"),
        col("size").alias("copies"),
        "readings",
    )
