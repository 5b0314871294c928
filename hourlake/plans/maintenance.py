"""Migration and compaction jobs. They write new tables and never modify their input."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from hourlake.feeds import SOURCE_FILE_COLUMN, SITE_KEYS, VERSION_COLUMN, Feed
from hourlake.functions.reshape import split_feeds, union_feeds
from hourlake.operators.lineage import file_statuses
from hourlake.operators.versions import (
    StoredFeed,
    attach_version,
    claims,
    kept_readings,
    get_latest_per_day,
)
from hourlake.plans.steps import run_concurrently
from hourlake.sources.lake import Lake
from hourlake.sources.table import publish
from hourlake.sources.workspace import ScratchDir


def migrate_versions(stored: StoredFeed, feed: Feed, lake: Lake) -> DataFrame:
    """Move versions from the readings to the metadata, and return the migrated metadata.

    A file without a version falls back to the maximum version of its readings; ``origin`` records
    which source was used. All readings are rewritten without their version column.
    """
    legacy_versions = stored.readings.groupBy(SOURCE_FILE_COLUMN).agg(
        F.max(VERSION_COLUMN).alias("legacy_version"), count("*").alias("readings")
    )
    origin = (
        when(col(VERSION_COLUMN).isNotNull(), "metadata")
        .when(col("legacy_version").isNotNull(), "legacy")
        .otherwise("none")
    )
    migrated = stored.metadata.join(
        legacy_versions, SOURCE_FILE_COLUMN, "left"
    ).withColumns(
        {
            "origin": origin,
            VERSION_COLUMN: coalesce(VERSION_COLUMN, "legacy_version"),
            "readings": coalesce("readings", lit(0)),
        }
    )
    prefix = lake.silver(f"migrated_{feed.name}")
    published_metadata, _ = run_concurrently(
        lake.spark,
        partial(publish, migrated.drop("legacy_version"), f"{prefix}_metadata"),
        partial(publish, stored.readings.drop(VERSION_COLUMN), f"{prefix}_hourly"),
    )
    return published_metadata


def compact_readings(stored: Mapping[Feed, StoredFeed], lake: Lake) -> DataFrame:
    """Write each feed's current readings and a list of superseded files; return all file statuses.

    The compacted readings produce the same facts as the full set of readings.
    """
    claims_by_feed = {
        feed: attach_version(claims(readings), metadata, how="left")
        for feed, (readings, metadata) in stored.items()
    }
    with ScratchDir(lake.spark) as scratch:
        all_claims = scratch.save(union_feeds(claims_by_feed))
        latest = get_latest_per_day(
            all_claims.dropna(subset="day"), (*SITE_KEYS, "feed"), "day"
        )
        latest = scratch.save(latest)
        tables = {"file_statuses": file_statuses(all_claims, latest)}
        for feed, feed_claims in split_feeds(latest).items():
            tables[f"compacted_{feed.name}_hourly"] = kept_readings(
                stored[feed].readings, feed_claims
            )
        writes = [
            partial(publish, df, lake.silver(name)) for name, df in tables.items()
        ]
        statuses, *_ = run_concurrently(lake.spark, *writes)
    superseded = statuses.filter(col("status") == "superseded").select(
        "feed", SOURCE_FILE_COLUMN
    )
    publish(superseded, lake.silver("superseded_files"))
    return statuses
