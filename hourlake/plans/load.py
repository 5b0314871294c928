"""The single write path to the normalized tables, used by the daily job, refreshes and backfills.

Loads are idempotent: each step appends only rows that are not already stored, so a file ingested
by two jobs is not duplicated.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hourlake.feeds import SOURCE_FILE_COLUMN, Feed
from hourlake.operators.documents import to_metadata, to_stamped_readings, to_units
from hourlake.operators.requests import filter_by_ranges
from hourlake.operators.sizing import fits_broadcast
from hourlake.operators.versions import StoredFeed, attach_version, claims
from hourlake.plans.steps import run_concurrently
from hourlake.sources.files import read_state_file, write_state_file
from hourlake.sources.lake import Lake


def load_feed(
    documents: DataFrame, feed: Feed, lake: Lake, ranges: DataFrame | None = None
) -> None:
    """Store the documents' readings, metadata and units, optionally filtered to ``ranges``."""
    readings = to_stamped_readings(documents, feed)
    if ranges is not None:
        readings = filter_by_ranges(readings, ranges)
        matched_files = readings.select(SOURCE_FILE_COLUMN).distinct()
        documents = documents.drop("hourly").join(
            matched_files, SOURCE_FILE_COLUMN, "left_semi"
        )
    run_concurrently(
        lake.spark,
        partial(_store_readings, readings, feed, lake),
        partial(lake.metadata(feed).append_new, to_metadata(documents, feed)),
        partial(lake.units(feed).append_new, to_units(documents, feed)),
    )


def load_documents(
    documents: Mapping[Feed, DataFrame], lake: Lake, ranges: DataFrame | None = None
) -> None:
    """Run :func:`load_feed` for each feed concurrently."""
    steps = [
        partial(load_feed, df, feed, lake, ranges) for feed, df in documents.items()
    ]
    run_concurrently(lake.spark, *steps)


def has_imported_readings(lake: Lake) -> bool:
    return bool(read_state_file(lake.spark, lake.silver("_adopted")))


def adopt_stored(stored: Mapping[Feed, StoredFeed], lake: Lake) -> None:
    """Import external readings and metadata that predate the lake. Runs only once per lake.

    The imported copy makes later updates cheap: each row carries its version, and partitions can
    be read individually. The source tables are not modified.
    """
    if has_imported_readings(lake):
        return
    steps = []
    for feed, (readings, metadata) in stored.items():
        steps.append(partial(_import_readings, readings, metadata, feed, lake))
        steps.append(partial(lake.metadata(feed).append_new, metadata))
    run_concurrently(lake.spark, *steps)
    write_state_file(lake.spark, lake.silver("_adopted"), "yes")


def _import_readings(
    readings: DataFrame, metadata: DataFrame, feed: Feed, lake: Lake
) -> None:
    if fits_broadcast(metadata, metadata.count()):
        _store_readings(
            attach_version(readings, broadcast(metadata), "left"), feed, lake
        )
        return
    days = claims(readings).withColumnRenamed("day", "time")
    lake.backlog.add(attach_version(days, metadata), feed)
    lake.readings(feed).append_with_versions(readings, metadata)


def _store_readings(readings: DataFrame, feed: Feed, lake: Lake) -> None:
    lake.backlog.add(readings, feed)
    lake.readings(feed).append_new(readings)
