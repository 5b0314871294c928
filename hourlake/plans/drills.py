"""Simulations that run the jobs on real input to verify recovery on a given cluster and storage.

Each simulation uses its own directory and delivers its input in two batches.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from hourlake.feeds import SOURCE_FILE_COLUMN, Feed
from hourlake.functions.paths import infer_file_version
from hourlake.functions.reshape import union_all
from hourlake.plans.daily import run_daily
from hourlake.plans.refresh import merge_documents
from hourlake.sources.lake import Lake
from hourlake.sources.landing import LandingTable
from hourlake.streaming.ingest import ingest


def simulate_restart(files: DataFrame, lake: Lake) -> None:
    """Stop the first run before it publishes, resume with all files, then run without new ones."""
    landing = LandingTable(lake.spark, f"{lake.root}/landing")
    earlier_files, latest_files = _split_at_last_date(files)
    landing.table.append(earlier_files)
    ingest(landing, lake)
    landing.table.append(latest_files)
    run_daily(landing, lake.root)
    run_daily(landing, lake.root)


def simulate_next_day(files: DataFrame, lake: Lake) -> None:
    """Publish the earlier files, then incrementally merge those from the latest landing date."""
    landing = LandingTable(lake.spark, f"{lake.root}/landing")
    for batch in _split_at_last_date(files):
        landing.table.append(batch)
        run_daily(landing, lake.root, incremental=True)


def merge_newest_first(documents: Mapping[Feed, DataFrame], lake: Lake) -> None:
    """Simulate out-of-order arrival: merge the latest fetch date's documents before older ones."""
    fetch_date = to_date(infer_file_version(col(SOURCE_FILE_COLUMN)))
    paths = union_all(df.select(SOURCE_FILE_COLUMN) for df in documents.values())
    is_latest = fetch_date.eqNullSafe(paths.agg(F.max(fetch_date)).first()[0])
    for predicate in (is_latest, ~is_latest):
        merge_documents(
            {feed: df.filter(predicate) for feed, df in documents.items()}, lake
        )


def _split_at_last_date(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    landing_date = to_date("landed_at")
    is_earlier = landing_date < files.select(F.max(landing_date)).scalar()
    return files.filter(is_earlier), files.filter(~is_earlier)
