"""Append-only ingestion from landed files to raw tables, and from raw to normalized tables.

Spark's file sink writes each raw row exactly once. The normalized tables are shared with other
jobs and only receive rows they do not already contain, so replaying a batch is idempotent. There
is no watermark, so backfills for any past day are accepted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hourlake.feeds import FEEDS, Feed
from hourlake.operators.documents import parse_documents
from hourlake.plans.load import load_feed
from hourlake.plans.refresh import resume_pending_update
from hourlake.sources.lake import Lake
from hourlake.sources.landing import Landing
from hourlake.streaming.run import foreach_batch_writer, run_until_caught_up


def raw_writer(landing: Landing, lake: Lake, feed: Feed) -> DataStreamWriter:
    """Return a writer that appends one typed row per new file to the feed's raw table."""
    return lake.appender(lake.raw(feed), parse_documents(landing.stream(feed), feed))


def normalized_writer(
    documents_df: DataFrame, lake: Lake, feed: Feed
) -> DataStreamWriter:
    """Return a writer that appends document readings, metadata and units to the feed's tables."""
    checkpoint = lake.checkpoint(lake.silver(feed.name))
    return foreach_batch_writer(
        documents_df, checkpoint, lambda df, _: load_feed(df, feed, lake)
    )


def ingest(landing: Landing, lake: Lake) -> None:
    """Load new landed files into the two raw and six normalized tables."""
    resume_pending_update(lake)
    run_until_caught_up(*[raw_writer(landing, lake, feed) for feed in FEEDS])
    run_until_caught_up(
        *[normalized_writer(lake.raw(feed).stream(), lake, feed) for feed in FEEDS]
    )
