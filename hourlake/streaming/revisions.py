"""Incrementally maintain current readings and hourly facts from document streams.

A newer file replaces a day's data, an equal version appends to it and an older one is ignored. As
in the batch jobs, versions are ranked on claims rather than readings, so a day's tied readings
stay distributed across tasks.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hourlake.feeds import Feed
from hourlake.functions.reshape import split_feeds, union_feeds
from hourlake.operators.days import DaySet
from hourlake.operators.documents import to_versioned_readings
from hourlake.operators.facts import to_facts
from hourlake.operators.versions import current_by_row_version
from hourlake.plans.refresh import compute_fact_updates, select_latest_claims
from hourlake.sources.day_table import BatchLog, DayTable, IndexedDayTable
from hourlake.sources.lake import Lake
from hourlake.sources.workspace import ScratchDir
from hourlake.streaming.views import DailyView


def maintain_current_readings(
    documents_df: DataFrame, feed: Feed, lake: Lake
) -> DayTable:
    """Upsert a stream of one feed's documents into its current readings, by site and day."""
    view = DailyView(f"current_{feed.name}", derive=current_by_row_version)
    return view.maintain(to_versioned_readings(documents_df, feed), lake)


class FactsView(DailyView):
    """A fact view with unbounded lookback: a day's first delta may depend on any earlier day."""

    table_type = IndexedDayTable

    def update(
        self, table: DayTable, log: BatchLog, changed_days: DaySet, scratch: ScratchDir
    ) -> None:
        def read_nearby_readings(days: DaySet) -> dict[Feed, DataFrame]:
            return split_feeds(log.read_near(days))

        table.replace_days(
            *compute_fact_updates(table, changed_days, read_nearby_readings, scratch)
        )


def maintain_facts(document_dfs: Mapping[Feed, DataFrame], lake: Lake) -> DayTable:
    """Update the ``live_hourly_facts`` table from one document stream per feed.

    A day with data from only one feed stays pending in the log until the other feed's arrives.
    """

    def derive_facts(log_df: DataFrame) -> DataFrame:
        feed_dfs = split_feeds(log_df)
        return to_facts(feed_dfs, select_latest_claims(feed_dfs))

    reading_dfs = {
        feed: to_versioned_readings(df, feed) for feed, df in document_dfs.items()
    }
    return FactsView("live_hourly_facts", derive_facts).maintain(
        union_feeds(reading_dfs), lake
    )
