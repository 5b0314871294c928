"""Date-range backfill: load refetched days and republish them from their latest version."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hourlake import schemas
from hourlake.feeds import FEEDS, SITE_KEYS, VERSION_COLUMN, Feed
from hourlake.functions.reshape import union_all
from hourlake.operators.days import DaySet
from hourlake.operators.facts import join_feeds
from hourlake.operators.requests import (
    requested_ranges,
    validate_requests,
    filter_by_ranges,
)
from hourlake.operators.versions import (
    StoredFeed,
    get_readings_for_claims,
    claims,
    get_latest_per_day,
    get_stored_claims,
)
from hourlake.plans.load import has_imported_readings, load_documents
from hourlake.plans.refresh import merge_documents, bootstrap_star
from hourlake.plans.steps import run_concurrently
from hourlake.sources.day_table import DayTable
from hourlake.sources.lake import Lake
from hourlake.sources.table import Table, publish
from hourlake.sources.workspace import ScratchDir


class _BackfillSource(NamedTuple):
    """One table's requested readings and their claims (the site-days each file covers)."""

    feed: Feed
    readings: DataFrame
    claims: DataFrame


def backfilled_facts(lake: Lake) -> DayTable:
    """Return the table of joined hourly readings and source versions for all backfilled days."""
    path = lake.gold("backfilled_facts")
    return DayTable(lake.spark, path, schemas.VERSIONED_HOURS, lake.buckets)


def _backfilled_ranges_table(lake: Lake) -> Table:
    return Table(lake.spark, lake.silver("backfilled_ranges"), schemas.RANGES)


def accept_requests(requests: DataFrame, lake: Lake) -> DataFrame:
    """Write invalid requests to ``rejected_requests``; write and return the valid date ranges."""
    validated = validate_requests(requests)
    rejected = validated.filter(col("problem").isNotNull()).select(
        *requests.columns, "problem"
    )
    ranges = requested_ranges(validated)
    history_table = _backfilled_ranges_table(lake)
    return run_concurrently(
        lake.spark,
        partial(publish, ranges, lake.silver("requested_ranges")),
        partial(history_table.append, ranges.subtract(history_table.read_if_written())),
        partial(publish, rejected, lake.silver("rejected_requests")),
    )[0]


def run_backfill(
    requests: DataFrame,
    documents: Mapping[Feed, DataFrame],
    stored: Mapping[Feed, StoredFeed] | None,
    lake: Lake,
) -> DataFrame:
    """Backfill ``requests`` (``site_id``, ``start_date``, ``end_date``) and return their facts.

    Readings for the requested days are appended to the lake's normalized tables, deduplicated by
    file and day. The latest version takes precedence, so an older document never replaces newer
    data.

    If the lake has published facts, any external readings in ``stored`` are imported first and the
    requested days are also replaced in the fact table. Otherwise, external readings are read in
    place.
    """
    ranges = accept_requests(requests, lake)
    if not lake.facts.is_built:
        load_documents(documents, lake, ranges)
    else:
        if stored and not has_imported_readings(lake):
            bootstrap_star(stored, lake)
        merge_documents(documents, lake, ranges)

    target = backfilled_facts(lake)
    pending_ranges = (
        _backfilled_ranges_table(lake).read() if target.unfinished else ranges
    )
    external_feeds = {} if has_imported_readings(lake) else stored or {}
    with ScratchDir(lake.spark) as scratch:
        latest, readings = _get_current_in_ranges(
            pending_ranges, lake, external_feeds, scratch
        )
        days = DaySet(
            publish(DaySet.of(latest, time="day").frame, lake.silver("requested_days"))
        )
        target.replace_days(
            days, join_feeds(readings, lineage={VERSION_COLUMN: "version"})
        )
    return filter_by_ranges(target.read_cells(target.cells_of(days)), ranges)


def _get_current_in_ranges(
    ranges: DataFrame,
    lake: Lake,
    external_feeds: Mapping[Feed, StoredFeed],
    scratch: ScratchDir,
) -> tuple[DataFrame, dict[Feed, DataFrame]]:
    """Return the latest claims in ``ranges`` and the matching versioned readings for each feed.

    Versions across the lake and ``external_feeds`` are resolved on the claims alone, so superseded
    readings are never copied.
    """

    def read_lake_source(feed: Feed) -> _BackfillSource:
        table = lake.readings(feed)
        readings = filter_by_ranges(table.read_cells(table.cells_in(ranges)), ranges)
        return _BackfillSource(feed, readings, claims(readings))

    sources = run_concurrently(
        lake.spark, *[partial(read_lake_source, feed) for feed in FEEDS]
    )
    for feed, tables in external_feeds.items():
        filtered = tables._replace(readings=filter_by_ranges(tables.readings, ranges))
        sources.append(
            _BackfillSource(feed, filtered.readings, get_stored_claims(filtered))
        )
    all_claims = union_all(
        source.claims.withColumns({"feed": lit(source.feed.name), "source": lit(index)})
        for index, source in enumerate(sources)
    )
    latest = scratch.save(get_latest_per_day(all_claims, ("feed", *SITE_KEYS), "day"))
    current = {feed: [] for feed in FEEDS}
    for index, (feed, readings, _) in enumerate(sources):
        current[feed].append(
            get_readings_for_claims(readings, latest.filter(col("source") == index))
        )
    return latest, {feed: union_all(dfs) for feed, dfs in current.items()}
