"""Incrementally refresh the star schema, with the same result as a full rebuild.

The days to rewrite are derived from the backlog and the readings, not from the state of the fact
table, so an update that fails at any point can be retried by the same job or by another.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, lag, lead, lit

from hourlake.feeds import FEEDS, SITE_KEYS, VERSION_COLUMN, WEATHER, Feed
from hourlake.functions.reshape import union_feeds
from hourlake.operators.days import DaySet
from hourlake.operators.facts import fact_changes, to_facts
from hourlake.operators.versions import StoredFeed, claims, get_latest_claims_per_feed
from hourlake.plans.load import adopt_stored, has_imported_readings, load_documents
from hourlake.plans.star import (
    is_one_off,
    publish_facts,
    publish_thresholds,
    publish_times,
    update_time_dimension,
)
from hourlake.plans.steps import run_concurrently
from hourlake.sources.day_table import IndexedDayTable
from hourlake.sources.lake import Lake
from hourlake.sources.workspace import ScratchDir

ReadingsLookup = Callable[[DaySet], Mapping[Feed, DataFrame]]
_FEED_SITE_KEYS = ("feed", *SITE_KEYS)


def bootstrap_star(
    stored: Mapping[Feed, StoredFeed], lake: Lake, profiles: DataFrame | None = None
) -> None:
    """Import external readings, unless already imported, and publish the star schema.

    A new lake has no other readings, so its star schema is built from the source tables in parallel
    with the import. If the import is interrupted, updates are rejected until another call
    completes it.
    """
    if lake.backlog.update or any(lake.readings(feed).stored_weeks() for feed in FEEDS):
        resume_pending_update(lake)
        adopt_stored(stored, lake)
        publish_loaded(lake, profiles)
        return
    publish_thresholds(profiles, lake)
    steps = [partial(step, stored, lake) for step in (publish_facts, adopt_stored)]
    run_concurrently(lake.spark, *steps)
    _finalize_build(lake)


def merge_documents(
    documents: Mapping[Feed, DataFrame], lake: Lake, ranges: DataFrame | None = None
) -> None:
    """Load new documents, optionally filtered to ``ranges``, and refresh the star schema.

    Documents from earlier runs are not required, and passing them again has no effect.
    """
    resume_pending_update(lake)
    load_documents(documents, lake, ranges)
    publish_loaded(lake)


def resume_pending_update(lake: Lake) -> None:
    """Complete an update that was interrupted after writing to the change feed.

    Call this before any load: the recorded changes would be incomplete if more readings arrived
    before they were applied.
    """
    if lake.changes.last_update == lake.backlog.update > 0:
        publish_loaded(lake)


def publish_loaded(
    lake: Lake, profiles: DataFrame | None = None, incremental: bool = True
) -> None:
    """Publish the data loaded since the last update; if there is none, leave the facts unchanged.

    ``incremental=False`` triggers a full rebuild, unless the lake's change feed is enabled.
    """
    if is_one_off(lake) and not has_imported_readings(lake):
        raise ValueError(
            f"Adopt the readings behind {lake.facts.path} before updating it"
        )
    publish_thresholds(profiles, lake)
    backlog = lake.backlog.read()
    should_rebuild = backlog is not None and not (incremental or lake.changes.is_on)
    if should_rebuild or not (lake.backlog.update and lake.facts.is_built):
        rebuild_star(lake)
        return
    if not lake.times.is_published:
        publish_times(lake.facts.read(), lake)
    if backlog is not None:
        _update_star(lake, backlog)


def rebuild_star(lake: Lake) -> None:
    """Rebuild the fact table and the time dimension from all of the lake's readings."""
    with ScratchDir(lake.spark) as scratch:
        readings = {feed: lake.readings(feed).read() for feed in FEEDS}
        latest = scratch.save(select_latest_claims(readings))
        lake.facts.overwrite(
            to_facts(readings, latest, is_saved=True, buckets=lake.buckets)
        )
    _finalize_build(lake)


def _finalize_build(lake: Lake) -> None:
    """Build the time dimension and day index from newly written facts, then close the backlog."""
    publish_time_dim = partial(publish_times, lake.facts.read(), lake)
    run_concurrently(lake.spark, publish_time_dim, lake.facts.build_index)
    lake.backlog.close()


def _update_star(lake: Lake, backlog: DataFrame) -> None:
    """Replace the days for which a newly loaded file has the latest version, including ties.

    Days affected by an interrupted write are also replaced.
    """
    facts = lake.facts
    affected_days, incomplete_days = DaySet(backlog.select(*SITE_KEYS, "day")), None
    if incomplete_partitions := facts.unfinished:
        incomplete_days = DaySet.of(
            lake.readings(WEATHER).read_cells(incomplete_partitions)
        )
        affected_days = affected_days.union(incomplete_days)

    def lookup_readings(days: DaySet) -> dict[Feed, DataFrame]:
        return {feed: lake.readings(feed).read_near(days) for feed in FEEDS}

    def get_changed_days(latest: DataFrame) -> DaySet:
        changed = DaySet.of(
            latest.join(backlog, [*_FEED_SITE_KEYS, "day", VERSION_COLUMN], "semi"),
            time="day",
        )
        return changed.union(incomplete_days) if incomplete_days else changed

    with ScratchDir(lake.spark) as scratch:
        days, updates = compute_fact_updates(
            facts, affected_days, lookup_readings, scratch, get_changed_days
        )
        if lake.changes.is_on:
            updates = scratch.save(updates)
            lake.changes.record(
                lake.backlog.update, fact_changes(facts.read_days(days), updates)
            )
        facts.replace_days(days, updates)
        update_time_dimension(
            {day for day, _ in days.dates_and_buckets(facts.buckets)}, lake, scratch
        )
    lake.backlog.close()


def compute_fact_updates(
    facts: IndexedDayTable,
    affected_days: DaySet,
    lookup_readings: ReadingsLookup,
    scratch: ScratchDir,
    get_changed_days: Callable[[DataFrame], DaySet] | None = None,
) -> tuple[DaySet, DataFrame]:
    """Return the days to replace in ``facts`` and their new rows.

    ``affected_days`` are the days with new readings. A changed day's first pressure delta depends
    on the site's previous published day, and the next published day's first delta must also be
    recomputed, regardless of the gap between them. Both are looked up in the table's day index.

    If provided, ``get_changed_days`` takes the latest claims and narrows the affected days to those
    that actually changed.
    """
    published_days = facts.days_in(
        {partition.bucket for partition in facts.cells_of(affected_days)}
    )
    expanded_days = scratch.save(_with_adjacent_days(affected_days, published_days))
    input_days = DaySet(expanded_days.select(*SITE_KEYS, "day"))
    readings = {
        feed: input_days.narrow(df) for feed, df in lookup_readings(input_days).items()
    }
    latest = scratch.save(select_latest_claims(readings, input_days))
    if get_changed_days:
        expanded_days = scratch.save(
            _with_adjacent_days(get_changed_days(latest), published_days)
        )
    output_days = DaySet(
        expanded_days.filter("is_changed OR follows_change").select(*SITE_KEYS, "day")
    )
    fact_rows = to_facts(readings, latest, is_saved=True, buckets=facts.buckets)
    # Dropping the days read only for the pressure delta preserves the remaining rows' partitioning.
    return output_days, DaySet(input_days.frame.subtract(output_days.frame)).drop(
        fact_rows
    )


def _with_adjacent_days(changed_days: DaySet, published_days: DaySet) -> DataFrame:
    site_window = Window.partitionBy(*SITE_KEYS).orderBy("day")
    return (
        published_days.frame.withColumn("is_changed", lit(False))
        .unionByName(changed_days.frame.withColumn("is_changed", lit(True)))
        .repartition(*SITE_KEYS)
        .groupBy(*SITE_KEYS, "day")
        .agg(bool_or("is_changed").alias("is_changed"))
        .withColumn("follows_change", lag("is_changed", 1, False).over(site_window))
        .withColumn("precedes_change", lead("is_changed", 1, False).over(site_window))
        .filter("is_changed OR follows_change OR precedes_change")
    )


def select_latest_claims(
    readings: Mapping[Feed, DataFrame], days: DaySet | None = None
) -> DataFrame:
    """Return each feed's latest claims from versioned readings, optionally filtered to ``days``."""
    all_claims = union_feeds({feed: claims(df) for feed, df in readings.items()})
    return get_latest_claims_per_feed(
        days.keep(all_claims, "day") if days else all_claims
    )
