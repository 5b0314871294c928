"""Publish the star schema and the dashboard scorecard."""

from collections.abc import Collection, Mapping
from datetime import date
from itertools import product
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from hourlake.feeds import Feed
from hourlake.operators.days import filter_by_dates
from hourlake.operators.dimensions import (
    join_dimensions,
    build_thresholds_dimension,
    build_time_dimension,
)
from hourlake.operators.facts import hourly_facts
from hourlake.operators.scoring import with_profile_scores
from hourlake.operators.site_reports import daily_scorecard
from hourlake.operators.versions import StoredFeed
from hourlake.sources.day_table import get_partitions
from hourlake.sources.files import read_state_file, write_state_file
from hourlake.sources.lake import Lake
from hourlake.sources.table import publish
from hourlake.sources.workspace import ScratchDir


class Star(NamedTuple):
    """The published fact table and its two dimensions, read back from storage."""

    facts: DataFrame
    times: DataFrame
    thresholds: DataFrame

    @classmethod
    def of(cls, lake: Lake) -> Self:
        return cls(lake.facts.read(), lake.times.read(), lake.thresholds.read())


def publish_facts(stored: Mapping[Feed, StoredFeed], lake: Lake) -> DataFrame:
    """Overwrite the fact table from external readings without importing them, and read it back."""
    write_state_file(lake.spark, lake.gold("_one_off"), "yes")
    with ScratchDir(lake.spark) as scratch:
        lake.facts.overwrite(
            hourly_facts(stored, scratch=scratch, buckets=lake.buckets)
        )
    return lake.facts.read()


def is_one_off(lake: Lake) -> bool:
    """Return whether the facts were built from external readings, which an update would miss."""
    return bool(read_state_file(lake.spark, lake.gold("_one_off")))


def publish_times(rows: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the time dimension from the timestamps in ``rows`` and read it back."""
    return publish(build_time_dimension(rows), lake.times.path)


def update_time_dimension(
    dates: Collection[date], lake: Lake, scratch: ScratchDir
) -> None:
    """Sync the time dimension with the facts on ``dates``, reading only those facts' timestamps."""
    time_dim = lake.times.read()
    facts = lake.facts.read_cells(get_partitions(product(dates, range(lake.buckets))))
    unchanged = time_dim.subtract(filter_by_dates(time_dim, dates))
    publish(
        scratch.save(
            unchanged.union(build_time_dimension(filter_by_dates(facts, dates)))
        ),
        lake.times.path,
    )


def publish_thresholds(profiles: DataFrame | None, lake: Lake) -> DataFrame:
    """Publish ``profiles`` and the built-in profile. If ``None``, retain any existing profiles."""
    if profiles is None and lake.thresholds.is_published:
        return lake.thresholds.read()
    return publish(
        build_thresholds_dimension(lake.spark, profiles), lake.thresholds.path
    )


def publish_star(
    stored: Mapping[Feed, StoredFeed], lake: Lake, profiles: DataFrame | None = None
) -> Star:
    """Overwrite the star schema as a one-off build from external readings, without importing them.

    The thresholds dimension is written first, so facts never reference an unpublished profile.
    """
    thresholds = publish_thresholds(profiles, lake)
    facts = publish_facts(stored, lake)
    return Star(facts, publish_times(facts, lake), thresholds)


def publish_scorecard(star: Star, lake: Lake) -> DataFrame:
    """Score the facts with the curves in the thresholds dimension and overwrite the daily means."""
    scored = with_profile_scores(join_dimensions(*star))
    return publish(daily_scorecard(scored), lake.gold("daily_scorecard"))


def refresh_dashboard(
    stored: Mapping[Feed, StoredFeed], lake: Lake, profiles: DataFrame | None = None
) -> DataFrame:
    """Publish the star schema from the stored readings, then publish its scorecard."""
    return publish_scorecard(publish_star(stored, lake, profiles), lake)
