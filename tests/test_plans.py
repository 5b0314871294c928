"""Test physical plans with automatic broadcast joins disabled to simulate large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from hourlake.catalog import all_queries
from hourlake.feeds import WEATHER
from hourlake.operators.dimensions import broadcast_if_small
from hourlake.operators.facts import hourly_facts
from hourlake.sources.data_folder import DataFolder
from hourlake.sources.workspace import ScratchDir
from tests.builders import at

# Shuffle count per query. These queries write nothing, so a single plan covers all their work.
EXPECTED_SHUFFLE_COUNTS = {
    "file_routes": 0,
    "salvaged_readings": 0,
    "incomplete_files": 1,
    "hourly_scores": 2,
    "calendar_summary": 2,
    "limiting_metrics": 2,
    "comfort_spells": 2,
    "pressure_changes": 2,
    "range_flags": 2,
    "stuck_values": 2,
    "unbroken_hours": 2,
    "rolling_air": 2,
    "temperature_anomalies": 2,
    "distinct_coverage": 2,
    "readings_with_units": 2,
    "newest_by_row_version": 4,
    "current_weather": 6,
    "files_with_wrong_offset": 6,
    "feed_coverage": 9,
    "keyed_facts": 15,
}


@pytest.fixture(scope="module")
def large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


@pytest.fixture
def plan(capsys):
    def get_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("name, shuffles", EXPECTED_SHUFFLE_COUNTS.items())
def test_plan_is_distributed_and_jvm_only_with_expected_shuffles(
    large, odd_dir, plan, name, shuffles
):
    plan_text = plan(all_queries()[name](large, odd_dir))
    assert not re.search(
        "SinglePartition|Cartesian|Broadcast|Python|InArrow", plan_text
    )
    assert plan_text.count("Exchange hashpartitioning") == shuffles


def test_superseded_readings_are_not_shuffled_when_latest_versions_fit_broadcast(
    spark, large, odd_dir, plan
):
    def get_final_plan(session) -> str:
        with ScratchDir(session) as scratch:
            facts_df = hourly_facts(
                DataFolder(session, odd_dir).all_stored(), scratch=scratch
            )
            facts_df.collect()
            return plan(facts_df).partition("Initial Plan")[0]

    file_shuffle_pattern = re.compile(
        r"- Exchange hashpartitioning\(site_id#\d+L, _source_file"
    )
    assert not file_shuffle_pattern.search(get_final_plan(spark))
    plan_text = get_final_plan(large)
    assert (
        len(file_shuffle_pattern.findall(plan_text)) == 2
        and "SinglePartition" not in plan_text
    )
    # Two exchanges for unresolved readings and two for days without ties; the rest are for
    # candidate versions, Bloom filters and ties.
    assert (plan_text.count("- Exchange"), plan_text.count("- ReusedExchange")) == (
        20,
        7,
    )


def test_version_ranking_applies_partial_limit_before_shuffle(large, odd_dir, plan):
    plan_text = plan(all_queries()["newest_by_row_version"](large, odd_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_text)


def test_current_weather_scans_measure_columns_once(large, odd_dir, plan):
    scans = re.findall(
        "ReadSchema: .*", plan(all_queries()["current_weather"](large, odd_dir))
    )
    assert ["surface_pressure" in scan for scan in scans] == [True, False, False]


@pytest.mark.parametrize(
    "name, unread",
    [
        ("feed_coverage", "ozone"),
        ("file_routes", "body"),
        ("rolling_air", "temperature_2m"),
    ],
)
def test_unused_columns_are_pruned(large, odd_dir, plan, name, unread):
    assert unread not in plan(all_queries()[name](large, odd_dir))


def test_date_filters_are_pushed_down_as_ranges(large, odd_dir, plan):
    dates = [at(day).date() for day in ("2026-03-28", "2026-03-29", "2026-12-31")]
    readings_df = DataFolder(large, odd_dir).stored(WEATHER).on(dates).readings
    pushed_bounds = re.findall(
        r"(?:GreaterThanOrEqual|LessThan)\(time,([\d-]+)T00:00\)", plan(readings_df)
    )
    assert pushed_bounds == ["2026-03-28", "2026-03-30", "2026-12-31", "2027-01-01"]


def test_profiles_are_broadcast_only_within_row_limit(large, odd_dir, plan):
    data = DataFolder(large, odd_dir)
    for max_rows, is_broadcast in ((10, True), (9, False)):
        joined_df = data.sites().join(
            broadcast_if_small(data.profiles(), max_rows), "thresholds_id"
        )
        assert ("Broadcast" in plan(joined_df)) == is_broadcast
