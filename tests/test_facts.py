"""Test latest-version selection per day, feed joins and dimension tables."""

from datetime import date
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from hourlake import schemas
from hourlake.comfort import PRESSURE_DELTA
from hourlake.feeds import (
    AQ,
    FEEDS,
    SOURCE_FILE_COLUMN,
    MEASURES,
    VERSION_COLUMN,
    WEATHER,
)
from hourlake.functions.reshape import union_feeds
from hourlake.operators.dimensions import (
    build_thresholds_dimension,
    build_time_dimension,
)
from hourlake.operators.facts import (
    FACT_ORDER,
    hourly_facts,
    join_feeds,
    build_deduplicated_facts,
)
from hourlake.operators.versions import (
    StoredFeed,
    get_current_readings,
    get_latest_per_day,
    get_stored_claims,
    get_latest_claims_per_feed,
)
from hourlake.sources.data_folder import DataFolder
from tests.builders import (
    to_stored_feeds,
    at,
    document,
    make_feed_documents,
    frame,
    hourly_range,
)
from tests.compare import assert_tables_equal, largest_task_share, collect_sorted_rows

paths = st.sampled_from("abcde")
versions = st.none() | st.sampled_from(hourly_range("2026-05-01", 3))
times = st.none() | st.sampled_from(hourly_range("2026-05-01 22:00", 4))


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(paths, st.integers(1, 2), times, versions), min_size=8, max_size=30
    ),
    st.dictionaries(paths, versions, min_size=2),
)
def test_current_readings_match_reference_implementation(
    spark, readings, file_versions
):
    rows_by_site_day = {}
    for path, site, time, row_version in readings:
        if path in file_versions and (version := file_versions[path] or row_version):
            rows_by_site_day.setdefault((site, time and time.date()), []).append(
                (path, site, time, version)
            )
    expected = [
        row
        for rows in rows_by_site_day.values()
        for row in rows
        if row[3] == max(r[3] for r in rows)
    ]

    schema = f"{SOURCE_FILE_COLUMN} string, site_id long, time timestamp_ntz, {VERSION_COLUMN} timestamp_ntz"
    metadata = frame(
        spark,
        f"{SOURCE_FILE_COLUMN} string, {VERSION_COLUMN} timestamp_ntz",
        file_versions.items(),
    )
    current = get_current_readings(StoredFeed(frame(spark, schema, readings), metadata))
    assert_tables_equal(current, frame(spark, schema, expected))


def test_latest_per_day_is_idempotent(spark, odd_dir):
    current = get_current_readings(DataFolder(spark, odd_dir).stored(WEATHER))
    assert_tables_equal(get_latest_per_day(current), current)


def test_newer_file_supersedes_whole_days_only_for_its_site_and_dates(spark):
    documents = [
        *make_feed_documents(
            1, "2026-05-01 00:05", "2026-05-01 22:00", 4, pressure=1000
        ),
        *make_feed_documents(
            1, "2026-05-02 00:05", "2026-05-02 05:00", 1, pressure=1003
        ),
        *make_feed_documents(
            2, "2026-05-01 00:05", "2026-05-02 00:00", 1, pressure=990
        ),
    ]
    stored = to_stored_feeds(spark, documents)
    assert collect_sorted_rows(
        hourly_facts(stored), "site_id", "time", PRESSURE_DELTA, "thresholds_id"
    ) == [
        (1, at("2026-05-01 22:00"), None, "trapezoid"),
        (1, at("2026-05-01 23:00"), 0, "trapezoid"),
        (1, at("2026-05-02 05:00"), 3, "trapezoid"),
        (2, at("2026-05-02 00:00"), None, "trapezoid"),
    ]
    assert hourly_facts(stored, as_of=at("2026-05-02 00:04:59")).count() == 5
    assert hourly_facts(stored, as_of=at("2026-05-02 00:05:00")).count() == 4
    assert hourly_facts(stored, as_of=at("2026-05-02 02:04:59+02:00")).count() == 5


def test_pressure_delta_skips_unmatched_hours_but_not_null_pressures(spark):
    hours = hourly_range("2026-05-01", 5)
    weather = document(WEATHER, 1, "2026-05-01 00:05", hours)
    weather["hourly"]["surface_pressure"] = [1000, 1010, 1004, None, 1005]
    aq = document(AQ, 1, "2026-05-01 00:06", [hours[0], *hours[2:]])
    facts = hourly_facts(to_stored_feeds(spark, [weather, aq]))
    assert facts.columns == schemas.FACTS.names
    assert [
        delta for _, delta in collect_sorted_rows(facts, "time", PRESSURE_DELTA)
    ] == [None, 4, None, None]


def test_tied_versions_fan_out_unless_deduplicated(spark):
    originals = make_feed_documents(
        1, "2026-05-01 00:05", "2026-05-01", 1, pressure=1000
    )
    resent = make_feed_documents(1, "2026-05-01 00:05", "2026-05-01", 1, pressure=1002)
    stored = to_stored_feeds(
        spark,
        originals
        + [d | {SOURCE_FILE_COLUMN: f"resent/{d[SOURCE_FILE_COLUMN]}"} for d in resent],
    )
    assert collect_sorted_rows(hourly_facts(stored), PRESSURE_DELTA) == [
        (0,),
        (0,),
        (2,),
        (None,),
    ]
    assert collect_sorted_rows(
        build_deduplicated_facts(stored), "surface_pressure"
    ) == [(1002,)]


def test_has_ties_flags_only_days_with_multiple_current_readings_in_an_hour(spark):
    morning = hourly_range("2026-05-01", 2)
    evening = hourly_range("2026-05-01 22:00", 2)
    aq_files = {
        1: [("00:05", morning)],
        2: [("00:05", morning), ("00:01", morning)],
        3: [("00:05", morning), ("00:05", evening)],
        4: [("00:05", morning), ("00:05", morning[:1])],
        5: [("00:05", evening * 2)],
    }
    documents = [
        document(WEATHER, site, "2026-05-01 00:05", morning) for site in aq_files
    ]
    for site, files in aq_files.items():
        for index, (fetch_time, hours) in enumerate(files):
            parsed = document(AQ, site, f"2026-05-01 {fetch_time}", hours)
            documents.append(
                parsed | {SOURCE_FILE_COLUMN: f"{index}/{parsed[SOURCE_FILE_COLUMN]}"}
            )
    claims_by_feed = {
        feed: get_stored_claims(tables)
        for feed, tables in to_stored_feeds(spark, documents).items()
    }
    flags = (
        get_latest_claims_per_feed(union_feeds(claims_by_feed))
        .select("site_id", "has_ties")
        .distinct()
    )
    assert collect_sorted_rows(flags) == [
        (1, False),
        (2, False),
        (3, False),
        (4, True),
        (5, True),
    ]


def test_deltas_match_window_lag_for_mixed_tied_and_untied_days(spark):
    rng, stored = Random(0), {}
    times_of_day = ("00:00", "00:30", "01:00", "23:00")
    timestamps = [
        at(f"2026-05-0{day} {time}") for day in (1, 2, 3, 5) for time in times_of_day
    ]
    for feed in FEEDS:
        rows = [
            (
                "only",
                site,
                time,
                *rng.choices([None, 1.0, 2.0, 4.0], k=len(feed.measures)),
            )
            for site in range(60)
            for time in timestamps
            for _ in range(rng.choices(range(4), [6, 16, 1, 1])[0])
        ]
        readings = frame(spark, schemas.readings(feed), rows + rows[::40])
        metadata = frame(
            spark,
            f"{SOURCE_FILE_COLUMN} string, {VERSION_COLUMN} timestamp_ntz",
            [("only", timestamps[0])],
        )
        stored[feed] = StoredFeed(readings, metadata)
    joined = join_feeds({feed: tables.readings for feed, tables in stored.items()})
    previous_pressure = lag("surface_pressure").over(
        Window.partitionBy("site_id").orderBy(*FACT_ORDER)
    )
    expected = joined.withColumn(
        PRESSURE_DELTA, col("surface_pressure") - previous_pressure
    )
    assert_tables_equal(hourly_facts(stored).drop("thresholds_id"), expected)


def test_deltas_for_conflicting_tied_files_match_window_lag_without_skew(spark):
    def make_resent_document(feed, index):
        values = {
            feed.measures[0]: index % 7,
            "surface_pressure": 900 + index,
            "ozone": index,
        }
        parsed = document(
            feed, 1, "2026-05-01 00:05", hourly_range("2026-05-01", 24), **values
        )
        return parsed | {
            SOURCE_FILE_COLUMN: f"resent/{index}/{parsed[SOURCE_FILE_COLUMN]}"
        }

    stored = to_stored_feeds(
        spark,
        [make_resent_document(feed, index) for feed in FEEDS for index in range(210)],
    )
    facts = hourly_facts(stored)
    site_window = Window.partitionBy("site_id").orderBy("time", *MEASURES)
    previous_pressure = lag("surface_pressure").over(site_window)
    joined = join_feeds({feed: tables.readings for feed, tables in stored.items()})
    expected = joined.withColumn(
        PRESSURE_DELTA, col("surface_pressure") - previous_pressure
    )
    count_and_checksum = count("*"), F.sum(F.hash(*expected.columns))
    assert (
        facts.agg(*count_and_checksum).first()
        == expected.agg(*count_and_checksum).first()
    )
    assert largest_task_share(facts) < 1 / 3


def test_facts_for_heavily_duplicated_day_are_distributed_across_tasks(spark):
    weather, aq = make_feed_documents(1, "2026-05-01 00:05", "2026-05-01", 24)
    weather["hourly"]["surface_pressure"] = list(range(1000, 1024))
    resent = [
        weather | {SOURCE_FILE_COLUMN: f"resent/{index}/{weather[SOURCE_FILE_COLUMN]}"}
        for index in range(500)
    ]
    facts = hourly_facts(to_stored_feeds(spark, [*resent, aq]))

    assert dict(facts.groupBy(PRESSURE_DELTA).count().collect()) == {
        None: 1,
        1: 23,
        0: 499 * 24,
    }
    assert largest_task_share(facts) < 1 / 2


@pytest.mark.parametrize("site", [0, 3])
def test_single_site_facts_without_keys_match_multi_site_facts(spark, odd_dir, site):
    stored = DataFolder(spark, odd_dir).all_stored()
    single_site = {
        feed: StoredFeed(
            readings.filter(f"site_id = {site}").drop("site_id"),
            metadata.drop("site_id"),
        )
        for feed, (readings, metadata) in stored.items()
    }
    expected = hourly_facts(stored).filter(f"site_id = {site}").drop("site_id")
    assert_tables_equal(hourly_facts(single_site, keys=()), expected)


def test_time_dimension_uses_iso_week_and_calendar_year(spark):
    early = at("2025-12-30 23:00")
    late = at("2027-01-01 00:00")
    assert collect_sorted_rows(
        build_time_dimension(frame(spark, "time timestamp_ntz", [[early], [late]] * 2))
    ) == [
        (early, date(2025, 12, 30), 1, 12, 2025),
        (late, date(2027, 1, 1), 53, 1, 2027),
    ]


def test_built_in_profile_omits_columns_for_undefined_slopes(spark):
    (profile,) = build_thresholds_dimension(spark).collect()
    assert (profile.thresholds_id, len(profile)) == ("trapezoid", 35)
    assert "surface_pressure_neg_slope_start" not in profile
    assert "cloud_cover_pos_slope_start" not in profile
