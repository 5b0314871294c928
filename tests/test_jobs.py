"""Test the output of refresh, backfill and maintenance jobs, including reruns and crash recovery."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import lit

from hourlake import schemas
from hourlake.comfort import PRESSURE_DELTA
from hourlake.feeds import FEEDS, SOURCE_FILE_COLUMN, VERSION_COLUMN, WEATHER
from hourlake.operators.dimensions import build_time_dimension
from hourlake.operators.facts import hourly_facts
from hourlake.operators.revisions import preview_merge_outcomes
from hourlake.plans.backfill import backfilled_facts, run_backfill
from hourlake.plans.daily import run_daily
from hourlake.plans.load import load_documents
from hourlake.plans.maintenance import compact_readings, migrate_versions
from hourlake.plans.refresh import merge_documents, rebuild_star, bootstrap_star
from hourlake.plans.star import publish_facts, publish_scorecard, publish_star
from hourlake.sources.data_folder import DataFolder
from hourlake.sources.day_table import ReadingsTable
from hourlake.sources.lake import Lake
from hourlake.sources.landing import LandingFolder
from tests.builders import (
    to_document_dfs,
    to_stored_feeds,
    at,
    document,
    make_feed_documents,
    frame,
    hourly_range,
    write_landing_files,
)
from tests.compare import assert_tables_equal, get_file_mtimes, collect_sorted_rows

STORED_DOCUMENTS = [
    *make_feed_documents(1, "2026-04-01 00:05", "2026-04-01", 2, pressure=1000),
    *make_feed_documents(1, "2026-04-15 00:05", "2026-04-15", 2, pressure=1002),
    *make_feed_documents(1, "2026-05-06 00:05", "2026-05-06", 2, pressure=1007),
    *make_feed_documents(2, "2026-05-07 00:05", "2026-05-07", 2, pressure=990),
]

# A newer weather file with no matching air quality hours, so the join yields no facts for that day.
NULLIFYING_DOCUMENT = document(
    WEATHER, 1, "2026-05-10 12:00", hourly_range("2026-04-15 10:00", 2)
)
STALE_DOCUMENTS = make_feed_documents(
    1, "2026-03-31 00:05", "2026-04-01", 5, pressure=900
)
NEW_DAY_DOCUMENTS = make_feed_documents(
    2, "2026-05-20 00:05", "2026-05-20", 2, pressure=995
)
INCOMING_DOCUMENTS = [NULLIFYING_DOCUMENT, *STALE_DOCUMENTS, *NEW_DAY_DOCUMENTS]


def requests(spark, *rows):
    return frame(spark, "site_id long, start_date string, end_date string", rows)


def assert_star_schema_matches_rebuild(lake, documents):
    """Assert that the facts match a full rebuild and the time dimension matches the facts."""
    assert_tables_equal(
        lake.facts.read(), hourly_facts(to_stored_feeds(lake.spark, documents))
    )
    assert_tables_equal(lake.times.read(), build_time_dimension(lake.facts.read()))


def test_refresh_clears_days_recomputes_later_deltas_and_skips_unaffected_partitions(
    spark, lake
):
    bootstrap_star(to_stored_feeds(spark, STORED_DOCUMENTS), lake)
    mtimes_before = get_file_mtimes(f"{lake.facts.path}/week_start=2026-03-30")
    for _ in range(2):
        merge_documents(to_document_dfs(spark, INCOMING_DOCUMENTS), lake)
        assert collect_sorted_rows(
            lake.facts.read().filter("hour(time) = 0"), "time", PRESSURE_DELTA
        ) == [
            (at("2026-04-01"), None),
            (at("2026-05-06"), 7),
            (at("2026-05-07"), None),
            (at("2026-05-20"), 5),
        ]
        assert lake.metadata(WEATHER).read().count() == 7
    assert_star_schema_matches_rebuild(lake, STORED_DOCUMENTS + INCOMING_DOCUMENTS)
    assert (
        get_file_mtimes(f"{lake.facts.path}/week_start=2026-03-30")
        == mtimes_before
        != {}
    )


def test_single_day_merge_reads_and_rewrites_only_its_partition(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path), site_buckets=8)
    history = [
        d
        for site in range(40)
        for d in make_feed_documents(site, "2026-06-01", "2026-04-06", 8 * 168)
    ]
    bootstrap_star(to_stored_feeds(spark, history), lake)
    rows_per_week = 40 * 168
    mtimes_before = get_file_mtimes(lake.facts.path)
    scanned_files = set()
    read_parquet = DataFrameReader.parquet

    def read_and_track_files(reader, *paths, **options):
        df = read_parquet(reader, *paths, **options)
        scanned_files.update(urlparse(file).path for file in df.inputFiles())
        return df

    def count_rows(files, table):
        table_files = [file for file in files if f"{table.path}/" in str(file)]
        return sum(pq.read_metadata(file).num_rows for file in table_files)

    revised = make_feed_documents(5, "2026-06-02", "2026-04-22", 24, pressure=990)
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", read_and_track_files)
        merge_documents(to_document_dfs(spark, revised), lake)
    assert count_rows(scanned_files, lake.readings(WEATHER)) < rows_per_week / 3
    assert (
        count_rows(get_file_mtimes(lake.facts.path).keys() - mtimes_before, lake.facts)
        < rows_per_week / 3
    )
    weeks = {
        segment
        for file in scanned_files
        for segment in file.split("/")
        if segment.startswith("week_start=")
    }
    assert weeks == {"week_start=2026-04-20"}
    assert_star_schema_matches_rebuild(lake, history + revised)


def test_interrupted_refresh_is_recovered_by_unrelated_refresh(
    spark, lake, crash_while_rewriting
):
    other_site_documents = [
        d
        for site in range(3, 7)
        for d in make_feed_documents(site, "2026-04-15", "2026-04-15", 2)
    ]
    bootstrap_star(
        to_stored_feeds(spark, STORED_DOCUMENTS + other_site_documents), lake
    )
    with crash_while_rewriting():
        merge_documents(to_document_dfs(spark, [NULLIFYING_DOCUMENT]), lake)
    assert lake.facts.read().filter("site_id > 2").count() < 8

    load_documents(to_document_dfs(spark, NEW_DAY_DOCUMENTS), lake)
    merge_documents(to_document_dfs(spark, STALE_DOCUMENTS), lake)
    assert_star_schema_matches_rebuild(
        lake, STORED_DOCUMENTS + other_site_documents + INCOMING_DOCUMENTS
    )
    assert not lake.facts.unfinished


def test_refresh_with_many_duplicate_files_matches_rebuild(spark, lake):
    weather, aq = make_feed_documents(
        1, "2026-04-20 00:05", "2026-04-15", 24, pressure=1004
    )
    batch = [
        aq,
        *[
            weather
            | {SOURCE_FILE_COLUMN: f"resent/{index}/{weather[SOURCE_FILE_COLUMN]}"}
            for index in range(500)
        ],
    ]
    bootstrap_star(to_stored_feeds(spark, STORED_DOCUMENTS), lake)
    merge_documents(to_document_dfs(spark, batch), lake)
    assert collect_sorted_rows(
        lake.facts.read().filter(f"{PRESSURE_DELTA} != 0"), "time", PRESSURE_DELTA
    ) == [
        (at("2026-04-15"), 4),
        (at("2026-05-06"), 3),
    ]
    assert_star_schema_matches_rebuild(lake, STORED_DOCUMENTS + batch)


def test_refresh_raises_when_source_readings_are_missing_from_lake(spark, lake):
    publish_facts(to_stored_feeds(spark, STORED_DOCUMENTS), lake)
    with pytest.raises(ValueError, match="Adopt the readings"):
        merge_documents(to_document_dfs(spark, INCOMING_DOCUMENTS), lake)
    backfill_requests = requests(spark, (2, "2026-05-20", "2026-05-20"))
    run_backfill(
        backfill_requests,
        to_document_dfs(spark, NEW_DAY_DOCUMENTS),
        to_stored_feeds(spark, STORED_DOCUMENTS),
        lake,
    )
    assert_star_schema_matches_rebuild(lake, STORED_DOCUMENTS + INCOMING_DOCUMENTS)


def test_interrupted_bootstrap_blocks_merges_until_rerun(spark, lake, monkeypatch):
    original_append = ReadingsTable.append_new

    def fail_weather_append(table, readings):
        if table == lake.readings(WEATHER):
            raise OSError("storage went away")
        original_append(table, readings)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage went away"
    ):
        patch.setattr(ReadingsTable, "append_new", fail_weather_append)
        bootstrap_star(to_stored_feeds(spark, STORED_DOCUMENTS), lake)
    with pytest.raises(ValueError, match="Adopt the readings"):
        merge_documents(to_document_dfs(spark, INCOMING_DOCUMENTS), lake)
    bootstrap_star(to_stored_feeds(spark, STORED_DOCUMENTS), lake)
    assert_star_schema_matches_rebuild(lake, STORED_DOCUMENTS + INCOMING_DOCUMENTS)


def test_interleaved_jobs_update_star_schema_without_data_loss(spark, tmp_path, lake):
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    write_landing_files(tmp_path / "landing", STORED_DOCUMENTS)
    run_daily(landing, lake, frame(spark, schemas.PROFILES, [("mild",)]))

    newer = make_feed_documents(1, "2026-05-03 00:05", "2026-04-15", 5, pressure=1003)
    older = make_feed_documents(1, "2026-05-02 00:05", "2026-04-15", 30, pressure=1001)
    refetched = make_feed_documents(
        2, "2026-05-30 00:05", "2026-05-07 07:00", 3, pressure=980
    )
    for documents in (newer, older):
        merge_documents(to_document_dfs(spark, documents), lake)
    backfill_requests = requests(spark, (2, "2026-05-07", "2026-05-07"))
    lake_feeds = DataFolder(spark, lake.root).all_stored()
    run_backfill(backfill_requests, to_document_dfs(spark, refetched), lake_feeds, lake)
    assert_star_schema_matches_rebuild(
        lake, STORED_DOCUMENTS + newer + older + refetched
    )

    write_landing_files(tmp_path / "landing", NEW_DAY_DOCUMENTS)
    run_daily(landing, lake)
    assert_star_schema_matches_rebuild(
        lake, STORED_DOCUMENTS + newer + older + refetched + NEW_DAY_DOCUMENTS
    )
    assert collect_sorted_rows(lake.thresholds.read(), "thresholds_id") == [
        ("mild",),
        ("trapezoid",),
    ]


def test_change_feed_keeps_replica_in_sync_after_crash(
    spark, lake, scratch, crash_while_rewriting
):
    bootstrap_star(to_stored_feeds(spark, STORED_DOCUMENTS), lake)
    snapshot = scratch.save(lake.facts.read()).withColumn("change", lit(1))
    lake.changes.switch_on()
    with crash_while_rewriting():
        merge_documents(to_document_dfs(spark, [NULLIFYING_DOCUMENT]), lake)
    for _ in range(2):
        merge_documents(to_document_dfs(spark, INCOMING_DOCUMENTS), lake)

    changes = lake.changes.read()
    change_counts = changes.groupBy("update", "change").count()
    assert collect_sorted_rows(change_counts) == [(1, -1, 3), (1, 1, 1), (2, 1, 2)]
    assert lake.changes.read(after=1).count() == 2
    replica = (
        snapshot.union(changes.drop("update"))
        .groupBy(*schemas.FACTS.names)
        .sum("change")
    )
    assert_tables_equal(
        replica.filter("`sum(change)` != 0").drop("sum(change)"), lake.facts.read()
    )
    rebuild_star(lake)
    assert_star_schema_matches_rebuild(lake, STORED_DOCUMENTS + INCOMING_DOCUMENTS)


def test_merge_preview_reports_outcome_counts_per_file(spark):
    resent = STORED_DOCUMENTS[-2] | {
        SOURCE_FILE_COLUMN: f"resent/{STORED_DOCUMENTS[-2][SOURCE_FILE_COLUMN]}"
    }
    outcomes = preview_merge_outcomes(
        to_stored_feeds(spark, STORED_DOCUMENTS),
        to_document_dfs(spark, [*INCOMING_DOCUMENTS, resent]),
    )
    counts_by_file = {
        row[1]: row[3:]
        for row in collect_sorted_rows(outcomes.filter("feed = 'weather'"))
    }
    assert counts_by_file == {
        NEW_DAY_DOCUMENTS[0][SOURCE_FILE_COLUMN]: (1, 0, 0, 0),
        NULLIFYING_DOCUMENT[SOURCE_FILE_COLUMN]: (0, 1, 0, 0),
        resent[SOURCE_FILE_COLUMN]: (0, 0, 1, 0),
        STALE_DOCUMENTS[0][SOURCE_FILE_COLUMN]: (0, 0, 0, 1),
    }


def test_backfill_loads_requested_days_idempotently_and_preserves_newer_versions(
    spark, lake
):
    refetched = to_document_dfs(
        spark, make_feed_documents(1, "2026-04-10 08:00", "2026-04-01", 20 * 24, 1015)
    )
    backfill_requests = requests(
        spark,
        (1, "2026-04-01", "2026-04-01"),
        (1, "2026-04-15", "2026-04-16"),
        (1, "2026-04-16", "2026-04-16"),
        (1, "2026-04-05", "2026-04-04"),
        (1, "2026-04-05", "today"),
        (1, None, "2026-04-05"),
    )
    for _ in range(2):
        facts = run_backfill(
            backfill_requests, refetched, to_stored_feeds(spark, STORED_DOCUMENTS), lake
        )
        assert collect_sorted_rows(facts.groupBy("weather_version").count()) == [
            (at("2026-04-10 08:00"), 48),
            (at("2026-04-15 00:05"), 2),
        ]
        assert [lake.readings(feed).read().count() for feed in FEEDS] == [72, 72]
    rejection_reasons = collect_sorted_rows(
        spark.read.parquet(lake.silver("rejected_requests")), "problem"
    )
    assert rejection_reasons == [
        ("bad_end_date",),
        ("bad_start_date",),
        ("reversed_dates",),
    ]


def test_backfill_preserves_previous_backfills_after_crash(
    spark, lake, crash_while_rewriting
):
    def backfill_site(site):
        backfill_requests = requests(spark, (site, "0026-01-01", "9999-12-31"))
        return run_backfill(
            backfill_requests,
            to_document_dfs(spark, NEW_DAY_DOCUMENTS),
            to_stored_feeds(spark, STORED_DOCUMENTS),
            lake,
        )

    backfill_site(1)
    with crash_while_rewriting():
        backfill_site(2)
    assert backfill_site(2).count() == 4
    assert collect_sorted_rows(
        backfilled_facts(lake).read().groupBy("site_id").count()
    ) == [(1, 6), (2, 4)]


def test_mistyped_year_expands_only_to_days_with_data_without_affecting_other_requests(
    spark, tmp_path
):
    stored = to_stored_feeds(
        spark,
        [
            *STORED_DOCUMENTS,
            *make_feed_documents(2, "2026-05-01 00:05", "9026-01-01", 1),
        ],
    )
    valid = (1, "2026-04-01", "2026-04-20")
    mistyped = (2, "2026-01-01", "9026-12-31")
    days_per_run = []
    for name, request_rows in (("alone", [valid]), ("together", [valid, mistyped])):
        lake = Lake(spark, str(tmp_path / name))
        run_backfill(
            requests(spark, *request_rows), to_document_dfs(spark, []), stored, lake
        )
        days = collect_sorted_rows(spark.read.parquet(lake.silver("requested_days")))
        days_per_run.append([(site, str(day)) for site, day in days])
    assert days_per_run[0] == [(1, "2026-04-01"), (1, "2026-04-15")]
    assert days_per_run[1] == [*days_per_run[0], (2, "2026-05-07"), (2, "9026-01-01")]


def test_scorecard_uses_curves_from_thresholds_dimension(spark, lake):
    star = publish_star(to_stored_feeds(spark, STORED_DOCUMENTS[:2]), lake)
    assert collect_sorted_rows(
        publish_scorecard(star, lake), "fact_rows", "surface_pressure_score"
    ) == [(2, 0)]
    relaxed_thresholds = star.thresholds.replace(
        1010, 980, "surface_pressure_pos_slope_start"
    )
    scorecard = publish_scorecard(star._replace(thresholds=relaxed_thresholds), lake)
    assert collect_sorted_rows(scorecard, "surface_pressure_score") == [(0.5,)]


def test_compaction_preserves_facts(spark, odd_dir, lake):
    input_mtimes = get_file_mtimes(odd_dir)
    stored = DataFolder(spark, odd_dir).all_stored()
    statuses = compact_readings(stored, lake)
    compacted = {}
    for feed, tables in stored.items():
        compacted_readings = spark.read.parquet(
            lake.silver(f"compacted_{feed.name}_hourly")
        )
        compacted[feed] = tables._replace(readings=compacted_readings)
    assert_tables_equal(hourly_facts(compacted), hourly_facts(stored))
    superseded = spark.read.parquet(lake.silver("superseded_files"))
    assert collect_sorted_rows(superseded) == collect_sorted_rows(
        statuses.filter("status = 'superseded'"), "feed", SOURCE_FILE_COLUMN
    )
    assert compacted[WEATHER].readings.join(superseded, SOURCE_FILE_COLUMN).isEmpty()
    assert get_file_mtimes(odd_dir) == input_mtimes


def test_migration_preserves_readings_and_drops_version_column(spark, odd_dir, lake):
    input_mtimes = get_file_mtimes(odd_dir)
    weather = DataFolder(spark, odd_dir).stored(WEATHER)
    assert migrate_versions(weather, WEATHER, lake).count() == weather.metadata.count()
    migrated = spark.read.parquet(lake.silver("migrated_weather_hourly"))
    assert_tables_equal(migrated, weather.readings.drop(VERSION_COLUMN))
    assert get_file_mtimes(odd_dir) == input_mtimes
