"""Test the daily job on a JSON landing folder: exactly-once ingestion, recovery and upserts."""

import os
from dataclasses import replace

import pytest

from hourlake import schemas
from hourlake.feeds import SOURCE_FILE_COLUMN, WEATHER
from hourlake.operators.dimensions import build_time_dimension
from hourlake.operators.facts import hourly_facts
from hourlake.plans.daily import count_rows_per_site, run_daily
from hourlake.queries.jobs import DAILY_FACTS_SQL
from hourlake.sources.data_folder import DataFolder
from hourlake.sources.landing import LandingFolder
from hourlake.streaming.ingest import ingest, raw_writer
from hourlake.streaming.run import run_until_caught_up
from tests.builders import (
    to_stored_feeds,
    at,
    make_feed_documents,
    frame,
    write_landing_files,
)
from tests.compare import (
    assert_tables_equal,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
)

FIRST = [
    *make_feed_documents(1, "2026-05-01 00:05", "2026-05-01", 24, pressure=1000),
    *make_feed_documents(1, "2026-05-20 00:05", "2026-05-20", 24, pressure=1010),
    *make_feed_documents(2, "2026-05-01 00:05", "2026-04-30", 48, pressure=990),
    *make_feed_documents(2, "2026-04-01 00:05", "2026-04-01", 24, pressure=980),
]
LATER_DOCUMENTS = [
    *make_feed_documents(1, "2026-05-21 09:00", "2026-05-01", 3, pressure=1004),
    *make_feed_documents(3, "2026-05-21 00:05", "2026-05-21", 24, pressure=1020),
]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def landing(spark, folder):
    return LandingFolder(spark, str(folder))


def assert_published(lake, documents):
    expected_df = hourly_facts(to_stored_feeds(lake.spark, documents))
    assert_tables_equal(lake.facts.read(), expected_df)
    assert_tables_equal(lake.times.read(), build_time_dimension(expected_df))
    assert lake.thresholds.read().count() == 1


@pytest.mark.parametrize("incremental", [False, True])
def test_new_files_are_merged_and_rerun_is_idempotent(
    folder, landing, lake, incremental
):
    write_landing_files(folder, FIRST)
    run_daily(landing, lake.root, incremental=incremental)
    april_mtimes = get_file_mtimes(f"{lake.facts.path}/week_start=2026-03-30")

    write_landing_files(folder, LATER_DOCUMENTS)
    os.utime(folder / LATER_DOCUMENTS[0][SOURCE_FILE_COLUMN], (10**9, 10**9))
    run_daily(landing, lake.root, incremental=incremental)
    assert_published(lake, FIRST + LATER_DOCUMENTS)
    assert (
        get_file_mtimes(f"{lake.facts.path}/week_start=2026-03-30") == april_mtimes
    ) == incremental

    mtimes_before = get_file_mtimes(lake.root)
    run_daily(landing, lake.root, incremental=incremental)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_resumes_partial_runs_without_data_loss_or_duplicates(folder, landing, lake):
    write_landing_files(folder, FIRST[:4])
    ingest(landing, lake)
    write_landing_files(folder, FIRST[4:])
    run_until_caught_up(raw_writer(landing, lake, WEATHER))
    write_landing_files(folder, LATER_DOCUMENTS)
    run_daily(landing, lake.root)
    assert_published(lake, FIRST + LATER_DOCUMENTS)
    assert collect_sorted_rows(count_rows_per_site(lake)) == [
        (1, 3, 3, 51, 51, 27),
        (2, 2, 2, 72, 72, 72),
        (3, 1, 1, 24, 24, 24),
    ]


def test_recovers_from_crash_during_update(
    folder, landing, lake, crash_while_rewriting
):
    write_landing_files(folder, FIRST)
    run_daily(landing, lake.root)
    write_landing_files(folder, LATER_DOCUMENTS)
    with crash_while_rewriting():
        run_daily(landing, lake.root, incremental=True)
    assert lake.facts.read().filter("site_id = 1").isEmpty()

    run_daily(landing, lake.root, incremental=True)
    assert_published(lake, FIRST + LATER_DOCUMENTS)


def test_facts_are_empty_until_both_feeds_arrive(spark, folder, landing, lake):
    assert run_daily(landing, lake.root, incremental=True).isEmpty()
    write_landing_files(folder, FIRST[:1])
    assert run_daily(landing, lake.root, incremental=True).isEmpty()
    write_landing_files(folder, FIRST[1:2])
    profiles_df = frame(spark, schemas.PROFILES, [("mild",)])
    assert run_daily(landing, lake.root, profiles_df, incremental=True).count() == 24
    assert collect_sorted_rows(lake.thresholds.read(), "thresholds_id") == [
        ("mild",),
        ("trapezoid",),
    ]


def test_landing_folder_returns_unescaped_paths_site_ids_and_utc_arrival_times(
    folder, landing
):
    site_ids_by_path = {
        "site=12/weather_a b+ü%41.json": 12,
        "weather_top.json": 0,
        "site-3/x/notes.txt": 3,
    }
    for path in site_ids_by_path:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text("{\n}")
        os.utime(folder / path, (86_400, 86_400))
    assert collect_sorted_rows(landing.read()) == [
        (f"file:{folder}/{path}", site_id, at("1970-01-02"), "{\n}")
        for path, site_id in sorted(site_ids_by_path.items())
    ]
    assert landing.read(WEATHER).count() == 2


def test_folders_without_site_id_require_lookup_table(
    spark, sample_dir, folder, landing, lake
):
    site_folders = set()
    for file in DataFolder(spark, sample_dir).landing.read().collect():
        (folder / file.path).parent.mkdir(parents=True, exist_ok=True)
        (folder / file.path).write_text(file.body)
        site_folders.add(("/".join(file.path.split("/")[:2]), file.site_id))
    with pytest.raises(Exception, match="No site is known for .*/bronze/"):
        run_daily(landing, lake)
    assert collect_sorted_rows(
        replace(landing, only_site=7).read().select("site_id").distinct()
    ) == [(7,)]

    mapped_landing = replace(
        landing, site_folders=frame(spark, "folder string, site_id long", site_folders)
    )
    assert_tables_equal(
        run_daily(mapped_landing, lake), run_sql(DAILY_FACTS_SQL, sample_dir)
    )
