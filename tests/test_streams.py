"""Test streaming tables with out-of-order data, multiple micro-batches and restarts."""

from datetime import date
from pathlib import Path

import pytest

from hourlake import schemas
from hourlake.comfort import PRESSURE_DELTA
from hourlake.feeds import AQ, FEEDS, SOURCE_FILE_COLUMN, VERSION_COLUMN, WEATHER
from hourlake.queries import ingestion, streams
from hourlake.sources.data_folder import DataFolder
from hourlake.sources.day_table import DayTable
from hourlake.sources.lake import Lake
from hourlake.streaming.alerts import maintain_pressure_alerts
from hourlake.streaming.ingest import normalized_writer
from hourlake.streaming.monitors import monitor_file_arrivals, track_readiness
from hourlake.streaming.revisions import maintain_current_readings, maintain_facts
from hourlake.streaming.run import run_until_caught_up
from hourlake.streaming.tiles import maintain_district_tiles
from tests.builders import (
    add_parquet_file,
    at,
    document,
    make_feed_documents,
    hourly_range,
    filter_by_feed,
)
from tests.compare import (
    assert_tables_equal,
    largest_task_share,
    collect_sorted_rows,
    run_sql,
)
from tests.odd_tables import SCHEMAS, generate_edge_case_tables


def current_weather(data, lake):
    return maintain_current_readings(
        data.documents(WEATHER).stream(), WEATHER, lake
    ).read()


def facts(data, lake):
    return maintain_facts(
        {feed: data.documents(feed).stream() for feed in FEEDS}, lake
    ).read()


def readiness(data, lake):
    return track_readiness(data.landing.stream(), lake).read()


def alerts(data, lake):
    return maintain_pressure_alerts(data.history.stream(), lake).read()


def tiles(data, lake):
    return maintain_district_tiles(data.history.stream(), data.sites(), lake).read()


def arrivals(data, lake):
    return monitor_file_arrivals(data.landing.stream(), lake)


def aq_readings(data, lake):
    run_until_caught_up(normalized_writer(data.documents(AQ).stream(), lake, AQ))
    return lake.readings(AQ).read().drop(VERSION_COLUMN)


VIEW_SQL_BY_STREAM = {
    current_weather: streams.REVISED_WEATHER_SQL,
    facts: streams.STREAMED_FACTS_SQL,
    readiness: streams.FEED_READINESS_SQL,
    alerts: streams.PRESSURE_ALERTS_SQL,
    tiles: streams.DISTRICT_TILES_SQL,
}
OTHER_SQL_BY_STREAM = {
    arrivals: streams.HOURLY_ARRIVALS_SQL,
    aq_readings: ingestion.AQ_READINGS_SQL,
}


@pytest.fixture
def data(spark, tmp_path):
    """Return an empty data folder that tests append files to."""
    return DataFolder(spark, str(tmp_path / "data"))


@pytest.fixture
def replaced(monkeypatch):
    """Return a helper that records ``metric_fn(rows)`` for each ``DayTable.replace_days`` call."""
    original_replace_days = DayTable.replace_days

    def install_spy(metric_fn) -> list:
        recorded = []

        def spy_replace_days(table, days, rows):
            recorded.append(metric_fn(rows))
            original_replace_days(table, days, rows)

        monkeypatch.setattr(DayTable, "replace_days", spy_replace_days)
        return recorded

    return install_spy


def append_rows(data, table_name, rows):
    add_parquet_file(f"{data.root}/{table_name}.parquet", SCHEMAS[table_name], rows)


def append_edge_case_batch(data, batch_index):
    for table_name, rows in generate_edge_case_tables(seed=1).items():
        if table_name != "sites":
            append_rows(data, table_name, rows[batch_index::3])
        elif batch_index == 0:
            append_rows(data, table_name, rows)


def remove_last_checkpoint_commit(lake):
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    last_commit = max(Path(lake.root).glob("checkpoints/**/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job", VIEW_SQL_BY_STREAM | OTHER_SQL_BY_STREAM, ids=lambda job: job.__name__
)
def test_stream_matches_batch_result_after_crashes_and_replays(
    data, lake, odd_dir, crash_while_rewriting, job
):
    append_edge_case_batch(data, 0)
    job(data, lake)
    append_edge_case_batch(data, 1)
    if job in VIEW_SQL_BY_STREAM:
        with crash_while_rewriting():
            job(data, lake)
    append_edge_case_batch(data, 2)
    job(data, lake)
    remove_last_checkpoint_commit(lake)
    assert_tables_equal(
        job(data, lake),
        run_sql((VIEW_SQL_BY_STREAM | OTHER_SQL_BY_STREAM)[job], odd_dir),
    )


def test_facts_require_both_feeds_and_are_retracted_by_a_revision(data, lake):
    def ingest_and_get_deltas(*documents):
        for feed in FEEDS:
            append_rows(data, f"{feed.name}_docs", filter_by_feed(documents, feed))
        return collect_sorted_rows(facts(data, lake), "time", PRESSURE_DELTA)

    april, june = at("2026-04-01"), at("2026-06-01")
    weather_doc, aq_doc = make_feed_documents(
        1, "2026-04-01 00:05", "2026-04-01", 1, pressure=1000
    )
    june_docs = make_feed_documents(
        1, "2026-06-01 00:05", "2026-06-01", 1, pressure=1006
    )
    revised_aq_doc = document(
        AQ, 1, "2026-06-02 00:05", hourly_range("2026-04-01 12:00", 2)
    )
    assert ingest_and_get_deltas(weather_doc, *june_docs) == [(june, None)]
    assert ingest_and_get_deltas(aq_doc) == [(april, None), (june, 6)]
    assert ingest_and_get_deltas(revised_aq_doc) == [(june, None)]


def test_late_rows_trigger_and_retract_next_day_alert(data, lake):
    def ingest_and_get_alerts(time, pressure):
        row = {"site_id": 1, "time": at(time), "surface_pressure": pressure}
        append_rows(data, "hourly_history", [row])
        return collect_sorted_rows(alerts(data, lake), "day", "steepest_change")

    monday = date(2026, 5, 4)
    assert ingest_and_get_alerts("2026-05-04 06:00", 1000) == []
    assert ingest_and_get_alerts("2026-05-03 06:00", 1005) == [(monday, -5)]
    assert ingest_and_get_alerts("2026-05-03 06:00", None) == [(monday, -5)]
    assert ingest_and_get_alerts("2026-05-03 06:00", 1500) == []


def test_crash_recovery_restores_tiles_with_source_rows_in_next_week(
    data, lake, crash_while_rewriting
):
    def ingest_and_get_tiles(time):
        append_rows(
            data,
            "hourly_history",
            [{"site_id": 1, "time": at(time), "cloud_cover": 10}],
        )
        return tiles(data, lake)

    add_parquet_file(f"{data.root}/sites.parquet", schemas.SITES, [])
    ingest_and_get_tiles("2026-05-04 00:00")
    with crash_while_rewriting():
        ingest_and_get_tiles("2026-04-29 00:00")
    assert collect_sorted_rows(tiles(data, lake), "readings") == [(1,)] * 8


def test_late_row_recomputes_tiles_only_for_affected_district(data, lake, replaced):
    add_parquet_file(
        f"{data.root}/sites.parquet",
        schemas.SITES,
        [(n, "", f"d{n}") for n in range(6)],
    )
    for site_ids, cloud_cover in ((range(6), 10), ([4], 20)):
        rows = [
            {"site_id": n, "time": at("2026-05-05 12:00"), "cloud_cover": cloud_cover}
            for n in site_ids
        ]
        append_rows(data, "hourly_history", rows)
        recomputed_districts = replaced(
            lambda df: {row.district for row in df.collect()}
        )
        tiles_df = tiles(data, lake)
    assert recomputed_districts == [{"d4"}]
    assert collect_sorted_rows(tiles_df.groupBy("mean_value").count()) == [
        (15, 4),
        (10, 20),
    ]


def test_tied_readings_for_one_day_do_not_skew_partitions(spark, data, lake, replaced):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    weather_doc, _ = make_feed_documents(1, "2026-05-01 00:05", "2026-05-01", 24)
    task_shares = replaced(largest_task_share)
    for file_ids in (range(1), range(1, 200)):
        append_rows(
            data,
            "weather_docs",
            [
                weather_doc
                | {SOURCE_FILE_COLUMN: f"{n}/{weather_doc[SOURCE_FILE_COLUMN]}"}
                for n in file_ids
            ],
        )
        current_df = current_weather(
            DataFolder(session, data.root), Lake(session, lake.root)
        )
    assert current_df.count() == 200 * 24 and max(task_shares) < 1 / 3


def test_arrivals_monitor_limits_state_store_partitions(spark, data, lake, monkeypatch):
    append_edge_case_batch(data, 0)
    monkeypatch.setattr(
        spark.conf, "set", lambda *_: pytest.fail("The caller's session changed")
    )
    arrivals(data, lake)
    assert len(list(Path(lake.root).glob("checkpoints/**/state/0/[0-9]*"))) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
