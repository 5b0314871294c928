"""Shuffle behaviour when lookup tables are too large to broadcast. All test data is synthetic."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, to_date

from hourlake.catalog import all_queries
from hourlake.feeds import (
    AQ,
    FEEDS,
    SOURCE_FILE_COLUMN,
    MEASURES,
    VERSION_COLUMN,
    WEATHER,
)
from hourlake.models.forecasts import forecast_temperature
from hourlake.operators.days import DaySet
from hourlake.operators.dimensions import build_time_dimension
from hourlake.operators.facts import hourly_facts, with_pressure_delta
from hourlake.operators.readings import CONVERSIONS, to_standard_units, with_units
from hourlake.operators.runs import MIN_PACKED_ROWS, shuffle_packed_runs
from hourlake.operators.series import merge_hours
from hourlake.operators.star_reports import get_days_sourced_from, compute_hourly_totals
from hourlake.operators.versions import StoredFeed, attach_version
from hourlake.plans.load import adopt_stored
from hourlake.sources.data_folder import DataFolder
from hourlake.sources.day_table import DayTable
from hourlake.sources.lake import Lake
from hourlake.sources.workspace import ScratchDir
from tests.builders import to_stored_feeds, at, make_feed_documents, frame
from tests.compare import (
    assert_tables_equal,
    largest_task_share,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def large(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, -1)
    session.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", 0)
    return session


@pytest.fixture
def plan(capsys):
    def get_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def written(monkeypatch) -> dict[str, list[DataFrame]]:
    """Capture DataFrames written to Parquet, keyed by the basename of the output path."""
    dfs_by_name = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, *args, **kwargs):
        dfs_by_name[path.rpartition("/")[2]].append(writer._df)
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return dfs_by_name


def run_and_verify_query(session, query_name: str, data_dir: str) -> DataFrame:
    """Run a query, assert that it matches its reference SQL and return the result."""
    query = all_queries()[query_name]
    result_df = query(session, data_dir)
    assert_tables_equal(result_df, run_sql(get_reference_sql(query), data_dir))
    return result_df


def generate_site_hours(session, sites: int, hours: int) -> DataFrame:
    return session.range(0, sites * hours, numPartitions=4).selectExpr(
        f"id DIV {hours} AS site_id",
        f"TIMESTAMP_NTZ '2026-05-04' + id % {hours} * INTERVAL 1 HOUR AS time",
        "double(id % 23) AS temperature_2m",
    )


def generate_daily_feed(session, sites: int, days: int) -> StoredFeed:
    """Generate a feed with all measures and one source file per site and day."""
    hourly_df = generate_site_hours(session, sites, days * 24)
    readings_df = hourly_df.withColumns(dict.fromkeys(MEASURES, col("temperature_2m")))
    readings_df = readings_df.withColumn(
        SOURCE_FILE_COLUMN, concat_ws("/", "site_id", to_date("time"))
    )
    metadata_df = readings_df.groupBy(SOURCE_FILE_COLUMN).agg(
        F.min("time").alias(VERSION_COLUMN)
    )
    return StoredFeed(readings_df, metadata_df)


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the records written by shuffles that include ``column``."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
    return total


def test_adopt_stored_versions_and_partitions_readings_in_one_shuffle(
    large, odd_dir, tmp_path, written, plan
):
    lake = Lake(large, str(tmp_path))
    stored = DataFolder(large, odd_dir).all_stored()
    duplicates_df = stored[WEATHER].metadata.filter("site_id = 3")
    stored[WEATHER] = stored[WEATHER]._replace(
        metadata=stored[WEATHER].metadata.union(duplicates_df)
    )
    adopt_stored(stored, lake)
    for feed in FEEDS:
        (written_df,) = written[f"{feed.name}_hourly"]
        assert (
            len(
                re.findall(rf"\) Exchange\nInput.*{feed.measures[0]}", plan(written_df))
            )
            == 1
        )
        table = lake.readings(feed)
        table.append_with_versions(*stored[feed])
        assert_tables_equal(
            table.read(),
            attach_version(*stored[feed], "left").select(table.schema.names),
        )


def test_large_append_shuffles_one_packed_row_per_file(large, tmp_path, written):
    stored = generate_daily_feed(large, sites=1100, days=4)
    table = Lake(large, str(tmp_path)).readings(AQ)
    table.append_with_versions(*stored)
    (written_df,) = written["aq_hourly"]
    # One packed row and one version row per file, plus a few runs split at batch boundaries.
    assert 2 * 4400 <= count_shuffled_rows(written_df, "ozone") <= 2 * 4400 + 8
    assert largest_task_share(written_df) < 1.5 / written_df.rdd.getNumPartitions()
    assert_tables_equal(
        table.read(), attach_version(*stored).select(table.schema.names)
    )


def test_large_fact_build_shuffles_one_packed_row_per_site(large):
    stored = generate_daily_feed(large, sites=600, days=4)
    facts_df = hourly_facts(dict.fromkeys(FEEDS, stored), scratch=ScratchDir(large))
    assert 600 <= count_shuffled_rows(facts_df, "ozone") <= 600 + 4
    expected_df = with_pressure_delta(
        stored.readings.select("site_id", "time", *MEASURES)
    )
    assert_tables_equal(facts_df.drop("thresholds_id"), expected_df)


@pytest.mark.parametrize("count", [0, 1, 500])
def test_packed_shuffle_preserves_nulls_and_duplicates(large, count):
    large.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    input_df = large.range(0, count, numPartitions=2).selectExpr(
        "nullif(id DIV 2 % 5, 0) / 3D AS value",
        "string(nullif(id DIV 10 % 3, 0)) AS file",
        "nullif(id DIV 4 % 2, 0) AS site",
        "CAST(NULL AS timestamp_ntz) AS time",
    )
    keys = ["file", "site"]
    assert_tables_equal(
        shuffle_packed_runs(
            input_df, MIN_PACKED_ROWS, keys, lambda df: df.repartition(*keys)
        ),
        input_df,
    )


def test_refresh_with_packed_shuffle_matches_sql_on_edge_cases(
    large, odd_dir, monkeypatch
):
    monkeypatch.setattr("hourlake.operators.runs.MIN_PACKED_ROWS", 1)
    run_and_verify_query(large, "refreshed_facts", odd_dir)


def test_backfill_detection_ranks_versions_only_for_affected_days(large):
    existing_df = attach_version(*generate_daily_feed(large, sites=100, days=2))
    version_offset = expr("(site_id - 1) * INTERVAL 1 HOUR")
    mixed_versions_df = existing_df.filter("site_id < 3").withColumns(
        {
            SOURCE_FILE_COLUMN: concat(lit("new/"), SOURCE_FILE_COLUMN),
            VERSION_COLUMN: col(VERSION_COLUMN) + version_offset,
        }
    )
    readings_df = ScratchDir(large).save(existing_df.union(mixed_versions_df))
    backfilled_days_df = get_days_sourced_from(
        {AQ: mixed_versions_df.select(SOURCE_FILE_COLUMN)}, {AQ: readings_df}
    ).frame
    assert count_shuffled_rows(backfilled_days_df, VERSION_COLUMN) <= 2 * 12
    assert collect_sorted_rows(backfilled_days_df.groupBy("site_id").count()) == [
        (1, 2),
        (2, 2),
    ]


def test_sites_are_counted_per_hour_without_shuffling_every_fact(large):
    edge_case_rows = [(None, at("2026-05-04")), *[(1, at("2026-05-04 07:30"))] * 2]
    hourly_df = generate_site_hours(large, sites=50, hours=24)
    measures = {"surface_pressure": lit(1.0), "european_aqi": lit(1.0)}
    facts_df = hourly_df.union(
        frame(large, "a long, b timestamp_ntz, c double", edge_case_rows)
    )
    facts_df = facts_df.withColumns(measures)
    totals_df = compute_hourly_totals(facts_df, build_time_dimension(facts_df))
    assert count_shuffled_rows(totals_df, "site_id") < 100
    counts_df = totals_df.groupBy("sites", "fact_rows").count()
    assert collect_sorted_rows(counts_df) == [(1, 2, 1), (50, 50, 23), (50, 51, 1)]


def test_read_days_shuffles_few_unrequested_rows(large, tmp_path):
    hourly_df = generate_site_hours(large, sites=100, hours=48)
    table = DayTable(large, str(tmp_path), hourly_df.schema)
    table.overwrite(hourly_df)
    changed_df = hourly_df.filter("site_id < 5")
    existing_df = table.read_days(
        DaySet.of(changed_df.withColumn("site_id", col("site_id").cast("int")))
    )
    assert count_shuffled_rows(existing_df, "temperature_2m") < 2 * changed_df.count()
    assert_tables_equal(existing_df, changed_df)


def test_replace_days_shuffles_few_unchanged_rows(
    large, tmp_path, written, monkeypatch
):
    hourly_df = generate_site_hours(large, sites=100, hours=48)
    table = DayTable(large, str(tmp_path / "table"), hourly_df.schema)
    table.overwrite(hourly_df)
    revised_df = hourly_df.filter("site_id < 5 AND hour(time) < 3")
    # The write deletes the original files, so stub the read with the same rows to rerun its plan.
    monkeypatch.setattr(DayTable, "read_cells", lambda *_: hourly_df)
    table.replace_days(DaySet.of(revised_df), revised_df)
    assert (
        count_shuffled_rows(written["table"][-1], "temperature_2m")
        < hourly_df.count() / 10
    )
    assert_tables_equal(
        table.read(), hourly_df.filter("site_id >= 5").union(revised_df)
    )


def test_append_to_non_empty_table_shuffles_new_readings_once(large, tmp_path, written):
    table = Lake(large, str(tmp_path)).readings(WEATHER)
    for fetched_at in ("2026-05-04", "2026-05-20"):
        stored = to_stored_feeds(
            large, make_feed_documents(1, fetched_at, "2026-05-04", 48)
        )[WEATHER]
        table.append_new(ScratchDir(large).save(attach_version(*stored)))
    assert table.read().count() == 96
    assert count_shuffled_rows(written["weather_hourly"][-1], "temperature_2m") == 48


def test_units_join_avoids_sort_and_scales_partitions_with_file_count(
    large, odd_dir, plan
):
    assert "Sort" not in plan(
        run_and_verify_query(large, "readings_with_units", odd_dir)
    )
    large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    files_df = large.range(2_000_000).selectExpr(f"string(id) AS {SOURCE_FILE_COLUMN}")
    assert with_units(files_df, files_df).rdd.getNumPartitions() == 20


def test_utc_offset_join_avoids_sort(large, odd_dir, plan):
    assert "Sort" not in plan(run_and_verify_query(large, "readings_in_utc", odd_dir))


def test_large_units_table_is_not_broadcast_even_if_highly_compressed(large, plan):
    large.conf.set(BROADCAST_THRESHOLD_KEY, "1m")
    files_df = large.range(50_000).selectExpr(f"string(id) AS {SOURCE_FILE_COLUMN}")
    units_df = ScratchDir(large).save(
        files_df.withColumns({f"{m}_unit": lit("°F") for m in CONVERSIONS})
    )
    converted_df = to_standard_units(
        files_df.withColumns(dict.fromkeys(CONVERSIONS, lit(32.0))), units_df
    )
    assert "Broadcast" not in plan(converted_df)
    assert collect_sorted_rows(converted_df.groupBy("temperature_2m").count()) == [
        (0, 50_000)
    ]


def test_compaction_shuffles_only_retained_readings(
    large, odd_dir, written, monkeypatch
):
    monkeypatch.setattr(ScratchDir, "__exit__", lambda *_: None)
    run_and_verify_query(large, "compacted_files", odd_dir)
    for feed in FEEDS:
        (compacted_df,) = written[f"compacted_{feed.name}_hourly"]
        current_df = all_queries()[f"current_{feed.name}"](large, odd_dir).dropna(
            subset="time"
        )
        assert count_shuffled_rows(compacted_df, feed.measures[0]) == current_df.count()
        assert_tables_equal(compacted_df, current_df)


def test_hourly_facts_shuffles_only_current_readings_once(large):
    documents = [
        d
        for n in (1, 2, 3)
        for d in make_feed_documents(1, f"2026-05-0{n}", "2026-05-04", 48, n)
    ]
    facts_df = hourly_facts(
        to_stored_feeds(large, documents), scratch=ScratchDir(large)
    )
    assert count_shuffled_rows(facts_df, "temperature_2m") == 48
    assert collect_sorted_rows(facts_df.groupBy("surface_pressure").count()) == [
        (3, 48)
    ]


def test_facts_match_sql_when_bloom_filters_are_saturated(large, odd_dir, monkeypatch):
    monkeypatch.setattr("hourlake.operators.screens.WORDS", 4)
    run_and_verify_query(large, "published_facts", odd_dir)


def test_dashboard_facts_are_written_without_repartitioning(
    large, odd_dir, written, plan
):
    run_and_verify_query(large, "dashboard_scorecard", odd_dir)
    (facts_df,) = written["hourly_facts"]
    assert "hashpartitioning(week_start" not in plan(facts_df)


def test_forecast_scales_partitions_with_input_size(large, written, plan):
    large.conf.set("spark.sql.shuffle.partitions", 2)
    large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    hourly_df = merge_hours(
        generate_site_hours(large, sites=3000, hours=96), ["temperature_2m"]
    )
    forecast_df = forecast_temperature(
        hourly_df, lit("2026-05-07").cast("date"), ScratchDir(large)
    )
    assert forecast_df.count() == 3000 * 24
    plans = "".join(plan(df) for (df,) in written.values())
    assert re.findall(r"hashpartitioning\(site_id#\d+L, (\d+)\)", plans) == ["3"]


def test_units_join_shuffles_only_current_readings(large, odd_dir):
    documents = [
        d
        for n in (1, 2, 3)
        for d in make_feed_documents(1, f"2026-05-0{n}", "2026-05-04", 48)
    ]
    units = DataFolder(large, odd_dir).units()
    facts_df = hourly_facts(
        to_stored_feeds(large, documents), units=units, scratch=ScratchDir(large)
    )
    assert count_shuffled_rows(facts_df, "temperature_2m") == 2 * 48
    run_and_verify_query(large, "converted_facts", odd_dir)


def test_inferred_measures_join_units_without_sort_or_broadcast(large, odd_dir, plan):
    assert not re.search(
        "Sort|Broadcast", plan(run_and_verify_query(large, "all_measures", odd_dir))
    )
