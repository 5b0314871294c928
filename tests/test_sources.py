"""Test week-partitioned tables, streaming replay and scratch directories."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from hourlake import schemas
from hourlake.operators.days import DaySet
from hourlake.sources.day_table import BatchLog, DayTable
from hourlake.sources.files import read_state_file, write_state_file
from hourlake.sources.lake import Lake
from hourlake.sources.table import Table
from hourlake.sources.workspace import ScratchDir, get_shared_root
from hourlake.streaming.run import run_foreach_batch
from tests.builders import add_parquet_file, at, frame
from tests.compare import get_file_mtimes, collect_sorted_rows

SITE_TIME_SCHEMA = schemas.schema(schemas.SITE_ID, schemas.TIME)
SUNDAY = at("2026-05-03 23:00")
MONDAY = at("2026-05-04")
NEXT_MONDAY = at("2026-05-11")


def test_replace_days_preserves_other_sites_and_weeks_and_can_empty_a_partition(
    spark, tmp_path
):
    table = DayTable(spark, str(tmp_path / "table"), SITE_TIME_SCHEMA)
    assert table.read().isEmpty() and not table.is_built
    table.overwrite(
        frame(
            spark,
            SITE_TIME_SCHEMA,
            [(1, SUNDAY), (1, MONDAY), (2, MONDAY), (1, NEXT_MONDAY)],
        )
    )
    first_week_mtimes = get_file_mtimes(f"{table.path}/week_start=2026-04-27")

    days = DaySet.of(frame(spark, SITE_TIME_SCHEMA, [(1, MONDAY), (1, NEXT_MONDAY)]))
    table.replace_days(
        days, frame(spark, SITE_TIME_SCHEMA, [(1, at("2026-05-04 09:00"))])
    )
    assert collect_sorted_rows(table.read()) == [
        (1, SUNDAY),
        (1, at("2026-05-04 09:00")),
        (2, MONDAY),
    ]
    assert get_file_mtimes(f"{table.path}/week_start=2026-04-27") == first_week_mtimes
    sunday_df = table.read_days(
        DaySet.of(frame(spark, SITE_TIME_SCHEMA, [(1, SUNDAY)]))
    )
    assert len(sunday_df.inputFiles()) == len(first_week_mtimes) == 1


def test_failed_overwrite_marks_table_as_not_built(spark, tmp_path):
    table = DayTable(spark, str(tmp_path), SITE_TIME_SCHEMA)
    df = frame(spark, SITE_TIME_SCHEMA, [(1, MONDAY)])
    table.overwrite(df)
    with pytest.raises(Exception, match="broken input"):
        table.overwrite(df.repartition(1).filter("raise_error('broken input') IS NULL"))
    assert not table.is_built


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), SITE_TIME_SCHEMA)
    log.append(frame(spark, SITE_TIME_SCHEMA, [(1, MONDAY)]), 0)
    for _ in range(2):
        log.append(frame(spark, SITE_TIME_SCHEMA, [(2, SUNDAY), (2, MONDAY)]), 1)
        assert collect_sorted_rows(log.read()) == [
            (1, MONDAY),
            (2, SUNDAY),
            (2, MONDAY),
        ]


def test_state_file_survives_repeated_interrupted_writes(spark, tmp_path):
    path = str(tmp_path / "note")
    write_state_file(spark, path, "old")
    # Simulate a crash just after the primary file is opened for writing, which leaves it empty.
    Path(path).write_text("")
    for _ in range(2):
        with pytest.raises(TypeError):
            write_state_file(spark, path, None)
        assert read_state_file(spark, path) == "old"
    write_state_file(spark, path, "new")
    assert read_state_file(spark, path) == "new"


def test_lake_keeps_initial_bucket_count(spark, tmp_path):
    assert [
        Lake(spark, str(tmp_path), num_buckets).buckets for num_buckets in (5, 9, None)
    ] == [5, 5, 5]


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hourlake.sources.table.FILES_PER_BATCH", 2)
    table = Table(spark, str(tmp_path / "table"), SITE_TIME_SCHEMA)
    for site_id in range(9):
        add_parquet_file(table.path, SITE_TIME_SCHEMA, [(site_id, MONDAY)])
    for name, stream in (("stream", table.stream()), ("replay", table.replay(3))):
        batch_sizes = []
        run_foreach_batch(
            stream,
            str(tmp_path / name),
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
        )
        assert batch_sizes == [2, 2, 2, 2, 1]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_each_row_exactly_once_across_batches(spark, tmp_path, files):
    table = Table(spark, str(tmp_path / "table"), SITE_TIME_SCHEMA)
    rows = [(site_id, MONDAY) for site_id in range(12)]
    for file_index in range(files):
        add_parquet_file(table.path, SITE_TIME_SCHEMA, rows[file_index::files])
    batches = []
    checkpoint_dir = str(tmp_path / "progress")
    run_foreach_batch(
        table.replay(3),
        checkpoint_dir,
        lambda batch_df, _: batches.append(collect_sorted_rows(batch_df)),
    )
    assert len(batches) == 3
    assert sorted(row for batch in batches for row in batch) == rows


def test_scratch_dir_uses_shared_root_and_deletes_only_its_own_files(spark):
    shared_root = spark.conf.get("spark.checkpoint.dir")
    retained_df = ScratchDir(spark).save(spark.range(3))
    with ScratchDir(spark) as scratch:
        scratch_files = [
            path.removeprefix("file://")
            for path in scratch.save(retained_df).inputFiles()
        ]
        assert all(
            Path(path).is_relative_to(shared_root) and Path(path).exists()
            for path in scratch_files
        )
    assert not any(Path(path).exists() for path in scratch_files)
    assert retained_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
