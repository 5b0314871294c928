"""Partitioned Parquet tables that support reading or replacing selected site-days.

A partition (a "cell" in method names) is a directory holding one week of one site hash bucket.
"""

import json
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, explode, lit, to_date, trunc
from pyspark.sql.types import StructType

from hourlake.feeds import SOURCE_FILE_COLUMN, SITE_KEYS, VERSION_COLUMN
from hourlake.operators.days import DaySet, hash_bucket, expand_dates, filter_by_dates
from hourlake.operators.screens import split_by_membership
from hourlake.operators.versions import group_with_version
from hourlake.sources.files import (
    exists,
    find_first_data_file,
    list_names,
    read_state_file,
    write_state_file,
)
from hourlake.sources.table import create_empty_df, read_folders

WEEK, BUCKET = "week_start", "bucket"
# Rows with a null time are stored under the week of this date.
NULL_DATE_SENTINEL = date(1970, 1, 1)


class WeekPartition(NamedTuple):
    monday: date
    bucket: int


def get_partitions(dates_and_buckets: Iterable[tuple[date, int]]) -> set[WeekPartition]:
    return {
        WeekPartition(day - timedelta(day.weekday()), bucket)
        for day, bucket in dates_and_buckets
    }


def expand_partitions(
    partitions: Iterable[WeekPartition], days_before: int, days_after: int
) -> set[WeekPartition]:
    """Return ``partitions`` plus the same-bucket partitions within the given number of days."""
    return get_partitions(
        (day, partition.bucket)
        for partition in partitions
        for day in expand_dates([partition.monday], days_before, 6 + days_after)
    )


@dataclass(frozen=True)
class WeeklyTable:
    """A table partitioned by week of ``time`` and hash bucket of ``keys``. Assumes a single writer.

    New rows are shuffled by the partition columns, unless ``arrive_grouped`` indicates that each
    task already holds rows for only a few table partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    buckets: int = 1
    time: str = "time"
    keys: Sequence[str] = SITE_KEYS
    arrive_grouped: bool = False

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        return read_folders(
            self.spark, self.schema, map(self._week_folder, self.stored_weeks())
        )

    def read_cells(self, partitions: Collection[WeekPartition]) -> DataFrame:
        """Read ``partitions`` without listing or scanning any others."""
        weeks = self.stored_weeks() & {partition.monday for partition in partitions}
        full_weeks = {
            w
            for w in weeks
            if all(WeekPartition(w, b) in partitions for b in range(self.buckets))
        }
        bucket_folders = [
            self._folder(p) for p in partitions if p.monday in weeks - full_weeks
        ]
        folders = [
            *map(self._week_folder, full_weeks),
            *(f for f in bucket_folders if exists(self.spark, f)),
        ]
        return read_folders(self.spark, self.schema, folders)

    def read_near(self, days: DaySet) -> DataFrame:
        """Read a superset of the rows on ``days`` by partition pruning and date filter (no join)."""
        dates = {day for day, _ in days.dates_and_buckets(self.buckets)}
        return filter_by_dates(self.read_cells(self.cells_of(days)), dates, self.time)

    def read_days(self, days: DaySet) -> DataFrame:
        return days.keep(days.narrow(self.read_near(days), self.time), self.time)

    def cells_of(self, days: DaySet) -> set[WeekPartition]:
        return get_partitions(days.dates_and_buckets(self.buckets))

    def cells_in(self, ranges: DataFrame) -> set[WeekPartition]:
        """Return partitions of stored weeks overlapping a site's ``first_day`` to ``last_day``."""
        week_starts = lit(sorted(map(str, self.stored_weeks()))).cast("array<date>")
        weeks_df = ranges.withColumn("day", explode(week_starts))
        overlapping_df = weeks_df.filter("day <= last_day AND day + 6 >= first_day")
        return self.cells_of(DaySet(overlapping_df.select(*self.keys, "day")))

    def stored_weeks(self) -> set[date]:
        partition_specs = (
            name.partition("=") for name in list_names(self.spark, self.path)
        )
        return {
            date.fromisoformat(value)
            for column, _, value in partition_specs
            if column == WEEK
        }

    def _week_folder(self, week_start: date) -> str:
        return f"{self.path}/{WEEK}={week_start}"

    def _folder(self, partition: WeekPartition) -> str:
        return f"{self._week_folder(partition.monday)}/{BUCKET}={partition.bucket}"

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "filed_on", coalesce(to_date(self.time), lit(NULL_DATE_SENTINEL))
        )

    def _with_cell(self, df: DataFrame) -> DataFrame:
        return self._dated(df).select(
            *self.schema.names,
            trunc("filed_on", "week").alias(WEEK),
            hash_bucket(self.keys, self.buckets).alias(BUCKET),
        )

    def _grouped(self, df: DataFrame) -> DataFrame:
        keyed_df = self._with_cell(df)
        # Rebalancing splits a large partition across tasks and keeps a small one in a single file.
        return (
            keyed_df
            if self.arrive_grouped
            else keyed_df.hint("rebalance", WEEK, BUCKET)
        )

    def _writer(self, df: DataFrame, **subpartitions: int) -> DataFrameWriter:
        df = df.withColumns({name: lit(value) for name, value in subpartitions.items()})
        return df.write.partitionBy(WEEK, BUCKET, *subpartitions).option(
            "compression", "zstd"
        )

    def _write(self, df: DataFrame, overwrite_mode: str, **subpartitions: int) -> None:
        writer = self._writer(df, **subpartitions).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.path, "overwrite")


class BatchLog(WeeklyTable):
    """An append-only log of a stream's micro-batches."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently: a replayed batch overwrites its earlier output."""
        self._write(self._grouped(df), "dynamic", batch=batch_id)


class ReadingsTable(WeeklyTable):
    """All versions of the readings, regardless of which job loaded them."""

    def append_new(self, readings: DataFrame) -> None:
        """Append the readings of each source file and day that is not in the table yet.

        A document's readings for one day go to a single Parquet file, so they are written
        atomically. After a failure at any point, retrying the call completes the append.
        """
        self._writer(self._grouped(self._not_held(readings))).parquet(
            self.path, "append"
        )

    def append_with_versions(self, readings: DataFrame, metadata: DataFrame) -> None:
        """Like :meth:`append_new`, but add each reading's file version while repartitioning."""
        if VERSION_COLUMN not in readings.columns:
            readings = readings.withColumn(
                VERSION_COLUMN, lit(None).cast(self.schema[VERSION_COLUMN].dataType)
            )
        keyed_df = self._with_cell(self._not_held(readings))
        versioned_df = group_with_version(keyed_df, metadata, [WEEK, BUCKET])
        self._writer(versioned_df).parquet(self.path, "append")

    def _not_held(self, readings: DataFrame) -> DataFrame:
        if not self.stored_weeks():
            return readings
        readings = self._dated(readings)
        existing_df = self.read_cells(
            self.cells_of(DaySet.of(readings, self.keys, "filed_on"))
        )
        matched_df, _ = split_by_membership(
            existing_df, [SOURCE_FILE_COLUMN], readings.select(SOURCE_FILE_COLUMN)
        )
        loaded_days = DaySet.of(
            self._dated(matched_df), [SOURCE_FILE_COLUMN, *self.keys], "filed_on"
        )
        return loaded_days.drop(readings, "filed_on") if loaded_days.size else readings


class DayTable(WeeklyTable):
    """A derived table that supports replacing whole days by rewriting their partitions.

    Partition overwrites are not atomic, so a failure mid-write can lose unchanged days. Partitions
    are therefore marked as unfinished in a state file before the rewrite and unmarked afterwards.
    A job that finds :attr:`unfinished` partitions must recompute all their days along with its own.
    """

    @property
    def is_built(self) -> bool:
        """Whether a full write has completed, so that the table can be updated incrementally."""
        return bool(read_state_file(self.spark, self._note))

    @property
    def unfinished(self) -> set[WeekPartition]:
        """The partitions that an interrupted rewrite may have left incomplete."""
        entries = json.loads(read_state_file(self.spark, self._note) or "[]")
        return {
            WeekPartition(date.fromisoformat(week_start), bucket)
            for week_start, bucket in entries
        }

    def overwrite(self, df: DataFrame) -> None:
        if self.is_built:
            write_state_file(self.spark, self._note, "")
        self._write(self._grouped(df), "static")
        self._note_unfinished(set())

    def replace_days(self, days: DaySet, df: DataFrame) -> None:
        """Replace all rows on ``days`` with ``df``, which must only contain rows on those days.

        Days with no rows in ``df`` are emptied. ``df`` may be derived from this table.
        """
        if partitions := self.cells_of(days):
            self._note_unfinished(partitions | self.unfinished)
            self._rewrite(partitions, days, df)
        self._note_unfinished(set())

    def _rewrite(
        self, partitions: set[WeekPartition], days: DaySet, df: DataFrame
    ) -> None:
        # Unchanged days are read from files that are already partitioned, so they need no shuffle.
        unchanged_df = self._with_cell(
            days.drop(self.read_cells(partitions), self.time)
        )
        merged_df = unchanged_df.unionByName(self._grouped(df))
        with _clear_unwritten_partitions(
            self.spark, self.schema, map(self._folder, partitions)
        ):
            self._write(merged_df, "dynamic")

    @property
    def _note(self) -> str:
        return f"{self.path}/_unfinished_cells"

    def _note_unfinished(self, partitions: set[WeekPartition]) -> None:
        write_state_file(
            self.spark, self._note, json.dumps(sorted(partitions), default=str)
        )


class IndexedDayTable(DayTable):
    """A table with an index of its days, used to find neighbouring days without a table scan.

    The index is stored in the table's directory, partitioned by bucket, and is deleted when the
    table is overwritten.
    """

    def build_index(self, buckets: Iterable[int] | None = None) -> None:
        """Build the day index for ``buckets`` (default: all) by scanning their rows."""
        buckets = set(range(self.buckets) if buckets is None else buckets)
        df = self.read_cells(
            {WeekPartition(*key) for key in product(self.stored_weeks(), buckets)}
        )
        self._write_index(DaySet.of(df, self.keys, self.time), buckets)
        write_state_file(self.spark, f"{self._index}/_complete", "yes")

    def days_in(self, buckets: Iterable[int]) -> DaySet:
        """Return the days with rows in ``buckets``, first rebuilding a missing or stale index."""
        if not read_state_file(self.spark, f"{self._index}/_complete"):
            self.build_index()
        elif unfinished := self.unfinished:
            self.build_index(partition.bucket for partition in unfinished)
        return self._listed(buckets)

    def _rewrite(
        self, partitions: set[WeekPartition], days: DaySet, df: DataFrame
    ) -> None:
        super()._rewrite(partitions, days, df)
        buckets = {partition.bucket for partition in partitions}
        unchanged_days = DaySet(days.drop(self._listed(buckets).frame, "day"))
        written_days = DaySet.of(self.read_cells(partitions), self.keys, self.time)
        self._write_index(unchanged_days.union(written_days), buckets)

    @property
    def _index(self) -> str:
        return f"{self.path}/_days"

    @property
    def _index_schema(self) -> StructType:
        return StructType([self.schema[key] for key in self.keys]).add("day", "date")

    def _listed(self, buckets: Iterable[int]) -> DaySet:
        folders = (f"{self._index}/{BUCKET}={bucket}" for bucket in buckets)
        existing_folders = [folder for folder in folders if exists(self.spark, folder)]
        return DaySet(read_folders(self.spark, self._index_schema, existing_folders))

    def _write_index(self, days: DaySet, buckets: Iterable[int]) -> None:
        index_df = days.frame.withColumn(BUCKET, hash_bucket(self.keys, self.buckets))
        writer = index_df.hint("rebalance", BUCKET).write.partitionBy(BUCKET)
        folders = (f"{self._index}/{BUCKET}={bucket}" for bucket in buckets)
        with _clear_unwritten_partitions(self.spark, self._index_schema, folders):
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self._index, "overwrite"
            )


@contextmanager
def _clear_unwritten_partitions(
    spark: SparkSession, schema: StructType, folders: Iterable[str]
) -> Iterator[None]:
    """Wrap a dynamic overwrite and empty any ``folders`` it skips because they get no rows."""
    old_files = {folder: find_first_data_file(spark, folder) for folder in folders}
    yield
    for folder, old_file in old_files.items():
        if old_file and exists(spark, old_file):
            create_empty_df(spark, schema).write.parquet(folder, "overwrite")
