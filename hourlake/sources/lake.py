"""The layout of a job's output directory: raw, normalized and published tables."""

from dataclasses import dataclass
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hourlake import schemas
from hourlake.feeds import FEEDS, VERSION_COLUMN, Feed
from hourlake.sources.day_table import IndexedDayTable, ReadingsTable
from hourlake.sources.files import read_state_file, write_state_file
from hourlake.sources.table import FileTable, Table
from hourlake.sources.updates import Backlog, ChangeDataFeed
from hourlake.sources.workspace import new_temp_path

_SETTINGS_LOCK = Lock()


@dataclass(frozen=True)
class Lake:
    """Tables in ``bronze/``, ``silver/`` and ``gold/``, streaming checkpoints in ``checkpoints/``.

    An update rewrites whole weekly partitions of its sites' hash buckets. ``site_buckets`` sets the
    bucket count of a new lake (default: one per four cores). An existing lake keeps its count.
    """

    spark: SparkSession
    root: str
    site_buckets: int | None = None

    @cached_property
    def buckets(self) -> int:
        state_path = f"{self.root}/_site_buckets"
        with _SETTINGS_LOCK:
            if not read_state_file(self.spark, state_path):
                default_buckets = max(
                    self.spark.sparkContext.defaultParallelism // 4, 2
                )
                write_state_file(
                    self.spark, state_path, str(self.site_buckets or default_buckets)
                )
            return int(read_state_file(self.spark, state_path))

    def raw(self, feed: Feed) -> Table:
        return Table(
            self.spark, self.bronze(feed.name), schemas.raw_document_schema(feed)
        )

    def readings(self, feed: Feed) -> ReadingsTable:
        """Return the readings table. Rows store their file version so updates skip a metadata scan."""
        path = self.silver(f"{feed.name}_hourly")
        return ReadingsTable(
            self.spark, path, schemas.versioned_readings(feed), self.buckets
        )

    def units(self, feed: Feed) -> FileTable:
        path = self.silver(f"{feed.name}_hourly_units")
        return FileTable(self.spark, path, schemas.units(feed.fields))

    def metadata(self, feed: Feed) -> FileTable:
        return FileTable(
            self.spark, self.silver(f"{feed.name}_metadata"), schemas.METADATA
        )

    @property
    def backlog(self) -> Backlog:
        return Backlog(self.spark, self.silver("backlog"))

    @property
    def facts(self) -> IndexedDayTable:
        path = self.gold("hourly_facts")
        return IndexedDayTable(
            self.spark, path, schemas.FACTS, self.buckets, arrive_grouped=True
        )

    @property
    def changes(self) -> ChangeDataFeed:
        return ChangeDataFeed(self.spark, self.gold("fact_changes"))

    @property
    def times(self) -> Table:
        return Table(self.spark, self.gold("time_dim"), schemas.TIMES)

    @property
    def thresholds(self) -> Table:
        return Table(self.spark, self.gold("thresholds_dim"), schemas.PROFILES)

    def register_views(self) -> list[str]:
        """Register the daily job's eleven tables as temp views and return the view names.

        Views are named ``<layer>_<table>`` and reflect the tables at registration time, so
        register them again after the next run.
        """
        dfs_by_path = {
            table.path: table.read() for table in (self.times, self.thresholds)
        }
        dfs_by_path[self.facts.path] = self.facts.read()
        for feed in FEEDS:
            dfs_by_path[self.readings(feed).path] = (
                self.readings(feed).read().drop(VERSION_COLUMN)
            )
            for table in (self.raw(feed), self.units(feed), self.metadata(feed)):
                dfs_by_path[table.path] = table.read_if_written()
        view_names = [
            path.removeprefix(f"{self.root}/").replace("/", "_") for path in dfs_by_path
        ]
        for name, df in zip(view_names, dfs_by_path.values()):
            df.createOrReplaceTempView(name)
        return view_names

    def bronze(self, name: str) -> str:
        return f"{self.root}/bronze/{name}"

    def silver(self, name: str) -> str:
        return f"{self.root}/silver/{name}"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def checkpoint(self, table_path: str) -> str:
        """Return the checkpoint location for the stream that writes to ``table_path``."""
        return f"{self.root}/checkpoints{table_path.removeprefix(self.root)}"

    def appender(self, table: Table, stream: DataFrame) -> DataStreamWriter:
        return table.appender(stream, self.checkpoint(table.path))


def create_temp_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch space."""
    return Lake(spark, new_temp_path(spark, "lake"))
