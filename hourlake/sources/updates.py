"""Track loaded data awaiting publication and the changes made by each update."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from hourlake import schemas
from hourlake.feeds import VERSION_COLUMN, Feed
from hourlake.sources.files import exists, read_state_file, write_state_file
from hourlake.sources.table import Table


@dataclass(frozen=True)
class Backlog:
    """The site-days that the next fact table update must process.

    Days are logged before their readings are written, so a crash cannot leave readings untracked.
    """

    spark: SparkSession
    path: str

    @property
    def update(self) -> int:
        """The ID of the next update. Update 0 is the initial build, which needs no backlog."""
        return int(read_state_file(self.spark, f"{self.path}/_next_update") or 0)

    def add(self, readings_df: DataFrame, feed: Feed) -> None:
        """Record each site and ``day`` in ``readings_df`` with its latest version."""
        if self.update:
            by_site_day = readings_df.groupBy("site_id", to_date("time").alias("day"))
            latest_df = by_site_day.agg(
                F.max(VERSION_COLUMN).alias(VERSION_COLUMN)
            ).dropna()
            latest_df.write.parquet(f"{self._table.path}/feed={feed.name}", "append")

    def read(self) -> DataFrame | None:
        """Return the pending site-days, or ``None`` if no load has run since the last update."""
        return self._table.read() if exists(self.spark, self._table.path) else None

    def close(self) -> None:
        write_state_file(self.spark, f"{self.path}/_next_update", str(self.update + 1))

    @property
    def _table(self) -> Table:
        return Table(
            self.spark, f"{self.path}/update={self.update}", schemas.LOADED_DAYS
        )


@dataclass(frozen=True)
class ChangeDataFeed:
    """A log of the fact rows each ``update`` changed, with the net change in each row's count."""

    spark: SparkSession
    path: str

    def switch_on(self) -> None:
        """Enable change capture for all subsequent updates, regardless of which job runs them."""
        if not self.is_on:
            write_state_file(self.spark, self._note, "0")

    @property
    def is_on(self) -> bool:
        return bool(read_state_file(self.spark, self._note))

    @property
    def last_update(self) -> int:
        return int(read_state_file(self.spark, self._note) or 0)

    def record(self, update_id: int, changes_df: DataFrame) -> None:
        """Write an update's changes, unless a previous attempt already committed them."""
        if self.is_on and self.last_update < update_id:
            changes_df.write.parquet(f"{self.path}/update={update_id}", "overwrite")
            write_state_file(self.spark, self._note, str(update_id))

    def read(self, after: int = 0) -> DataFrame:
        """Return the changes from committed updates with an ID greater than ``after``."""
        changes_df = Table(
            self.spark, self.path, schemas.FACT_CHANGES
        ).read_if_written()
        return changes_df.filter(col("update").between(after + 1, self.last_update))

    @property
    def _note(self) -> str:
        return f"{self.path}/_last_update"
