"""The tables of a data folder, each a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourlake import schemas
from hourlake.feeds import FEEDS, MEASURES, WEATHER, Feed
from hourlake.functions.reshape import union_feeds, union_all
from hourlake.operators.series import merge_hours
from hourlake.operators.versions import StoredFeed
from hourlake.sources.files import exists
from hourlake.sources.lake import Lake
from hourlake.sources.landing import LandingTable
from hourlake.sources.table import Table


@dataclass(frozen=True)
class DataFolder:
    """Typed access to the input tables under one directory.

    The daily job's output can also be used as a data folder. Its normalized tables then provide
    the stored readings, its fact table the history and its thresholds dimension the profiles.
    """

    spark: SparkSession
    root: str

    @property
    def _lake(self) -> Lake:
        return Lake(self.spark, self.root)

    def _table(
        self, name: str, schema: StructType, fallback_path: str | None = None
    ) -> Table:
        path = f"{self.root}/{name}.parquet"
        if (
            fallback_path
            and not exists(self.spark, path)
            and exists(self.spark, fallback_path)
        ):
            path = fallback_path
        return Table(self.spark, path, schema)

    @property
    def landing(self) -> LandingTable:
        """The landing table: one row per landed file, with its full text."""
        return LandingTable(self.spark, f"{self.root}/landing_files.parquet")

    def documents(self, feed: Feed) -> Table:
        """Return the feed's documents table: one row per parsed file, not yet flattened."""
        return self._table(f"{feed.name}_docs", schemas.documents(feed))

    def all_documents(self) -> dict[Feed, DataFrame]:
        return {feed: self.documents(feed).read() for feed in FEEDS}

    def stored(self, feed: Feed) -> StoredFeed:
        """Load a feed's readings and file metadata. Legacy weather rows have their own version."""
        schema_fn = schemas.versioned_readings if feed == WEATHER else schemas.readings
        readings_name = f"{feed.name}_hourly"
        metadata_name = f"{feed.name}_metadata"
        return StoredFeed(
            self._table(
                readings_name, schema_fn(feed), self._lake.silver(readings_name)
            ).read(),
            self._table(
                metadata_name, schemas.METADATA, self._lake.silver(metadata_name)
            ).read(),
        )

    def all_stored(self) -> dict[Feed, StoredFeed]:
        return {feed: self.stored(feed) for feed in FEEDS}

    def stored_if_any(self) -> dict[Feed, StoredFeed] | None:
        """Return the stored feeds, or ``None`` if the data folder only contains new documents."""
        name = f"{WEATHER.name}_hourly"
        path = self._table(
            name, schemas.readings(WEATHER), self._lake.silver(name)
        ).path
        return self.all_stored() if exists(self.spark, path) else None

    def all_readings(self) -> dict[Feed, DataFrame]:
        return {feed: tables.readings for feed, tables in self.all_stored().items()}

    def stacked_metadata(self) -> DataFrame:
        """Union the metadata of all feeds, with a ``feed`` column identifying the source."""
        return union_feeds(
            {feed: tables.metadata for feed, tables in self.all_stored().items()}
        )

    def units(self) -> DataFrame:
        """Return the measurement units, one row per stored file of either feed."""
        if exists(self.spark, self._lake.units(WEATHER).path):
            return union_all(self._lake.units(feed).read() for feed in FEEDS)
        return self._table("file_units", schemas.units(("time", *MEASURES))).read()

    @property
    def history(self) -> Table:
        """The hourly history with both feeds' measures. May have duplicates per site and hour."""
        return self._table(
            "hourly_history", schemas.HOURS, self._lake.gold("hourly_facts")
        )

    def hours(self) -> DataFrame:
        """Return the history merged into one row per site and hour."""
        return merge_hours(self.history.read())

    def sites(self) -> DataFrame:
        return self._table("sites", schemas.SITES).read()

    def profiles(self) -> DataFrame:
        """Return the user-defined threshold profiles."""
        thresholds_dim = self._lake.thresholds
        return self._table(
            "threshold_profiles", schemas.PROFILES, thresholds_dim.path
        ).read()

    def requests(self) -> DataFrame:
        """Return the backfill requests, with their dates as unparsed strings."""
        return self._table("backfill_requests", schemas.REQUESTS).read()
