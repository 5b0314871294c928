"""Schema-on-read ingestion: raw tables with evolving schemas and long-format normalized tables.

Each file body is stored in full as a variant, alongside its schema. Types are resolved at read
time by merging the schemas of all files in the table. As a result, no field is dropped, early
files do not lock in a type, and loading needs no schema up front.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hourlake import schemas
from hourlake.feeds import FEEDS, Feed
from hourlake.functions.paths import matches_feed
from hourlake.functions.reshape import union_feeds
from hourlake.operators.variants import (
    infer_merged_schema,
    parse_variants,
    to_loose_metadata,
    to_measure_readings,
    to_measure_units,
)
from hourlake.sources.lake import Lake
from hourlake.sources.table import Table
from hourlake.streaming.run import run_until_caught_up


@dataclass(frozen=True)
class InferredTables:
    """Lake tables whose fields are inferred from the source files."""

    lake: Lake

    def raw(self, feed: Feed) -> Table:
        """Return the feed's raw table, with one row per file.

        Corrupt files keep their raw text; all others have ``content`` and ``shape``.
        """
        return Table(
            self.lake.spark, self.lake.bronze(f"inferred/{feed.name}"), schemas.VARIANTS
        )

    def typed(self, feed: Feed) -> DataFrame:
        """Return raw rows with ``content`` cast to a ``document`` struct, if any field is inferred.

        Values that fail to cast are null in ``document`` but remain available in ``content``.
        """
        df = self.raw(feed).read()
        if (schema := infer_merged_schema(df)).fields:
            df = df.withColumn("document", col("content").try_cast(schema))
        return df.drop("shape")

    @property
    def readings(self) -> Table:
        return self._normalized("inferred_readings", schemas.MEASURE_READINGS)

    @property
    def units(self) -> Table:
        return self._normalized("inferred_units", schemas.MEASURE_UNITS)

    @property
    def metadata(self) -> Table:
        return self._normalized("inferred_metadata", schemas.LOOSE_METADATA)

    def ingest(self, files_df: DataFrame) -> None:
        """Append a stream of landed files to each feed's raw table."""
        feed_dfs = {
            feed: files_df.filter(matches_feed(col("path"), feed)) for feed in FEEDS
        }
        run_until_caught_up(
            *[
                self.lake.appender(self.raw(feed), parse_variants(feed_dfs[feed]))
                for feed in FEEDS
            ]
        )

    def normalize(self) -> None:
        """Append readings, units and metadata for every measure found in the new raw rows."""
        writers = []
        for table, flatten in (
            (self.readings, to_measure_readings),
            (self.units, to_measure_units),
            (self.metadata, to_loose_metadata),
        ):
            stream_df = union_feeds(
                {feed: flatten(self.raw(feed).stream(), feed) for feed in FEEDS}
            )
            writers.append(self.lake.appender(table, stream_df))
        run_until_caught_up(*writers)

    def _normalized(self, name: str, schema: StructType) -> Table:
        return Table(self.lake.spark, self.lake.silver(name), schema)
