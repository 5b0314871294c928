"""A Parquet table with batch and streaming reads and writes."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date, trunc
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hourlake.feeds import SOURCE_FILE_COLUMN
from hourlake.functions.paths import infer_file_version
from hourlake.sources.files import exists
from hourlake.sources.workspace import new_temp_path

# By default a file stream skips files a week older than its newest one. Late files must be read.
ANY_FILE_AGE = {"maxFileAge": "36500d"}

# Default maximum number of Parquet files per micro-batch when processing a backlog.
FILES_PER_BATCH = 2000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


def read_folders(
    spark: SparkSession, schema: StructType, folders: Iterable[str]
) -> DataFrame:
    """Recursively read all Parquet files under ``folders``."""
    if paths := sorted(folders):
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    return create_empty_df(spark, schema)


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(path, mode="overwrite")
    return Table(rows.sparkSession, path, rows.schema).read()


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory.

    The explicit schema avoids scanning footers and supports schema evolution: the table can mix
    files written before and after a column was added.
    """

    spark: SparkSession
    path: str
    schema: StructType

    @property
    def is_published(self) -> bool:
        """Whether the last :func:`publish` of this table completed successfully."""
        return exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def read_if_written(self) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist yet."""
        return (
            self.read()
            if exists(self.spark, self.path)
            else create_empty_df(self.spark, self.schema)
        )

    def append(self, rows: DataFrame) -> None:
        rows.select(*self.schema.names).write.parquet(self.path, mode="append")

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream rows from the files that the consuming query has not processed yet."""
        reader = self.spark.readStream.schema(self.schema).options(**ANY_FILE_AGE)
        reader = reader.option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
        # A file stream rejects a single-file path, but accepts a glob that matches only that file.
        stream_df = reader.parquet(re.sub(r"\.parquet$", "[.]parquet", self.path))
        return stream_df.select(*self.schema.names)

    def replay(self, num_batches: int) -> DataFrame:
        """Stream existing rows in roughly ``num_batches`` or more micro-batches for a one-off load.

        Micro-batches consist of whole files, so a table with too few is first split into more
        files in a temporary copy.
        """
        table, df = self, self.read()
        if len(df.inputFiles()) < num_batches:
            table = Table(self.spark, new_temp_path(self.spark, "replay"), self.schema)
            df.write.option(
                "maxRecordsPerFile", ceil(df.count() / num_batches)
            ).parquet(table.path)
        return table.stream(
            min(ceil(len(table.read().inputFiles()) / num_batches), FILES_PER_BATCH)
        )

    def appender(self, stream_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a writer that appends each row of ``stream_df`` exactly once across restarts."""
        writer = stream_df.select(*self.schema.names).writeStream.format("parquet")
        return writer.options(path=self.path, checkpointLocation=checkpoint)


class FileTable(Table):
    """A table with one row per source file, partitioned by the week of the filename timestamp."""

    def append_new(self, rows: DataFrame) -> None:
        """Append source files not yet in the table, scanning only their week partitions."""
        week = trunc(to_date(infer_file_version(col(SOURCE_FILE_COLUMN))), "week").cast(
            "string"
        )
        new_df = rows.select(
            *self.schema.names, coalesce(week, lit("none")).alias("fetched")
        )
        if exists(self.spark, self.path):
            weeks = new_df.select("fetched").distinct().collect()
            partition_paths = (f"{self.path}/fetched={row.fetched}" for row in weeks)
            existing_paths = [
                path for path in partition_paths if exists(self.spark, path)
            ]
            existing_df = read_folders(self.spark, self.schema, existing_paths)
            new_df = new_df.join(existing_df, SOURCE_FILE_COLUMN, "left_anti")
        new_df.hint("rebalance", "fetched").write.parquet(
            self.path, "append", "fetched"
        )
