"""Read landed files as rows of ``path``, ``site_id``, ``landed_at`` and ``body``.

The source is either a directory with one file per fetch, or a Parquet table of file contents,
which avoids listing and opening millions of small objects. Jobs accept either.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    format_string,
    greatest,
    lit,
    raise_error,
    regexp_extract,
    replace,
    size,
    split,
    unix_seconds,
    url_decode,
    when,
)

from hourlake import schemas
from hourlake.feeds import Feed
from hourlake.functions.clock import at_second_of_day
from hourlake.functions.paths import matches_feed, feed_name
from hourlake.sources.files import get_fs_and_path
from hourlake.sources.table import ANY_FILE_AGE, Table

# Default maximum number of landed files per micro-batch when processing a backlog.
LANDED_FILES_PER_BATCH = 500_000


@dataclass(frozen=True)
class LandingTable:
    """Landed files stored in an append-only Parquet table."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    @property
    def table(self) -> Table:
        return Table(self.spark, self.path, schemas.LANDED_FILES)

    def read(self, feed: Feed | None = None) -> DataFrame:
        """Read the files of ``feed``, or by default all files, including those matching no feed."""
        return self._of_feed(self.table.read(), feed)

    def stream(self, feed: Feed | None = None) -> DataFrame:
        return self._of_feed(self.table.stream(self.files_per_batch), feed)

    @staticmethod
    def _of_feed(files_df: DataFrame, feed: Feed | None) -> DataFrame:
        return files_df.filter(matches_feed(col("path"), feed)) if feed else files_df


@dataclass(frozen=True)
class LandingFolder:
    """A directory tree of immutable landed files. Spark skips zero-byte files.

    A file's site is resolved from the longest matching ``folder`` in ``site_folders``, a lookup
    table of relative paths and ``site_id``. If none matches, it is extracted from the path by the
    first capture group of ``site_pattern``. Files in the root default to site 0, so a flat
    directory for one location needs no configuration; ``only_site`` assigns all files to one site.
    A feed file with an unresolved site fails the job, because misattributed files would overwrite
    another site's data for the same days.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    site_pattern: str = r"/site[-_=](\d+)/"
    site_folders: DataFrame | None = None
    only_site: int | None = None

    def read(self, feed: Feed | None = None) -> DataFrame:
        """Read the files of ``feed``, or by default all files, including those matching no feed."""
        return self._load(self.spark.read, feed)

    def stream(self, feed: Feed | None = None) -> DataFrame:
        max_files = self.files_per_batch or LANDED_FILES_PER_BATCH
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=max_files, **ANY_FILE_AGE
        )
        return self._load(reader, feed)

    def _load(self, reader, feed: Feed | None) -> DataFrame:
        text_df = reader.text(
            self.path,
            wholetext=True,
            recursiveFileLookup=True,
            pathGlobFilter=feed.file_glob if feed else None,
        )
        # The path is a URI, where "+" is literal. Escape it so it is not decoded as a space.
        path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
        mtime_seconds = unix_seconds(col("_metadata.file_modification_time"))
        files_df = text_df.select(
            path.alias("path"),
            at_second_of_day(lit("1970-01-01"), mtime_seconds).alias("landed_at"),
            col("value").alias("body"),
        )
        return self._with_site(files_df).select(*schemas.LANDED_FILES.names)

    def _with_site(self, files_df: DataFrame) -> DataFrame:
        if self.only_site is not None:
            return files_df.withColumn("site_id", lit(self.only_site).cast("long"))
        file_system, root = get_fs_and_path(self.spark, self.path)
        root_depth = len(
            file_system.makeQualified(root).toString().rstrip("/").split("/")
        )
        parts = split("path", "/")
        folders = F.slice(
            parts, root_depth + 1, greatest(size(parts) - root_depth - 1, lit(0))
        )
        site_id_cols = []
        if self.site_folders is not None:
            folder_parts = array_remove(split("folder", "/"), "").alias("folders")
            sites_df = self.site_folders.select(
                folder_parts, col("site_id").cast("long")
            ).dropna()
            sites_df = sites_df.groupBy("folders").min("site_id")
            for (depth,) in sorted(
                sites_df.select(size("folders")).distinct().collect()
            ):
                lookup_df = sites_df.filter(size("folders") == depth).toDF(
                    f"in_{depth}", f"id_{depth}"
                )
                matches_prefix = F.slice(folders, 1, depth) == col(f"in_{depth}")
                files_df = files_df.join(lookup_df, matches_prefix, "left")
                site_id_cols.insert(0, col(f"id_{depth}"))
        message = "No site is known for %s. Give a table of site folders, a pattern or one site."
        site_error = raise_error(format_string(message, "path"))
        site_id = coalesce(
            *site_id_cols,
            regexp_extract("path", self.site_pattern, 1).try_cast("long"),
            when(size(folders) == 0, 0).when(
                feed_name(col("path")).isNotNull(), site_error
            ),
        )
        return files_df.withColumn("site_id", site_id)


Landing = LandingTable | LandingFolder
