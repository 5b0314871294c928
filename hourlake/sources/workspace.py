"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable
from functools import cache
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hourlake.sources.files import get_fs_and_path


def get_shared_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="hourlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid4().hex}"


class ScratchDir:
    """A temporary directory for intermediate tables.

    As a context manager, it is deleted on success and kept on failure, because a rerun may need
    it. Otherwise it persists as long as the shared root does.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._spark = spark
        self._folder = f"{parent or get_shared_root(spark)}/scratch-{uuid4().hex}"

    def new_path(self) -> str:
        return f"{self._folder}/{uuid4().hex}"

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and read it back with truncated lineage and known size statistics."""
        path = self.new_path()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error_type is None:
            file_system, scratch_path = get_fs_and_path(self._spark, self._folder)
            file_system.delete(scratch_path, True)


def materialize_with_scratch(
    spark: SparkSession, compute: Callable[[ScratchDir], DataFrame]
) -> DataFrame:
    """Run ``compute`` with a new scratch directory, materialize its result, then clean up."""
    with ScratchDir(spark) as scratch:
        return ScratchDir(spark).save(compute(scratch))
