"""File utilities that work on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

_END_OF_STATE_MARKER = "\nend of note\n"


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    # Looking up the fully qualified class name takes one JVM call instead of one per segment.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def find_first_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the first Parquet file directly inside ``folder``, or ``None``."""
    fs, pattern = get_fs_and_path(spark, f"{folder}/*.parquet")
    matches = fs.globStatus(pattern)
    return f"{folder}/{matches[0].getPath().getName()}" if matches else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_state_file(spark: SparkSession, path: str) -> str:
    """Read a small state file or its backup. Return an empty string if no write ever completed."""
    text = _read_state_copy(spark, path)
    return (_read_state_copy(spark, f"{path}.spare") or "") if text is None else text


def write_state_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small state file.

    The state has a primary and a backup copy, and the one a reader would use is overwritten last.
    If the write is interrupted at any point, readers therefore see either the old or the new text.
    """
    copy_paths = [f"{path}.spare", path]
    for copy_path in (
        copy_paths
        if _read_state_copy(spark, path) is not None
        else reversed(copy_paths)
    ):
        fs, hadoop_path = get_fs_and_path(spark, copy_path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write((text + _END_OF_STATE_MARKER).encode())
        finally:
            stream.close()


def _read_state_copy(spark: SparkSession, path: str) -> str | None:
    """Read one copy of a state file, or return ``None`` if it is missing or incomplete."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) or not fs.getFileStatus(hadoop_path).getLen():
        return None
    stream = fs.open(hadoop_path)
    try:
        text = bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()
    return (
        text.removesuffix(_END_OF_STATE_MARKER)
        if text.endswith(_END_OF_STATE_MARKER)
        else None
    )
