"""A Spark session tuned for the library's jobs.

Results never depend on these settings, nor on the session's time zone or ANSI mode, so any other
session works too.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Prefer a shuffled hash join to sort-merge when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small update writes many partition directories; avoid coalescing it into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Listing a year of weekly partitions is faster on the driver than in a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "54",
    # Every micro-batch reuses the same few hundred generated classes; avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for each column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str = "hourlake", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=DEFAULT_SPARK_CONF | dict(conf or {})).getOrCreate()
