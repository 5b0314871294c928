"""Staging of intermediate tables for multi-step jobs."""

from pyspark.sql import DataFrame

from hourlake.sources.workspace import ScratchDir

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class StagingArea(ScratchDir):
    """Scratch directory in shared storage that cleans up shuffle files after each save.

    Spark normally keeps shuffle files until they are garbage collected, so disk usage accumulates
    over the steps of a long job. Once a step is materialized, its shuffle files are not needed.
    Cleanup can only be enabled through a session-level config, so it is set for the duration of the
    write. Results are unaffected: at worst, a concurrent job in the session recomputes a shuffle.
    """

    def save(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        if conf.get(SHUFFLE_CLEANUP_CONF) == "true":
            return super().save(df)
        conf.set(SHUFFLE_CLEANUP_CONF, True)
        try:
            return super().save(df)
        finally:
            conf.set(SHUFFLE_CLEANUP_CONF, False)


def save_result(df: DataFrame) -> DataFrame:
    """Write ``df`` to its own shared directory so it survives cleanup of intermediate tables."""
    return StagingArea(df.sparkSession).save(df)
