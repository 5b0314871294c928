"""Run streaming queries until all available input is processed."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_until_caught_up(*writers: DataStreamWriter) -> None:
    """Run the streams concurrently until each has caught up. If one fails, none is left running."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def foreach_batch_writer(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its batch ID.

    The last batch is replayed after a failure, so ``process_batch`` must be idempotent.
    """
    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


def run_foreach_batch(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run a :func:`foreach_batch_writer` over all available micro-batches."""
    run_until_caught_up(foreach_batch_writer(stream_df, checkpoint, process_batch))


def run_streaming_aggregation(
    agg_df: DataFrame,
    checkpoint: str,
    publish: Callable[[DataFrame], object],
    num_partitions: int = 4,
) -> None:
    """Run a low-cardinality streaming aggregation and ``publish`` the full result after each batch.

    Spark opens one state store per shuffle partition. On a large cluster that would mean thousands
    of empty stores, so the query runs in a separate session with only ``num_partitions`` of them.
    """
    isolated_df = _in_new_session(
        agg_df, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )
    run_until_caught_up(
        foreach_batch_writer(
            isolated_df, checkpoint, lambda df, _: publish(df)
        ).outputMode("complete")
    )


def _in_new_session(df: DataFrame, conf_overrides: dict[str, str]) -> DataFrame:
    """Return ``df`` in a new session with the same configuration, plus ``conf_overrides``."""
    spark = df.sparkSession
    view_name = f"handed_over_{uuid4().hex}"
    new_session = spark.newSession()
    for key, value in (spark.conf.getAll | conf_overrides).items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
