"""Group aggregations, joins and row numbering that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

NUM_SLICES = 1024


def with_group_summary(
    rows: DataFrame, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Add each group's minimum ``member_col`` as ``smallest`` and its row count as ``size``.

    A window would put a whole group into one task, and so would a join with the aggregate, as
    Spark does not split a skewed join that follows an aggregation. Each group is therefore salted
    by a hash of ``member_col``. The window runs only over the partial aggregates, which are joined
    back on the keys and salt. The keys must not be null.
    """
    salted = rows.withColumn("_slice", pmod(xxhash64(member_col), NUM_SLICES))
    group_window = Window.partitionBy(*keys)
    summaries = salted.groupBy(*keys, "_slice").agg(
        F.min(F.min(member_col)).over(group_window).alias("smallest"),
        F.sum(count("*")).over(group_window).alias("size"),
    )
    return salted.join(summaries, [*keys, "_slice"]).drop("_slice")


def join_grouped(
    rows: DataFrame, grouped: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a DataFrame aggregated by the same ``keys``.

    Using a struct as the join key forces a new shuffle of the aggregated side. Only then can Spark
    split a skewed partition across tasks. The join is null-safe.
    """
    left, right = (df.withColumn("_group", struct(*keys)) for df in (rows, grouped))
    return left.join(right.drop(*keys), "_group", how).drop("_group")


def with_sequence(
    rows: DataFrame, keys: Sequence[str], order_col: str, bucket: Column
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the ``next`` value of ``order_col``.

    ``order_col`` must be unique within a group, and ``bucket`` must split it into contiguous
    ranges. Rows are sorted within their bucket. Only the first row of each bucket enters the
    group-wide window, which computes the bucket's row offset and the next bucket's first value.
    """
    bucket_window = Window.partitionBy(*keys, "_piece").orderBy(order_col)
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_rows_window = Window.partitionBy(
        *keys, when(col("position") > 1, col("_piece"))
    ).orderBy(order_col)
    bucket_cols = {
        "position": row_number().over(bucket_window),
        "_rows": count("*").over(full_bucket_window),
    }
    boundary_cols = {
        "_end": F.sum("_rows").over(first_rows_window),
        "next": lead(order_col).over(first_rows_window),
    }
    sequence_cols = {
        "position": first("_end").over(bucket_window) - col("_rows") + col("position"),
        "next": coalesce(
            lead(order_col).over(bucket_window), first("next").over(bucket_window)
        ),
    }
    bucketed = rows.withColumn("_piece", bucket).withColumns(bucket_cols)
    return (
        bucketed.withColumns(boundary_cols)
        .withColumns(sequence_cols)
        .drop("_piece", "_rows", "_end")
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, for shuffles that AQE must not coalesce."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and record the occurrence count of each in ``copies``."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def expand_duplicates(collapsed: DataFrame, per_piece: int = 10_000) -> DataFrame:
    """Repeat each row ``copies`` times, numbered from 1 in ``copy`` and spread across tasks."""
    start, copies = col("_start"), col("copies")
    chunks = collapsed.withColumn(
        "_start", explode(sequence(lit(1), copies, lit(per_piece)))
    )
    # Chunks are tiny until exploded. Without an explicit partition count AQE would coalesce them.
    return (
        chunks.repartition(get_shuffle_partitions(chunks), *chunks.columns)
        .withColumn(
            "copy", explode(sequence(start, least(start + per_piece - 1, copies)))
        )
        .drop("_start", "copies")
    )
