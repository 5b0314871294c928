"""Helpers for aliasing and unpivoting columns and for unioning and splitting feeds."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    inline,
    lit,
    posexplode,
    struct,
)

from hourlake.feeds import FEEDS, Feed


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def stack_columns(label: str, rows: Mapping[str | int, Mapping[str, Column]]) -> Column:
    """Generate one row per entry of ``rows``, with its key in ``label`` followed by its columns.

    Unlike ``unpivot``, this supports multiple values per row and preserves the input partitioning,
    so a downstream step on the same keys needs no shuffle.
    """
    return inline(
        array(
            *[
                struct(lit(key).alias(label), *alias_columns(row))
                for key, row in rows.items()
            ]
        )
    )


def posexplode_columns(label: str, columns: Sequence[str]) -> Column:
    """Generate one row per column, with its position in ``label`` and its value in ``value``.

    Grouping by position is much cheaper than by name; :func:`with_names` restores the names.
    """
    return posexplode(array(*columns)).alias(label, "value")


def with_names(frame: DataFrame, label: str, columns: Sequence[str]) -> DataFrame:
    """Replace the :func:`posexplode_columns` positions in ``label`` with the column names."""
    return frame.withColumn(label, get(lit(list(columns)), label))


def aggregate_as_rows(
    frame: DataFrame,
    keys: list[str],
    label: str,
    aggregates: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Group by ``keys`` and emit one row per entry of ``aggregates``, with its key in ``label``.

    All entries are aggregated in a single pass, so only the grouped rows are exploded.
    """
    aggregated_df = frame.groupBy(*keys).agg(
        array(
            *[
                struct(lit(key).alias(label), *alias_columns(row))
                for key, row in aggregates.items()
            ]
        ).alias("_entries")
    )
    return aggregated_df.select(*keys, inline("_entries"))


def evaluate_once(column: Column) -> Column:
    """Wrap ``column`` in a one-row generator so filter pushdown cannot re-evaluate it."""
    return explode(array(column))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_feeds(dfs_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union per-feed DataFrames, adding a leading ``feed`` column that identifies the source."""
    return union_all(
        frame.select(lit(feed.name).alias("feed"), "*")
        for feed, frame in dfs_by_feed.items()
    )


def split_feeds(combined_df: DataFrame) -> dict[Feed, DataFrame]:
    """Split the output of :func:`union_feeds` into one DataFrame per feed."""
    return {
        feed: combined_df.filter(col("feed") == feed.name).drop("feed")
        for feed in FEEDS
    }
