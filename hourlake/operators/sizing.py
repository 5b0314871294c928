"""Join strategy selection and shuffle sizing based on row counts.

Spark estimates size from compressed bytes. Paths, units and hourly series compress so well that it
would broadcast millions of rows or create partitions too large to sort in memory.
"""

import re
from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hourlake.operators.groups import get_shuffle_partitions

# Approximate size of a narrow row in a hash table, and of a reading in a compressed shuffle file.
HELD_ROW_BYTES, SHUFFLED_ROW_BYTES = 100, 40
MIN_ROWS_PER_TASK = 100_000


def fits_broadcast(df: DataFrame, row_count: int) -> bool:
    """Return whether ``row_count`` narrow in-memory rows fit the session's broadcast threshold."""
    return row_count * HELD_ROW_BYTES <= _get_conf_bytes(
        df, "spark.sql.autoBroadcastJoinThreshold"
    )


def estimate_num_partitions(
    df: DataFrame, row_count: int, row_bytes: int = SHUFFLED_ROW_BYTES
) -> int:
    """Estimate the partitions needed to use every core and stay near the advisory partition size."""
    advisory_bytes = _get_conf_bytes(
        df, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    min_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    )
    return max(
        ceil(row_count / max(advisory_bytes / row_bytes, MIN_ROWS_PER_TASK)),
        min_partitions,
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Hash join a large ``df`` to a smaller ``lookup`` that grows with it, without sorting either.

    The lookup is counted, so it should be a materialized table. A small lookup is broadcast.
    Otherwise a shuffle hash join is used, with more partitions as the lookup grows.
    """
    lookup_count = lookup.count()
    if fits_broadcast(lookup, lookup_count):
        return df.join(broadcast(lookup), list(join_keys), how)
    if (
        num_partitions := estimate_num_partitions(lookup, lookup_count, HELD_ROW_BYTES)
    ) > get_shuffle_partitions(lookup):
        df, lookup = (
            side.repartition(num_partitions, *join_keys) for side in (df, lookup)
        )
    return df.join(lookup.hint("shuffle_hash"), list(join_keys), how)


def _get_conf_bytes(df: DataFrame, conf_key: str) -> int:
    conf_value = df.sparkSession.conf.get(conf_key).strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", conf_value).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
