"""Bloom filters for pre-filtering rows, without shuffling them, by a set too large to broadcast.

Each filter is stored as a bounded-size table of 64-bit words. It has no false negatives but allows
false positives, so matching rows must still go through an exact join. A larger set sends more rows
to that join but does not change the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, pmod, xxhash64

from hourlake.functions.reshape import union_all

WORDS = 2**20
HASH_KEY_COLUMN = "_screen_key"


def typed_hash(columns: Sequence[str], reference_df: DataFrame) -> Column:
    """Hash ``columns`` after casting to the types of ``reference_df``, as hashes depend on type."""
    cast_columns = [
        col(name).try_cast(field.dataType)
        for name, field in zip(columns, reference_df.schema)
    ]
    return xxhash64(*cast_columns).alias(HASH_KEY_COLUMN)


def with_membership_flags(
    df: DataFrame, key: Sequence[Column | str], **hash_sets: DataFrame
) -> DataFrame:
    """Add a flag per set of :func:`typed_hash` hashes. False means ``key`` is definitely absent."""
    word_index = pmod(HASH_KEY_COLUMN, WORDS)
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({HASH_KEY_COLUMN}, {offset}) & 63))"
        for offset in (32, 40, 48)
    )
    bitmask = expr(" | ".join(bit_exprs))
    member_masks = union_all(
        hashes.select(word_index.alias("_word"), bitmask.alias(n))
        for n, hashes in hash_sets.items()
    )
    bloom_filters = member_masks.groupBy("_word").agg(
        *[bit_or(name).alias(name) for name in hash_sets]
    )
    return (
        df.withColumn(HASH_KEY_COLUMN, xxhash64(*key))
        .join(broadcast(bloom_filters), word_index == col("_word"), "left")
        .withColumns(
            {
                name: col(name).bitwiseAND(bitmask).eqNullSafe(bitmask)
                for name in hash_sets
            }
        )
        .drop(HASH_KEY_COLUMN, "_word")
    )


def split_by_membership(
    df: DataFrame, key: Sequence[Column | str], members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``members`` and definite non-members."""
    hashes = members.select(typed_hash(members.columns, df.select(*key)))
    flagged = with_membership_flags(df, key, _passes=hashes)
    return flagged.filter("_passes").drop("_passes"), flagged.filter(
        "NOT _passes"
    ).drop("_passes")
