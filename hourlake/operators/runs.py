"""Reduce shuffle size by packing consecutive rows with equal keys into one row of arrays.

A shuffle stores a header and a copy of the keys for every row, which is a large part of a
reading's size. Consecutive rows with equal keys go to the same partition anyway, so they can share
that overhead. Row order affects only the savings, not the result.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline
from pyspark.sql.types import ArrayType, StructField, StructType

# Below this row count, a plain shuffle is faster than starting Python workers.
MIN_PACKED_ROWS = 100_000


def shuffle_packed_runs(
    df: DataFrame,
    estimated_rows: int,
    keys: Sequence[str],
    shuffle_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``shuffle_fn``, packing rows to reduce shuffle size if ``estimated_rows`` is large.

    ``shuffle_fn`` may repartition, duplicate or drop rows and add columns, based only on ``keys``.
    It must pass all other columns through unchanged, since they may be packed into arrays.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if estimated_rows < MIN_PACKED_ROWS or not value_cols:
        return shuffle_fn(df)
    shuffled = shuffle_fn(_pack_runs(df, list(keys)))
    unpacked = shuffled.select(
        *shuffled.drop(*value_cols).columns, inline(arrays_zip(*value_cols))
    )
    return unpacked.select(*shuffled.columns)


def _pack_runs(df: DataFrame, keys: list[str]) -> DataFrame:
    """Pack each run of equal ``keys`` into one row, avoiding ``collect_list``'s sort and spill."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = [
                pc.run_end_encode(batch[key]).run_ends.to_numpy() for key in keys
            ]
            offsets = pa.array(np.unique(np.concatenate([[0], *run_ends])), pa.int32())
            columns = [
                (
                    data.take(offsets[:-1])
                    if name in keys
                    else pa.ListArray.from_arrays(offsets, data)
                )
                for name, data in zip(batch.schema.names, batch.columns)
            ]
            yield pa.record_batch(columns, batch.schema.names)

    fields = [
        (
            field
            if field.name in keys
            else StructField(field.name, ArrayType(field.dataType))
        )
        for field in df.schema
    ]
    return df.mapInArrow(pack_batches, StructType(fields))
