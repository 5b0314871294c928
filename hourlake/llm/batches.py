"""Helpers for processing Arrow batches of text on executors with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Sequence[pa.Array]],
    added_ddl: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns declared in ``added_ddl`` by applying ``compute`` to ``input_cols``.

    ``compute`` receives one Arrow array per input, in batches of about 1 MB of the first input.
    Existing columns in ``keep`` (default: all) are retained unless a new column has the same name.
    """
    added_schema = StructType.fromDDL(added_ddl)
    names = [name.lower() for name in df.columns]
    keep_indices = (
        range(len(names))
        if keep is None
        else [names.index(name.lower()) for name in keep]
    )
    passthrough_indices = [
        i for i in keep_indices if names[i] not in added_schema.names
    ]
    passthrough_aliases = [f"c{i}" for i in passthrough_indices]
    input_aliases = [f"c{names.index(name.lower())}" for name in input_cols]
    aliased_df = df.toDF(*(f"c{i}" for i in range(len(names))))
    schema = StructType(
        [*aliased_df.select(*passthrough_aliases).schema, *added_schema]
    )

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, input_aliases[0]):
            computed = compute(*(batch[name] for name in input_aliases))
            yield pa.record_batch(
                [*(batch[name] for name in passthrough_aliases), *computed],
                schema.names,
            )

    result_df = aliased_df.select(
        *dict.fromkeys(passthrough_aliases + input_aliases)
    ).mapInArrow(append_columns, schema)
    return result_df.toDF(
        *(df.columns[i] for i in passthrough_indices), *added_schema.names
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of about ``size`` bytes or list elements of ``column``."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
        for start, end in pairwise([*run_starts(offsets // size), batch.num_rows]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_non_empty = pc.greater(pc.binary_length(tokens.flatten()), 0)
    row_indices = pc.list_parent_indices(tokens).filter(is_non_empty).to_numpy()
    return tokens.flatten().filter(is_non_empty), np.bincount(
        row_indices, minlength=len(texts)
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets, treating nulls as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[starts[i], starts[i] + lengths[i])`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
