"""Word shingle sets for measuring text similarity."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from hourlake.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    with_arrow_columns,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_shingles(
    docs: DataFrame, width: int, keep: Sequence[str], sample_fraction: float = 1.0
) -> DataFrame:
    """Add the distinct ``width``-word shingles of each ``text``, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    Shingles are 64-bit hashes. ``n_shingles`` and the 128-bit ``digest`` cover the full set.
    ``shingles`` contains only those in the lowest ``sample_fraction`` of the hash range, so
    sampling is consistent across texts.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def shingle_batch(texts: pa.Array) -> list[pa.Array]:
        hashes, offsets = _shingle_sets(texts, width)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets)
        ]
        is_sampled = hashes <= max_hash
        return [
            pa.array(np.diff(offsets)),
            pa.array(digests, pa.binary()),
            to_list_array(
                hashes[is_sampled].view(np.int64),
                lengths_to_offsets(is_sampled)[offsets],
            ),
        ]

    added_schema = "n_shingles long, digest binary, shingles array<long>"
    return with_arrow_columns(docs, ["text"], shingle_batch, added_schema, keep)


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words, lengths = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    # Zero-pad each text so that one with fewer than `width` words still forms a full shingle.
    text_starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(text_starts[-1], np.uint64)
    padded[concat_ranges(text_starts[:-1], lengths)] = vocab_hashes[
        encoded.indices.to_numpy()
    ]
    shingle_counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    shingle_starts = concat_ranges(text_starts[:-1], shingle_counts)
    offsets = lengths_to_offsets(shingle_counts)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for position in range(width):
        hashes = (hashes ^ padded[shingle_starts + position]) * _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[offsets] = True
    return hashes[is_run_start[:-1]], lengths_to_offsets(is_run_start)[offsets]
