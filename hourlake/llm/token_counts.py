"""Per-section token counts from a single encoding of the whole document.

Encoding sections separately miscounts, because tokens can cross section boundaries. Instead, each
token is mapped to its character span, the spans are interval-joined with the sections, and an
overlap policy resolves tokens that overlap multiple sections. The join runs locally in the task
that holds the document, so tokens are never shuffled.
"""

import base64
import re
from collections.abc import Sequence
from enum import StrEnum
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, length, lit, struct

from hourlake.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    to_utf8_buffer,
    with_arrow_columns,
)
from hourlake.llm.columns import null_to_empty

# Standard byte-level BPE pre-tokenization. Matching whitespace in 256-character chunks gives the
# same splits and keeps the regex engine's stack small on runs of millions of characters.
SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
    r"|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s"
)
# Each match of these patterns is one section. Whitespace belongs to the preceding section.
LINE_PATTERN = re.compile(r"[^\n]+\n*|\n+")
SENTENCE_PATTERN = re.compile(
    r"(?:[^.!?\n]++|[.!?]++(?=\S))++[.!?]*+\s*+|[.!?\n]++\s*+"
)


class OverlapPolicy(StrEnum):
    """How to attribute a token that overlaps multiple sections. Ties go to the one listed first."""

    FIRST = "first"
    LAST = "last"
    MAJORITY = "majority"
    PROPORTIONAL = "proportional"


def load_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """Load a byte-level BPE encoding from a rank file on the machine that submits the job."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def join_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text``, with their spans in ``sections``. Nulls count as empty."""
    values = [null_to_empty(col(field).cast("string")) for field in fields]
    spans, start = [], lit(0)
    for value in values:
        end = start + length(value)
        spans.append(struct(start.alias("start"), end.alias("end")))
        start = end + len(separator)
    return df.withColumns(
        {"text": concat_ws(separator, *values), "sections": array(*spans)}
    )


def attribute_tokens(
    docs: DataFrame,
    encoding: tiktoken.Encoding,
    sections: re.Pattern | str = LINE_PATTERN,
    policy: OverlapPolicy = OverlapPolicy.MAJORITY,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Count the tokens in each full text and attribute them to its sections.

    ``sections`` is either a compiled pattern whose matches are the sections, or the name of an
    array column of ``start`` and exclusive ``end`` offsets in code points. Sections may overlap or
    leave gaps. Depending on ``policy``, a token in multiple sections is assigned to the one with
    its first character, its last character or most of its characters, or is split in proportion to
    character overlap. A token that encodes part of a character spans the whole character.

    Adds ``n_tokens``, ``n_crossing`` (tokens in multiple sections), ``n_outside`` (tokens in no
    section) and ``sections`` (the ``start``, ``end`` and ``tokens`` of each section). The
    per-section ``tokens`` and ``n_outside`` always sum to ``n_tokens``.

    Null texts and null section lists are treated as empty. Bounds are clipped to the text, and a
    section with reversed or missing bounds is empty. Rows are counted independently, including
    duplicates. Columns in ``keep`` (default: all) are retained unless an added column has the same
    name.
    """
    policy, from_column = OverlapPolicy(policy), isinstance(sections, str)
    token_byte_lengths = np.zeros(encoding.n_vocab, np.int64)
    for token in encoding.token_byte_values():
        token_byte_lengths[encoding.encode_single_token(token)] = len(token)

    def count_tokens(
        texts: pa.Array, section_lists: pa.Array | None = None
    ) -> list[pa.Array]:
        strings = texts.fill_null("").to_pylist()
        encoded = [
            encoding.encode_to_numpy(text, disallowed_special=()) for text in strings
        ]
        token_offsets = lengths_to_offsets([len(ids) for ids in encoded])
        token_spans = _character_spans(
            texts, token_byte_lengths[np.concatenate(encoded)]
        )
        bounds, section_counts = (
            _sections_from_lists(section_lists)
            if from_column
            else _sections_from_pattern(sections, strings)
        )
        lengths = np.array([len(text) for text in strings])
        bounds = np.maximum.accumulate(
            bounds.clip(0, np.repeat(lengths, section_counts))
        )
        batch_bounds = bounds + np.repeat(
            lengths_to_offsets(lengths)[:-1], section_counts
        )
        tokens_per_section, sections_per_token = _allocate_tokens(
            token_spans, batch_bounds, policy
        )
        section_structs = pa.StructArray.from_arrays(
            [*bounds.astype(np.int32), tokens_per_section], ["start", "end", "tokens"]
        )
        return [
            pa.array(np.diff(token_offsets)),
            pa.array(
                np.diff(lengths_to_offsets(sections_per_token > 1)[token_offsets])
            ),
            pa.array(
                np.diff(lengths_to_offsets(sections_per_token == 0)[token_offsets])
            ),
            to_list_array(section_structs, lengths_to_offsets(section_counts)),
        ]

    added_schema = (
        "n_tokens long, n_crossing long, n_outside long,"
        " sections array<struct<start: int, end: int, tokens: double>>"
    )
    return with_arrow_columns(
        docs,
        [text_col, sections] if from_column else [text_col],
        count_tokens,
        added_schema,
        keep,
    )


def _character_spans(
    texts: pa.Array, token_byte_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and end as code point offsets into the concatenated texts."""
    cumulative_chars = np.cumsum(to_utf8_buffer(texts)[0] & 0xC0 != 0x80)
    byte_offsets = lengths_to_offsets(token_byte_lengths)
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _sections_from_pattern(
    pattern: re.Pattern, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    spans_per_text = [
        [match.span() for match in pattern.finditer(text)] for text in texts
    ]
    bounds = np.fromiter(
        chain.from_iterable(chain.from_iterable(spans_per_text)), np.int64
    )
    return bounds.reshape(-1, 2).T, np.array([len(spans) for spans in spans_per_text])


def _sections_from_lists(section_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    spans = section_lists.flatten()
    start, end = (
        pc.struct_field(spans, name).cast("int64") for name in ("start", "end")
    )
    has_bounds = pc.and_(start.is_valid(), end.is_valid())
    bounds = np.stack(
        [pc.if_else(has_bounds, bound, 0).to_numpy() for bound in (start, end)]
    )
    return bounds, pc.list_value_length(section_lists).fill_null(0).to_numpy()


def _allocate_tokens(
    token_spans: tuple[np.ndarray, np.ndarray],
    section_bounds: np.ndarray,
    policy: OverlapPolicy,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count of each section and the number of sections each token overlaps."""
    (token_start, token_end), (start, end) = token_spans, section_bounds
    # Tokens are sorted by position, so those that overlap a section form a contiguous range.
    first_token = np.searchsorted(token_end, start, "right")
    overlap_counts = np.where(
        end > start, np.searchsorted(token_start, end) - first_token, 0
    )
    token_idx = concat_ranges(first_token, overlap_counts)
    section_idx = np.repeat(np.arange(len(start)), overlap_counts)
    sections_per_token = np.bincount(token_idx, minlength=len(token_start))
    is_crossing = sections_per_token[token_idx] > 1
    token_idx = token_idx[is_crossing]
    section_idx = section_idx[is_crossing]
    left = np.maximum(token_start[token_idx], start[section_idx])
    right = np.minimum(token_end[token_idx], end[section_idx])
    if policy == OverlapPolicy.PROPORTIONAL:
        weights = (right - left) / np.bincount(token_idx, right - left)[token_idx]
    else:
        sort_keys = {
            OverlapPolicy.FIRST: left,
            OverlapPolicy.LAST: -right,
            OverlapPolicy.MAJORITY: left - right,
        }
        order = np.lexsort((section_idx, sort_keys[policy], token_idx))
        weights = np.zeros(len(token_idx))
        weights[order[run_starts(token_idx[order])]] = 1
    return (
        overlap_counts
        - np.bincount(section_idx, 1 - weights, len(start)).astype(float),
        sections_per_token,
    )
