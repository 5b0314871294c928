"""SentencePiece BPE encoding and decoding using vectorised merge rounds.

The distinct words of a batch are stored in one flat symbol array. In each round, a segmented
minimum finds every word's best-ranked pair, taking the leftmost on ties. These pairs are merged
together in one step and the array is compacted. A word is finished when it has no mergeable pairs.
The token ids match those of the ``sentencepiece`` library, which is only used to load the model and
is not needed on executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from hourlake.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    run_starts,
    to_utf8_buffer,
    with_arrow_columns,
)

BLANK_MARK = "▁"
# A word needs one round per merge, so words longer than this are processed in windows.
LONG_WORD = 1024
WINDOW = 256
_NO_RANK = (1 << 31) - 1
_BAD_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: the mergeable symbol pairs, their ranks and the resulting symbols.

    A symbol is a piece id. An out-of-vocabulary character is represented as the vocabulary size
    plus its code point. ``ranks`` and ``results`` are aligned with ``pairs``, and ``ranks`` ends
    with a sentinel for "no merge".
    """

    characters: pd.Index
    character_ids: np.ndarray
    neighbours: pd.Index
    pairs: pd.Index
    ranks: np.ndarray
    results: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, ids: dict[str, int], scores: np.ndarray) -> Self:
        """Build a merge rule for each symbol pair that forms a piece. Higher scores merge first."""
        char_symbols = {
            char: len(scores) + ord(char) for piece in ids for char in piece
        }
        symbols = char_symbols | ids
        splits = ((piece[:i], piece[i:]) for piece in ids for i in range(1, len(piece)))
        valid_splits = ((a, b) for a, b in splits if a in symbols and b in symbols)
        merges = [(symbols[a], symbols[b], ids[a + b]) for a, b in valid_splits]
        left, right, results = np.array(merges, np.int32).reshape(-1, 3).T
        ranks = np.unique(-scores, return_inverse=True)[1][results]
        widths = np.ones(len(scores) + 1, np.int64)
        widths[list(ids.values())] = list(map(len, ids))
        return cls(
            pd.Index([ord(char) for char in char_symbols]),
            np.array([symbols[char] for char in char_symbols], np.int32),
            pd.Index(
                sorted(
                    {ord(a) << 32 | ord(b) for piece in ids for a, b in pairwise(piece)}
                )
            ),
            pd.Index(_pair_keys(left, right)),
            np.append(ranks, _NO_RANK),
            results,
            widths,
        )

    @property
    def n_pieces(self) -> int:
        return len(self.widths) - 1

    def segment(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment words given as code points, returning the merged symbols and the word offsets."""
        char_indices = self.characters.get_indexer(code_points)
        symbols = np.where(
            char_indices < 0,
            code_points + self.n_pieces,
            self.character_ids[char_indices],
        )
        # A merge cannot span two characters that are never adjacent in any piece.
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self.neighbours.get_indexer(_pair_keys(code_points[:-1], code_points[1:]))
            < 0
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths = np.diff(boundaries)
        segment_starts = np.repeat(boundaries[:-1], lengths)
        is_short = np.repeat(lengths <= LONG_WORD, lengths)
        parts = [self.merge_rounds(symbols[is_short], segment_starts[is_short])]
        for i in np.flatnonzero(lengths > LONG_WORD):
            merged = self._merge_in_windows(symbols[boundaries[i] : boundaries[i + 1]])
            parts.append((merged, np.full(len(merged), boundaries[i])))
        symbols, segment_starts = _concat_in_word_order(parts)
        return symbols, np.searchsorted(segment_starts, offsets)

    def merge_rounds(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none remain. ``word_ids`` gives each symbol's word, in ascending order."""
        symbols = symbols.astype(np.int32)
        word_ids = word_ids.astype(np.int32)
        finished = [(symbols[:0], word_ids[:0])]
        pairs = np.full(len(symbols), -1, np.int32)
        stale_positions = np.arange(len(symbols))
        while len(symbols):
            next_positions = np.minimum(stale_positions + 1, len(symbols) - 1)
            matches = self.pairs.get_indexer(
                _pair_keys(symbols[stale_positions], symbols[next_positions])
            )
            pairs[stale_positions] = np.where(
                (next_positions > stale_positions)
                & (word_ids[next_positions] == word_ids[stale_positions]),
                matches,
                -1,
            )
            starts = run_starts(word_ids)
            best = np.minimum.reduceat(
                self.ranks[pairs] << 32 | np.arange(len(pairs)), starts
            )
            has_merge = best >> 32 < _NO_RANK
            is_active = np.repeat(has_merge, np.diff(starts, append=len(symbols)))
            finished.append((symbols[~is_active], word_ids[~is_active]))
            positions = best[has_merge] & 0xFFFFFFFF
            symbols[positions] = self.results[pairs[positions]]
            is_active[positions + 1] = False
            positions = np.cumsum(is_active)[positions] - 1
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            pairs = pairs[is_active]
            stale_positions = np.concatenate((positions[positions > 0] - 1, positions))
        return _concat_in_word_order(finished)

    def _merge_in_windows(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one long word in overlapping windows, giving the same symbols as ``merge_rounds``.

        A segmentation is correct if and only if each adjacent symbol pair is the BPE encoding of
        its own characters. Each window therefore overlaps the previous output by a few symbols and
        is accepted only if it reproduces the first of them. Otherwise the overlap is doubled.
        """
        merged, cache = [], {}
        for offset in range(0, len(symbols), WINDOW):
            overlap = 4
            while True:
                prefix_len = max(len(merged) - overlap, 0)
                start = offset - sum(
                    self.widths[min(s, self.n_pieces)] for s in merged[prefix_len:]
                )
                window = symbols[start : offset + WINDOW]
                if (key := window.tobytes()) not in cache:
                    cache[key] = self.merge_rounds(window, np.zeros(len(window)))[
                        0
                    ].tolist()
                if not prefix_len or cache[key][0] == merged[prefix_len]:
                    break
                overlap *= 2
            merged[prefix_len:] = cache[key]
        return np.array(merged, np.int32)


def _concat_in_word_order(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    symbols, word_ids = map(np.concatenate, zip(*parts))
    order = np.argsort(word_ids, kind="stable")
    return symbols[order], word_ids[order]


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback that leaves text as it is and puts one blank before it."""

    merges: MergeTable
    byte_ids: np.ndarray
    surfaces: pa.Array
    is_control: np.ndarray
    opens_word: np.ndarray

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Null and empty texts give an empty list."""
        cleaned = pc.replace_substring(
            texts.fill_null("").cast(pa.large_string()), BLANK_MARK, " "
        )
        prefixed = pc.if_else(
            pc.equal(cleaned, ""), cleaned, pc.binary_replace_slice(cleaned, 0, 0, " ")
        )
        data, text_offsets = to_utf8_buffer(prefixed)
        # A word is a run of spaces plus everything up to the next space.
        is_space = data == ord(" ")
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        utf32_bytes = to_utf8_buffer(words)[0].tobytes().decode().encode("utf-32-le")
        code_points = np.frombuffer(utf32_bytes, "<u4").astype(np.int64)
        symbols, offsets = self.merges.segment(
            code_points, lengths_to_offsets(pc.utf8_length(words).to_numpy())
        )
        # Byte fallback: encode each out-of-vocabulary character as one to four UTF-8 byte tokens.
        oov_code_points = symbols - self.merges.n_pieces
        token_counts = (
            np.searchsorted([0x80, 0x800, 0x10000], oov_code_points, "right") + 1
        )
        ids = np.repeat(symbols, token_counts)
        oov_bytes = (
            oov_code_points[oov_code_points >= 0]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        ids[ids >= self.merges.n_pieces] = self.byte_ids[
            np.frombuffer(oov_bytes, np.uint8)
        ]
        return to_list_array(ids, lengths_to_offsets(token_counts)[offsets])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to text. A null list, or one with a null or invalid id, gives null."""
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_invalid = (ids < 0) | (ids >= len(self.surfaces))
        is_valid_row = np.diff(lengths_to_offsets(is_invalid)[offsets]) == 0
        is_valid_row &= id_lists.is_valid().to_numpy(zero_copy_only=False)
        ids = np.where(is_invalid, 0, ids)
        _, byte_offsets, data = self.surfaces.take(ids).buffers()
        byte_offsets, data = np.frombuffer(byte_offsets, np.int64), data.to_pybytes()
        is_control = self.is_control[ids]

        def decode_span(start: int, end: int) -> str:
            # A control token produces no text, but it does terminate a byte sequence.
            splits = [start, *(start + np.flatnonzero(is_control[start:end])), end]
            decoded = "".join(
                _decode_utf8_lenient(data[byte_offsets[a] : byte_offsets[b]])
                for a, b in pairwise(splits)
            )
            has_prefix_space = (
                decoded and self.opens_word[ids[start + is_control[start:end].argmin()]]
            )
            return decoded[1:] if has_prefix_space else decoded

        rows = zip(pairwise(offsets), is_valid_row)
        return pa.array(
            [decode_span(*span) if is_valid else None for span, is_valid in rows],
            pa.string(),
        )


def _decode_utf8_lenient(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_BAD_BYTES)


def load_piece_model(path: str) -> PieceModel:
    """Load a model file on the submitting machine. Its lookup tables are serialised with the tasks.

    Encoding is validated against ``sentencepiece`` on the full vocabulary. Raises ``ValueError`` if
    the results differ, as they do for a unigram model or one that normalises text.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    all_ids = list(range(processor.get_piece_size()))
    pieces = [
        piece.replace(BLANK_MARK, " ") for piece in processor.id_to_piece(all_ids)
    ]
    is_byte = np.array(processor.is_byte(all_ids))
    is_control = np.array(processor.is_control(all_ids))
    is_normal = ~(is_byte | is_control | np.array(processor.is_unknown(all_ids)))
    ids = {pieces[i]: i for i in all_ids if is_normal[i]}

    def get_surface_bytes(i: int) -> bytes:
        if is_byte[i]:
            return bytes.fromhex(pieces[i][3:5])
        return (pieces[i] if is_normal[i] else processor.decode([i])).encode()

    model = PieceModel(
        MergeTable.of(ids, np.array(processor.get_score(all_ids))),
        np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        ),
        pa.array(map(get_surface_bytes, all_ids), pa.large_binary()),
        is_control,
        is_normal & np.array([piece.startswith(" ") for piece in pieces]),
    )
    validation_texts = [*ids, "  Ａﬁ  é\t\n\U0010ffff "]
    if model.encode(pa.array(validation_texts)).to_pylist() != processor.encode(
        validation_texts, num_threads=1
    ):
        raise ValueError(
            f"{path} is not a BPE model with byte fallback that leaves text as it is"
        )
    return model


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise each text into an ``ids`` column, without truncation, BOS/EOS tokens or a shuffle.

    With ``round_trip``, the same task also decodes the ids into a ``decoded`` column. Null and
    empty texts give an empty list, and duplicate rows are preserved. The columns in ``keep`` (all
    by default) are retained unless an output column has the same name.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts)
        return [ids, model.decode(ids)] if round_trip else [ids]

    output_schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_arrow_columns(docs, [text], encode_batch, output_schema, keep)


def decode_ids(
    df: DataFrame,
    model: PieceModel,
    ids: str = "ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode each row's token ids into a ``decoded`` column.

    Control tokens produce no text, and each invalid UTF-8 byte becomes U+FFFD. The result is null
    if the list is null or contains a null or out-of-range id.
    """
    return with_arrow_columns(
        df, [ids], lambda id_lists: [model.decode(id_lists)], "decoded string", keep
    )
