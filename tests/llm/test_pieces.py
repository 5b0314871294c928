"""Test BPE tokenization against sentencepiece. The texts are synthetic, some of them gibberish."""

from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourlake.llm import pieces
from hourlake.llm.pieces import decode_ids, encode_texts, load_piece_model
from hourlake.llm.queries import PIECE_MODEL, piece_digests, tokenizer_file
from tests.builders import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    with_extra_columns,
    make_docs_with_ids,
)

thorough_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
texts = st.text() | st.text(" ▁\n\r=-.*aeinst")
ids = st.integers(0, 31_999) | st.integers(0, 262) | st.just(28_705)


@pytest.fixture(scope="module")
def model():
    return load_piece_model(tokenizer_file(PIECE_MODEL))


@thorough_settings
@given(st.lists(texts, min_size=1, max_size=8))
def test_encode_matches_sentencepiece(model, piece_library, batch):
    assert model.encode(pa.array(batch)).to_pylist() == piece_library.encode(batch)


@thorough_settings
@given(st.lists(st.lists(ids, max_size=12), min_size=1, max_size=5))
def test_decode_matches_sentencepiece(model, piece_library, batch):
    decoded = model.decode(pa.array(batch, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [piece_library.decode(row) for row in batch]


def test_encode_matches_sentencepiece_for_very_long_words(model, piece_library):
    rng = Random(0)
    batch = [fragment * 100_000 for fragment in (" ", "a", "=", "the", "-=")]
    batch += [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("etaoin", "ACGT", "-=")
    ]
    assert model.encode(pa.array(batch)).to_pylist() == piece_library.encode(batch)


def test_token_ids_are_independent_of_window_size(model, piece_library, monkeypatch):
    monkeypatch.setattr(pieces, "LONG_WORD", 4)
    monkeypatch.setattr(pieces, "WINDOW", 3)
    rng = Random(1)
    fragments = [" " * 9, "-" * 7, "inter", "nation", "al", "e", "s", "t", "ü"]
    batch = ["".join(rng.choices(fragments, k=20)) for _ in range(150)]
    assert model.encode(pa.array(batch)).to_pylist() == piece_library.encode(batch)


def test_rejects_model_that_normalizes_text(tmp_path):
    original = Path(tokenizer_file(PIECE_MODEL)).read_bytes()
    # Append a normalizer setting that enables removal of extra whitespace.
    (tmp_path / "trimming.model").write_bytes(original + b"\x1a\x02\x20\x01")
    with pytest.raises(ValueError, match="leaves text as it is"):
        load_piece_model(str(tmp_path / "trimming.model"))


def test_edge_case_rows_round_trip_through_spark(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
        (None, "long text " * 200_000),
    ]
    docs = with_extra_columns(make_docs_with_ids(spark, rows), "IDS", "decoded", "c1")
    decoded_rows = collect_sorted(decode_ids(encode_texts(docs, model), model))
    assert [(row.doc_id, row.decoded) for row in decoded_rows] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert {row.c1 for row in decoded_rows} == {"c1"}
    assert encode_texts(docs.limit(0), model).isEmpty()


def test_invalid_token_ids_decode_to_null(spark, model):
    id_lists = [None, [None], [-1], [264, 32_000], [], [1, 264, 2]]
    decoded = decode_ids(
        frame(spark, "doc_id long, ids array<int>", enumerate(id_lists)), model
    )
    assert [row.decoded for row in collect_sorted(decoded)] == [
        None,
        None,
        None,
        None,
        "",
        "a",
    ]


def test_sample_digests_match_sentencepiece(spark, sample_dir, sample, piece_library):
    for row, doc in zip(
        collect_sorted(piece_digests(spark, sample_dir)), sample, strict=True
    ):
        encoded = piece_library.encode(doc.text)
        hash_inputs = ",".join(map(str, encoded)), piece_library.decode(encoded)
        assert row == (
            doc.doc_id,
            len(encoded),
            *(sha256(t.encode()).hexdigest() for t in hash_inputs),
        )
