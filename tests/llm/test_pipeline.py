"""Test the corpus pipeline end to end. The texts and the email address are synthetic."""

import pytest
from pyspark.sql.types import StructType

from corpus_pipeline import STAGES, run
from hourlake.llm.queries import LANGUAGE_WEIGHTS, read_table
from tests.builders import add_parquet_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    random_words,
    with_extra_columns,
)
from tests.llm.test_jaccard import brute_force_components
from tests.llm.test_pii import found_by_hand

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_tables(docs, labels):
        add_parquet_file(
            tmp_path / "documents.parquet", StructType.fromDDL(DOCUMENTS_SCHEMA), docs
        )
        add_parquet_file(
            tmp_path / "labels.parquet", StructType.fromDDL(LABELS_SCHEMA), labels
        )
        return str(tmp_path)

    return write_tables


def run_each_stage(spark, docs, data_dir, scratch) -> list[list]:
    results, input_dtypes = [], docs.dtypes
    for _, stage in STAGES:
        assert docs.dtypes == input_dtypes
        docs = scratch.save(stage(spark, docs, data_dir))
        results.append(collect_sorted(docs))
    return results


def test_every_stage_transforms_the_sample(
    spark, sample_dir, sample, scratch, piece_library
):
    docs = read_table(spark, sample_dir, "documents")
    filtered, deduplicated, masked, resampled, encoded = run_each_stage(
        spark, docs, sample_dir, scratch
    )
    assert (
        len(sample) > len(filtered) > len(deduplicated) == len(masked) > len(resampled)
    )
    assert not {doc.doc_id for doc in sample if doc.quality == 0} & {
        doc.doc_id for doc in filtered
    }

    *_, components = brute_force_components({doc.doc_id: doc.text for doc in filtered})
    assert [doc.doc_id for doc in deduplicated] == sorted(
        {root for *_, root in components}
    )

    for before, after in zip(deduplicated, masked):
        assert (before != after) == bool(found_by_hand(before.text))
        assert not found_by_hand(after.text) and after.n_chars == len(after.text)

    assert len(set(resampled)) == len(resampled) and set(resampled) <= set(masked)
    word_langs = [doc.lang for doc in resampled for _ in doc.text.split()]
    shares = {
        language: word_langs.count(language) / len(word_langs)
        for language in LANGUAGE_WEIGHTS
    }
    assert shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.05)

    assert [row[:2] for row in encoded] == [
        (d.doc_id, piece_library.encode(d.text)) for d in resampled
    ]


def test_every_stage_handles_edge_case_rows_and_extra_columns(
    spark, folder_of, scratch, piece_library
):
    first_text, second_text, long_text = (
        " ".join(random_words(*args)) for args in enumerate((90, 90, 100_000))
    )
    rows = [
        (1, f"{first_text} someone@mail.example", "en"),
        (1, f"{first_text} someone@mail.example", "en"),
        (2, first_text, None),
        (3, long_text, "tlh"),
        (None, second_text),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    data_dir = folder_of(rows, [(1, 1), (1, 1), (2, None), (None, 1), (99, 1)])
    extra_columns = (
        "kept",
        "rejected_by",
        "component_id",
        "place",
        "spans",
        "rate",
        "copy",
        "ids",
    )
    docs = with_extra_columns(read_table(spark, data_dir, "documents"), *extra_columns)
    *_, resampled, encoded = run_each_stage(spark, docs, data_dir, scratch)
    assert {row[5:] for row in resampled} == {extra_columns}
    decoded = [(row.doc_id, piece_library.decode(row.ids)) for row in encoded]
    assert decoded == [
        (1, f"{first_text} [EMAIL]"),
        (3, long_text),
        (None, second_text),
    ]


def test_empty_corpus_returns_empty_result(spark, folder_of):
    result = run(spark, folder_of([], []))
    assert result.columns == ["doc_id", "ids", "n_tokens"] and result.isEmpty()
