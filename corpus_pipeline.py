"""Convert raw documents to token ids for training: filter, deduplicate, mask, mix and encode.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last preserve their input columns, including any extra ones, and empty input yields empty output.
Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from hourlake.llm.jaccard import drop_near_duplicates
from hourlake.llm.pieces import encode_texts, load_piece_model
from hourlake.llm.pii import mask_pii
from hourlake.llm.quality import drop_low_quality
from hourlake.llm.queries import (
    PIECE_MODEL,
    fit_language_mixture,
    read_table,
    tokenizer_file,
)
from hourlake.llm.staging import StagingArea, save_result
from hourlake.session import create_session


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null texts stay null."""
    return mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the largest sample without replacement that matches the target language proportions.

    Texts with no words are dropped. If no document is labelled, all remaining ones are kept.
    """
    return fit_language_mixture(
        docs, read_table(spark, sf_dir, "labels"), max_rate=1
    ).resample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``ids`` and token count per row. Null text has no tokens."""
    encoded_df = encode_texts(
        docs, load_piece_model(tokenizer_file(PIECE_MODEL)), keep=["doc_id"]
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good),
    ("jaccard_join", keep_originals),
    ("pii", mask_people),
    ("mixing", mix_languages),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to storage."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with StagingArea(spark) as staging:
        for _, stage in intermediate_stages:
            docs = staging.save(stage(spark, docs, sf_dir))
        return save_result(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(create_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
