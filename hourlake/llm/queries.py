"""Queries that run each corpus operator on a data directory with production settings.

The directory contains ``documents``, ``labels``, ``conversations``, ``embeddings`` and ``pages`` as
``<name>.parquet``. Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the
``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    broadcast,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
)

from hourlake.llm.domains import fit_domain_classifier
from hourlake.llm.jaccard import find_similar_components
from hourlake.llm.licenses import scan_licenses
from hourlake.llm.lm_scoring import fit_model_pair, score_documents
from hourlake.llm.mixing import Mixture, fit_mixture
from hourlake.llm.neighbours import approximate_neighbours
from hourlake.llm.pieces import encode_texts, load_piece_model
from hourlake.llm.pii import HIGH_CONFIDENCE_RECOGNIZERS, detect_pii
from hourlake.llm.quality import REPEATED_PHRASES, TOO_SHORT, evaluate_quality
from hourlake.llm.token_counts import SENTENCE_PATTERN, attribute_tokens, load_encoding
from hourlake.llm.urls import UrlRule, filter_urls

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15}
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def fit_language_mixture(
    docs: DataFrame, labels: DataFrame, max_rate: float, max_examples: int = 20_000
) -> Mixture:
    """Fit a mixture of ``docs`` to ``LANGUAGE_WEIGHTS`` using predicted, not tagged, languages.

    The ``lang`` tag is trusted only for documents that ``labels`` marks as high quality. The
    classifier is trained on at most ``max_examples`` of them, sampled by a hash of their id.
    """
    trusted_ids = (
        labels.filter("quality = 1").select("doc_id").join(docs, "doc_id", "left_semi")
    )
    sampled_ids = trusted_ids.orderBy(xxhash64("doc_id")).limit(max_examples)
    train_df = docs.join(broadcast(sampled_ids), "doc_id", "left_semi")
    classifier = fit_domain_classifier(train_df, "lang")
    return fit_mixture(docs, classifier, LANGUAGE_WEIGHTS, max_rate=max_rate)


def sampling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that match the target language weights.

    The mixture is the same size as the corpus, with at most four expected copies of any document.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    mixture = fit_language_mixture(docs, labels, max_rate=4)
    domains = lit(list(mixture.wanted)).cast("array<string>")
    memberships = arrays_zip(domains.alias("domain"), "posterior").alias("memberships")
    return mixture.draws().select(
        "document.doc_id", "n_tokens", memberships, "rate", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and its results under the base and full rule sets."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), report=count_cols
    )
    base_failed = TOO_SHORT.rejects(quality_df) | REPEATED_PHRASES.rejects(quality_df)
    return quality_df.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def sentence_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's byte-level BPE tokens and attribute them to its sentences."""
    encoding = load_encoding(tokenizer_file(BYTE_RANKS, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return attribute_tokens(docs, encoding, SENTENCE_PATTERN, keep=["doc_id"])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences and notices in each document and report the most restrictive terms."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = load_piece_model(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(docs, model, keep=["doc_id"], round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def likeness_to_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, using conversations as the target corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(
        docs, fit_model_pair(read_table(spark, data_dir, "conversations"), docs)
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on 5-word shingles."""
    return find_similar_components(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, or by a classifier trained on their matches."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).drop("url")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the high-confidence kinds."""
    pii_df = detect_pii(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    kinds = [recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return pii_df.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
