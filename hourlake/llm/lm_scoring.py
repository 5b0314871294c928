"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Kneser-Ney bigram models are fitted on a target and a background corpus, with a shared vocabulary
and the same smoothing. A document's score is its mean per-word target loss minus its mean per-word
background loss. Lower scores indicate documents that are more similar to the target.

A word's loss is the sum of three terms: a backoff loss for the previous word, a continuation loss
for the word itself, and a negative correction if the bigram was observed.

The vocabulary and loss terms grow with the corpora, so they stay in DataFrames. A bounded number of
the most frequent words and bigrams is also sent to every task to avoid hot keys. Tasks
pre-aggregate each batch before the shuffle and pack bigrams into arrays rather than one per row.
A task holds one shard's loss terms in memory at a time and streams all other data.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hourlake.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    run_starts,
    split_batches,
    split_words,
    with_arrow_columns,
)
from hourlake.llm.columns import extract_words
from hourlake.llm.staging import StagingArea, save_result

MODELS = ("target", "background")
DISCOUNT = 0.75
# Bigrams and words below these counts reflect individual documents more than the corpus.
MIN_COUNT = 2
MIN_WORD_COUNT = 5
# Bytes of text per count shard, and words per batch pre-aggregated before the shuffle.
SHARD_BYTES = 16 << 20
COUNTED_WORDS = 640_000
# Merge a shard's partial counts once more than this many are buffered.
WAITING_COUNTS = 1 << 20
# Rows with array columns are large, so limit the Arrow batches sent to Python by byte size.
ARROW_BYTES = 2 << 20
_ARROW_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A single-word loss term is keyed as a bigram with _ANY in the other position.
_UNKNOWN, _START, _ANY, _FIRST_WORD = range(4)
_LOSSES = pa.schema(
    {"doc_id": pa.int64(), "n_tokens": pa.int64()} | dict.fromkeys(MODELS, pa.float64())
)
_TERMS = tuple(f"term_in_{name}" for name in MODELS)
# Shuffle schema: a row holds loss terms, bigram lookups with document ids, or precomputed losses.
_PARCELS = pa.unify_schemas(
    [
        pa.schema({"shard": pa.int64()}),
        pa.schema(dict.fromkeys(("bigram", "owner"), pa.list_(pa.int64()))),
        pa.schema(dict.fromkeys(_TERMS, pa.list_(pa.float64()))),
        _LOSSES,
    ]
)


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary shared by both models: common ``words`` in id order, and a ``rare`` table of
    ``word`` and ``id``. All ids are below ``size``. A bigram's id is derived from its word ids.
    """

    words: pa.Array
    rare: DataFrame
    size: int

    @property
    def first_rare(self) -> int:
        return len(self.words) + _FIRST_WORD


@dataclass(frozen=True)
class SmoothingLosses:
    """Per model and common word, the ``backoff`` loss for starting an unseen bigram and the
    ``continuation`` loss for ending one. Each row ends in a zero sentinel for all rare words.
    """

    backoff: np.ndarray
    continuation: np.ndarray

    def losses(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        losses = self.backoff.take(before, axis=1, mode="clip")
        losses += self.continuation.take(word, axis=1, mode="clip")
        return losses


@dataclass(frozen=True)
class ModelPair:
    """Fitted target and background bigram models.

    ``common`` and ``rare`` map each ``bigram`` to its ``target`` and ``background`` loss terms.
    ``rare`` also holds the terms of words not covered by ``smoothing``. Missing terms are zero.
    """

    vocabulary: Vocabulary
    smoothing: SmoothingLosses
    common: pa.Table
    rare: DataFrame
    shards: int


def fit_model_pair(
    target: DataFrame,
    background: DataFrame,
    word_share: float = 1e-6,
    common_share: float = 1e-6,
) -> ModelPair:
    """Fit both models from the word and bigram counts of every ``text`` in the two corpora.

    The vocabulary contains every word that occurs at least ``MIN_WORD_COUNT`` times in either
    corpus, regardless of corpus size; both models map all other words to one unknown token.
    Background words are included so that frequent junk absent from the target is not treated as
    merely rare. At most ``2 / word_share`` words and ``1 / common_share`` bigrams are sent to every
    task. The rest are looked up in tables, so neither threshold affects the scores.

    Null texts are treated as empty, duplicate rows are counted each time, and an empty corpus
    yields a uniform model.
    """
    texts = target.select("text", lit(True).alias("is_target")).union(
        background.select("text", lit(False))
    )
    n_shards = max(
        _estimate_shard_count(texts),
        4 * target.sparkSession.sparkContext.defaultParallelism,
    )
    with _small_arrow_batches(target.sparkSession), StagingArea(
        target.sparkSession
    ) as staging:
        vocabulary = _build_vocabulary(
            staging.save(_count_vocabulary_words(texts)), word_share, n_shards
        )
        encoded = _encode_words(texts, "is_target", vocabulary, staging)
        counts = staging.save(_count_bigrams(encoded, vocabulary.size, n_shards))
        return ModelPair(
            vocabulary,
            *_compute_loss_terms(counts, vocabulary, common_share, staging),
            n_shards,
        )


def score_documents(docs: DataFrame, models: ModelPair) -> DataFrame:
    """Return ``n_tokens``, both per-word losses and their difference, ``score``, per ``doc_id``.

    Texts are scored in full. Null texts and texts without words have null losses. Rows that share
    an id are aggregated into one document, and rows with a null id are dropped. If ``docs`` is
    larger than the training corpora, shards are replicated and documents split across the replicas.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").where(isnotnull("doc_id"))
    copies = max(ceil(_estimate_shard_count(texts) / models.shards), 1)
    n_tokens = coalesce(F.sum("n_tokens"), lit(0))
    mean_losses = (
        try_divide(F.sum(name), n_tokens).alias(f"{name}_loss") for name in MODELS
    )
    with _small_arrow_batches(docs.sparkSession), StagingArea(
        docs.sparkSession
    ) as staging:
        encoded = _encode_words(texts, "doc_id", models.vocabulary, staging)
        shard_rows = _route_bigrams(encoded, models, copies).unionByName(
            _replicate_terms(models, copies), allowMissingColumns=True
        )
        losses = _lookup_partial_losses(shard_rows)
        scored = save_result(
            losses.groupBy("doc_id").agg(n_tokens.alias("n_tokens"), *mean_losses)
        )
    return scored.withColumn("score", col("target_loss") - col("background_loss"))


@contextmanager
def _small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batch size, a session-only setting. Results are unaffected."""
    original_limit = spark.conf.get(_ARROW_SETTING)
    spark.conf.set(_ARROW_SETTING, ARROW_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_SETTING, original_limit)


def _estimate_shard_count(texts: DataFrame) -> int:
    return ceil((texts.agg(F.sum(octet_length("text"))).first()[0] or 0) / SHARD_BYTES)


def _route_bigrams(encoded: DataFrame, models: ModelPair, copies: int) -> DataFrame:
    """Sum each document's common loss terms locally and route other lookups to shard replicas."""
    size = models.vocabulary.size
    first_rare = models.vocabulary.first_rare
    smoothing = models.smoothing
    n_shards = models.shards
    common = models.common.combine_chunks()

    def score_common_terms(
        batch: pa.RecordBatch,
    ) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        prev_ids, word_ids, lengths = _extract_bigrams(batch)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), lengths)
        bigrams = prev_ids * size + word_ids
        indices = pc.index_in(bigrams, common["bigram"])
        is_rare = indices.is_null().to_numpy(zero_copy_only=False)
        losses = smoothing.losses(prev_ids, word_ids)
        for model_idx, name in enumerate(MODELS):
            losses[model_idx, ~is_rare] += (
                common[name].take(indices.drop_null()).to_numpy()
            )
        needs_lookup = np.column_stack(
            (is_rare, prev_ids >= first_rare, word_ids >= first_rare)
        )
        lookup_keys = np.column_stack(
            (bigrams, prev_ids * size + _ANY, _ANY * size + word_ids)
        )[needs_lookup]
        return (
            _sum_document_losses(doc_ids, losses, 1),
            lookup_keys,
            np.repeat(doc_ids, needs_lookup.sum(axis=1)),
        )

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", COUNTED_WORDS):
            common_losses, bigrams, doc_ids = score_common_terms(batch)
            is_empty = pc.equal(pc.list_value_length(batch["ids"]), 0)
            empty_docs = pa.table({"doc_id": batch["doc_id"].filter(is_empty)})
            shard = _assign_shards(bigrams, n_shards) * copies + _assign_shards(
                doc_ids, copies
            )
            tables = [
                _PARCELS.empty_table(),
                _group_by_shard(shard, bigram=bigrams, owner=doc_ids),
            ]
            for table in (common_losses, empty_docs):
                doc_shard = _assign_shards(
                    table["doc_id"].to_numpy(), n_shards * copies
                )
                tables.append(table.append_column("shard", [doc_shard]))
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    return encoded.mapInArrow(route_batches, from_arrow_schema(_PARCELS))


def _replicate_terms(models: ModelPair, copies: int) -> DataFrame:
    """Pack the rare loss terms by shard and emit them once per shard replica."""
    n_shards = models.shards

    def pack_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bigrams, *terms = (column.to_numpy() for column in batch.columns)
            columns = dict(zip(_TERMS, terms))
            yield from _group_by_shard(
                _assign_shards(bigrams, n_shards), bigram=bigrams, **columns
            ).to_batches()

    schema = pa.schema([_PARCELS.field(name) for name in ("shard", "bigram", *_TERMS)])
    packed = models.rare.select("bigram", *MODELS).mapInArrow(
        pack_terms, from_arrow_schema(schema)
    )
    first_replica = col("shard") * copies
    return packed.withColumn(
        "shard", explode(sequence(first_replica, first_replica + copies - 1))
    )


def _lookup_partial_losses(shard_rows: DataFrame) -> DataFrame:
    """Compute partial losses per document. Each shard's terms sort first; only they are buffered."""

    def lookup_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(
            _split_shard_batches(batches), lambda batch: batch["shard"][0].as_py()
        ):
            key_chunks = [np.zeros((1, 0), np.int64)]
            term_chunks = []
            bigram_index = None
            for batch in shard_batches:
                if batch[_TERMS[0]][0].is_valid:
                    key_chunks.append(_stack_list_columns(batch, "bigram"))
                    term_chunks.append(_stack_list_columns(batch, *_TERMS))
                    continue
                if bigram_index is None:
                    bigram_index = pd.Index(np.hstack(key_chunks)[0])
                    # Unmatched bigrams get index -1, which selects this trailing zero column.
                    terms = np.hstack([*term_chunks, np.zeros((len(MODELS), 1))])
                bigrams, doc_ids = _stack_list_columns(batch, "bigram", "owner")
                losses = terms[:, bigram_index.get_indexer(bigrams)]
                yield from _sum_document_losses(doc_ids, losses, 0).to_batches()
                yield batch.select(_LOSSES.names).filter(batch["doc_id"].is_valid())

    sorted_rows = shard_rows.repartition("shard").sortWithinPartitions(
        "shard", isnull(_TERMS[0])
    )
    return sorted_rows.mapInArrow(lookup_losses, from_arrow_schema(_LOSSES))


def _split_shard_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted rows into small single-shard batches, separating loss terms from other rows."""
    for batch in split_batches(batches, "bigram"):
        group_keys = 2 * batch["shard"].to_numpy() + np.asarray(
            batch[_TERMS[0]].is_null()
        )
        for start, end in pairwise([*run_starts(group_keys), batch.num_rows]):
            yield batch.slice(start, end - start)


def _sum_document_losses(
    doc_ids: np.ndarray, losses: np.ndarray, tokens_per_entry: int
) -> pa.Table:
    """Sum ``losses`` (in nats, one row per model) over each run of equal document ids."""
    starts = run_starts(doc_ids)
    n_tokens = np.diff(starts, append=len(doc_ids)) * tokens_per_entry
    sums = (np.add.reduceat(row, starts) for row in losses)
    return pa.table([doc_ids[starts], n_tokens, *sums], schema=_LOSSES)


def _count_vocabulary_words(texts: DataFrame) -> DataFrame:
    """Return each vocabulary ``word`` with its ``target`` and ``background`` counts."""
    is_target = col("is_target")
    return (
        texts.select(is_target, explode(extract_words("text")).alias("word"))
        .groupBy("word")
        .agg(
            count_if(is_target).alias("target"),
            count_if(~is_target).alias("background"),
        )
        .where(greatest(*MODELS) >= MIN_WORD_COUNT)
    )


def _build_vocabulary(
    word_counts: DataFrame, word_share: float, n_shards: int
) -> Vocabulary:
    """Assign an id to each word in ``word_counts``. Rare word ids are interleaved across shards."""
    totals = word_counts.agg(*map(F.sum, MODELS)).first()
    shares = (col(name) / (total or 1) for name, total in zip(MODELS, totals))
    is_common = greatest(*shares) >= word_share
    common = word_counts.where(is_common).select("word").toArrow()["word"]
    words = common.cast(pa.large_string()).combine_chunks().sort()
    first_rare = len(words) + _FIRST_WORD
    shard = pmod(xxhash64("word"), lit(n_shards))
    rank = row_number().over(Window.partitionBy(shard).orderBy("word")).cast("long") - 1
    word_id = (first_rare + rank * n_shards + shard).alias("id")
    rare = save_result(word_counts.where(~is_common).select("word", word_id))
    return Vocabulary(words, rare, rare.agg(F.max("id") + 1).first()[0] or first_rare)


def _encode_words(
    texts: DataFrame, keep: str, vocabulary: Vocabulary, output_staging: StagingArea
) -> DataFrame:
    """Encode each text as word ``ids``, passing the ``keep`` column through.

    Only common words are resolved in ``ids``; the rest are ``_UNKNOWN``. ``found`` holds each rare
    word's ``id`` and its index (``place``) among the row's unknown entries.
    """
    common = vocabulary.words

    def encode_batch(batch: pa.Array) -> list[pa.Array]:
        words, lengths = split_words(batch.cast(common.type))
        indices = pc.index_in(words, common)
        offsets = lengths_to_offsets(lengths)
        ids = pc.add(indices, _FIRST_WORD).fill_null(_UNKNOWN).cast(pa.int32())
        unmatched = words.filter(indices.is_null()).cast(batch.type)
        unmatched_offsets = lengths_to_offsets(np.asarray(indices.is_null()))[offsets]
        return [
            to_list_array(ids, offsets),
            to_list_array(unmatched, unmatched_offsets),
        ]

    encoded = with_arrow_columns(
        texts, ["text"], encode_batch, "ids array<int>, rest array<string>", [keep]
    )
    with StagingArea(texts.sparkSession) as staging:
        # Materialize so that both sides of the join see the same row ids.
        rows = staging.save(encoded.withColumn("row", monotonically_increasing_id()))
        rare_matches = staging.save(
            rows.select("row", posexplode("rest").alias("place", "word"))
            .join(vocabulary.rare, "word")
            .select("row", "place", "id")
            .repartition("row")
            .groupBy("row")
            .agg(collect_list(struct("place", "id")).alias("found"))
        )
        return output_staging.save(
            rows.join(rare_matches, "row", "left").select(keep, "ids", "found")
        )


def _extract_bigrams(
    encoded: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flattened previous-word ids and word ids, plus the word count of each text."""
    lengths, n_rare = (
        pc.list_value_length(encoded[name]).fill_null(0).to_numpy()
        for name in ("ids", "found")
    )
    ids = encoded["ids"].flatten().to_numpy().astype(np.int64)
    starts = lengths_to_offsets(lengths)[:-1]
    unknown_idx = np.flatnonzero(ids == _UNKNOWN)
    positions, rare_ids = (
        field.to_numpy() for field in encoded["found"].flatten().flatten()
    )
    ids[
        unknown_idx[np.repeat(np.searchsorted(unknown_idx, starts), n_rare) + positions]
    ] = rare_ids
    prev_ids = np.roll(ids, 1)
    prev_ids[starts[lengths > 0]] = _START
    return prev_ids, ids, lengths


def _count_bigrams(encoded: DataFrame, size: int, n_shards: int) -> DataFrame:
    def count_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", COUNTED_WORDS):
            for is_target in batch["is_target"].unique().to_pylist():
                prev_ids, word_ids, _ = _extract_bigrams(
                    batch.filter(pc.equal(batch["is_target"], is_target))
                )
                bigrams, counts = np.unique(
                    prev_ids * size + word_ids, return_counts=True
                )
                model_counts = {
                    "target": counts * is_target,
                    "background": counts * (not is_target),
                }
                yield from _group_by_shard(
                    _assign_shards(bigrams, n_shards), bigram=bigrams, **model_counts
                ).to_batches()

    def merge_shard_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Merge partial counts incrementally, since every corpus batch repeats common bigrams."""
        buffer, n_pending = [], 0
        for batch in batches:
            if n_pending > WAITING_COUNTS:
                buffer = [_merge_bigram_counts(buffer)]
                n_pending = 0
            buffer.append(_stack_list_columns(batch, "bigram", *MODELS))
            n_pending += buffer[-1].shape[1]
        totals = _merge_bigram_counts(buffer)
        rows_per_batch = ARROW_BYTES // (len(totals) * totals.itemsize)
        yield from pa.table([*totals], ["bigram", *MODELS]).to_batches(rows_per_batch)

    packed_schema = (
        "shard long, bigram array<long>, target array<long>, background array<long>"
    )
    flat_schema = "bigram long, target long, background long"
    return (
        encoded.mapInArrow(count_per_batch, packed_schema)
        .groupBy("shard")
        .applyInArrow(merge_shard_counts, flat_schema)
    )


def _compute_loss_terms(
    counts: DataFrame, vocabulary: Vocabulary, common_share: float, staging: StagingArea
) -> tuple[SmoothingLosses, pa.Table, DataFrame]:
    """Compute the loss terms for common words, common bigrams, and rare words and bigrams."""
    size = vocabulary.size
    first_rare = vocabulary.first_rare
    bigrams = counts.selectExpr(
        "*", f"bigram div {size} AS before", f"bigram % {size} AS word"
    )
    reserved_mass_sql = (
        f"sum(if({{n}} >= {MIN_COUNT}, {DISCOUNT}D, {{n}})) AS reserved_{{n}}"
    )
    context_stats = staging.save(
        bigrams.groupBy("before").agg(
            *_per_model_exprs("sum({n}) AS followed_{n}", reserved_mass_sql)
        )
    )
    word_stats = staging.save(
        bigrams.groupBy("word").agg(
            *_per_model_exprs("count_if({n} > 0) AS preceded_{n}")
        )
    )

    # Add-one smoothing lets every word, including the unknown token, follow any other.
    totals = word_stats.agg(
        *_per_model_exprs(
            f"coalesce(sum(preceded_{{n}}), 0) + count_if(word != {_UNKNOWN}) + 1"
        )
    ).first()
    word_stats = word_stats.withColumns(
        {
            f"share_{n}": (col(f"preceded_{n}") + 1) / total
            for n, total in zip(MODELS, totals)
        }
    )
    backoff = _per_model_exprs(
        "if(followed_{n} > 0, ln(followed_{n} / reserved_{n}), 0D) AS {n}"
    )
    continuation = _per_model_exprs("-ln(share_{n}) AS {n}")
    gain_sql = f"log1p(({{n}} - {DISCOUNT}D) / (reserved_{{n}} * share_{{n}}))"
    correction = _per_model_exprs(f"if({{n}} >= {MIN_COUNT}, -{gain_sql}, 0D) AS {{n}}")

    def collect_dense_losses(
        stats: DataFrame, key: str, terms: list[Column], defaults: np.ndarray
    ) -> np.ndarray:
        word_ids, *values = (
            stats.where(col(key) < first_rare).select(key, *terms).toArrow().columns
        )
        losses = np.outer(defaults, np.arange(first_rare + 1) < first_rare)
        losses[:, word_ids.to_numpy()] = [column.to_numpy() for column in values]
        return losses

    def join_stats(df: DataFrame, stats: DataFrame, join_key: str) -> DataFrame:
        """Join per-word statistics, broadcasting those of common words to avoid skew."""
        is_common = col(join_key) < first_rare
        common = df.where(is_common).join(broadcast(stats.where(is_common)), join_key)
        return common.union(
            df.where(~is_common).join(stats.where(~is_common), join_key)
        )

    smoothing = SmoothingLosses(
        collect_dense_losses(context_stats, "before", backoff, np.zeros(len(MODELS))),
        collect_dense_losses(word_stats, "word", continuation, np.log(list(totals))),
    )
    n_tokens = sum(
        context_stats.agg(*_per_model_exprs("coalesce(sum(followed_{n}), 0)")).first()
    )
    is_common_bigram = col("target") + col("background") >= common_share * n_tokens
    filtered_bigrams = bigrams.where(greatest(*MODELS) >= MIN_COUNT).withColumn(
        "is_sent", is_common_bigram
    )
    filtered_bigrams = join_stats(
        join_stats(filtered_bigrams, context_stats, "before"), word_stats, "word"
    )
    prev_id = col("before")
    word_id = col("word")
    not_common = lit(False)
    terms = save_result(
        filtered_bigrams.select("bigram", *correction, "is_sent")
        .union(
            context_stats.where(prev_id >= first_rare).select(
                prev_id * size + _ANY, *backoff, not_common
            )
        )
        .union(
            word_stats.where(word_id >= first_rare).select(
                _ANY * size + word_id, *continuation, not_common
            )
        )
    )
    common, rare = (
        terms.where(predicate).drop("is_sent")
        for predicate in ("is_sent", "NOT is_sent")
    )
    return smoothing, common.toArrow(), rare


def _per_model_exprs(*templates: str) -> list[Column]:
    """Expand each SQL template once per model, substituting the model name for ``{n}``."""
    return [expr(template.format(n=name)) for template in templates for name in MODELS]


def _assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return hashes.astype(np.int64) % n_shards


def _group_by_shard(shard: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per ``shard``, collecting each of ``columns`` into an array."""
    order = np.argsort(
        shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable"
    )
    starts = run_starts(shard[order])
    offsets = np.append(starts, len(order))
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.table({"shard": shard[order[starts]]} | list_columns)


def _stack_list_columns(batch: pa.RecordBatch, *names: str) -> np.ndarray:
    """Flatten the named list columns and stack them as the rows of a 2D array."""
    return np.stack([batch[name].flatten().to_numpy() for name in names])


def _merge_bigram_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    """Merge stacked arrays of bigrams and partial counts, summing the counts per bigram."""
    stacked = np.hstack(partial_counts)
    order = np.argsort(stacked[0], kind="stable")
    starts = run_starts(stacked[0][order])
    sums = (np.add.reduceat(counts[order], starts) for counts in stacked[1:])
    return np.stack([stacked[0][order[starts]], *sums])
