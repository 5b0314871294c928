"""Top-k maximum inner product search using multi-probe locality-sensitive hashing (LSH).

Buckets are hash-partitioned into cells of bounded size. A vector is routed to the cells of its
buckets, one per hash table, and a query to the cells of the buckets it probes. Within a cell, the
candidates from all tables are merged and reranked exactly, and the task emits only the top k. To
handle skew, a bucket with many vectors or queries is salted on both sides, and each pair of salts
is assigned to a cell independently.

Both inputs have ``vec_id`` and ``embedding``, and a query never matches the row with its own id.
Rows with a null id are dropped, as are vectors that are null, zero or contain a null or non-finite
component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest
vector. The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score`` in double
precision, with ties broken by the smaller id. An empty input gives an empty result.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, inf, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    dense_rank,
    exists,
    explode,
    expr,
    flatten,
    forall,
    get,
    hypot,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from hourlake.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    split_batches,
)
from hourlake.llm.columns import bind_once
from hourlake.llm.multiprobe import MultiProbeIndex
from hourlake.llm.staging import StagingArea, save_result

# Target cell size, as the total number of vector and query components. A salted slice of a bucket,
# or a block of queries in a brute-force search, targets an eighth of that.
CELL_COMPONENTS = 1 << 22
HASHES_TO_TRY = (4, 6, 8, 10, 13, 16, 20, 25, 32)


@dataclass(frozen=True)
class _VectorDataset:
    """The valid rows of a table, with their count, maximum dimension and maximum L2 norm."""

    rows: DataFrame
    count: int
    dimensions: int
    radius: float


def approximate_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    tuning_queries: int = 200,
    tables: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours among the vectors in the buckets it probes.

    Up to ``tuning_queries`` queries are first answered by brute force. Their true neighbours, plus
    ten sampled vectors per query, are used to choose the hash count, slot width and probe count
    that reach the target ``recall`` at the lowest cost. Every vector is indexed and no bucket is
    truncated. Queries with fewer than ``k`` candidates fall back to brute force.
    """
    with StagingArea(vectors.sparkSession) as staging:
        corpus, query_set = (
            _describe_vectors(staging.save(_clean_vectors(df)))
            for df in (vectors, queries)
        )
        dimensions = max(corpus.dimensions, query_set.dimensions)
        random_order = xxhash64("vec_id", lit(seed))
        tuning_set = _describe_vectors(
            staging.save(query_set.rows.orderBy(random_order).limit(tuning_queries))
        )
        corpus_sample = (
            corpus.rows.orderBy(random_order.desc())
            .limit(10 * tuning_queries)
            .toArrow()
        )
        tuning_columns = [
            *_ground_truth_pairs(corpus, tuning_set, k, staging).columns,
            corpus_sample["embedding"],
        ]
        index = _tune_index(
            (
                MultiProbeIndex.draw(dimensions, corpus.radius, tables, n, seed)
                for n in HASHES_TO_TRY
            ),
            *(_to_matrix(embeddings, dimensions) for embeddings in tuning_columns),
            corpus.count,
            recall,
        )
        approx_df = save_result(
            _multiprobe_search(corpus, query_set, k, index, staging)
        )
        complete_ids = approx_df.filter(col("rank") == k).select("query_id")
        fallback_set = _describe_vectors(
            staging.save(
                query_set.rows.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
            )
        )
        if not fallback_set.count:
            return approx_df
        fallback_df = save_result(_brute_force_search(corpus, fallback_set, k))
        return approx_df.join(complete_ids, "query_id", "left_semi").union(fallback_df)


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Return each query's exact ``k`` nearest neighbours using blocked brute-force search."""
    return _brute_force_search(
        _describe_vectors(_clean_vectors(vectors)),
        _describe_vectors(_clean_vectors(queries)),
        k,
    )


def compute_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours present in ``approx_df``, or 1 if ``exact_df`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.select(*join_keys).join(
        approx_df.select(*join_keys, "rank"), join_keys, "left"
    )
    hits, total = joined_df.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0


def _clean_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(col("vec_id").cast("long"), "embedding").filter(
        isnotnull("vec_id")
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < inf)
    valid_df = vectors.filter(
        is_finite & exists("embedding", lambda component: component != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _describe_vectors(df: DataFrame) -> _VectorDataset:
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    stats_df = df.agg(F.count("*"), F.max(size("embedding")), F.max(norm))
    count, dimensions, radius = stats_df.first()
    return _VectorDataset(df, count, dimensions or 1, radius or 1.0)


def _ground_truth_pairs(
    corpus: _VectorDataset, sample: _VectorDataset, k: int, staging: StagingArea
) -> pa.Table:
    """Pair each sampled query vector with the vectors of its ``k`` true neighbours."""
    exact_df = staging.save(_brute_force_search(corpus, sample, k))
    pairs_df = exact_df.join(sample.rows.toDF("query_id", "query"), "query_id")
    return (
        corpus.rows.join(broadcast(pairs_df), "vec_id")
        .select("query", "embedding")
        .toArrow()
    )


def _tune_index(
    indexes: Iterator[MultiProbeIndex],
    queries: np.ndarray,
    neighbours: np.ndarray,
    sample: np.ndarray,
    n_rows: int,
    recall: float,
) -> MultiProbeIndex:
    """Tune indexes with increasing hash counts until the cost clearly rises, and return the cheapest."""
    if not len(queries):
        return next(indexes)
    best_index, best_cost = None, inf
    for index in indexes:
        tuned = index.tuned(queries, neighbours, recall)
        cost = tuned.cost(queries, sample, n_rows)
        if cost < best_cost:
            best_index, best_cost = tuned, cost
        elif cost > 1.25 * best_cost:
            break
    return best_index


def _multiprobe_search(
    corpus: _VectorDataset,
    query_set: _VectorDataset,
    k: int,
    index: MultiProbeIndex,
    staging: StagingArea,
) -> DataFrame:
    dimensions = max(corpus.dimensions, query_set.dimensions)
    vector_buckets = staging.save(
        _with_buckets(corpus.rows, index.bucket_keys, dimensions)
    )
    probes = staging.save(_with_buckets(query_set.rows, index.probe_keys, dimensions))

    def count_rows_and_salts(buckets: DataFrame, side: str) -> DataFrame:
        n_salts = F.ceil(8 * F.count("*") * dimensions / CELL_COMPONENTS)
        return buckets.groupBy("bucket").agg(
            F.count("*").alias(f"n_{side}"), n_salts.alias(side)
        )

    bucket_stats = staging.save(
        count_rows_and_salts(vector_buckets, "held").join(
            count_rows_and_salts(probes, "visiting"), "bucket"
        )
    )
    n_shuffle_rows = (
        bucket_stats.agg(F.sum(expr("n_held * visiting + n_visiting * held"))).first()[
            0
        ]
        or 0
    )
    parallelism = corpus.rows.sparkSession.sparkContext.defaultParallelism
    n_cells = max(ceil(n_shuffle_rows * dimensions / CELL_COMPONENTS), 2 * parallelism)

    def route_to_cells(
        buckets: DataFrame, df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        """Salt each row and replicate it across the other side's salts, emitting it once per cell."""
        return (
            buckets.join(bucket_stats, "bucket")
            .withColumn(salt_col, pmod(xxhash64("vec_id"), salt_col))
            .withColumn(
                other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
            )
            .withColumn(
                "cell", pmod(xxhash64("bucket", "held", "visiting"), lit(n_cells))
            )
            .repartition("vec_id")
            .groupBy("vec_id", "cell")
            .agg(collect_list("bucket").alias("buckets"))
            .join(df, "vec_id")
        )

    vectors = route_to_cells(vector_buckets, corpus.rows, "held", "visiting")
    return _top_k_in_cells(
        vectors,
        route_to_cells(probes, query_set.rows, "visiting", "held"),
        k,
        dimensions,
    )


def _brute_force_search(
    corpus: _VectorDataset, query_set: _VectorDataset, k: int
) -> DataFrame:
    """Search exhaustively, using one single-bucket cell per pair of vector shard and query block."""
    dimensions = max(corpus.dimensions, query_set.dimensions)
    parallelism = corpus.rows.sparkSession.sparkContext.defaultParallelism
    n_shards = max(ceil(corpus.count * dimensions / CELL_COMPONENTS), parallelism)
    n_blocks = max(ceil(8 * query_set.count * dimensions / CELL_COMPONENTS), 1)

    def route_to_cells(
        df: DataFrame,
        n_partitions: int,
        stride: int,
        n_replicas: int,
        replica_stride: int,
    ) -> DataFrame:
        first_cell = pmod(xxhash64("vec_id"), lit(n_partitions)) * stride
        cells = sequence(
            first_cell,
            first_cell + (n_replicas - 1) * replica_stride,
            lit(replica_stride),
        )
        return df.withColumn("cell", explode(cells)).withColumn("buckets", lit([0]))

    vectors = route_to_cells(corpus.rows, n_shards, n_blocks, n_blocks, 1)
    return _top_k_in_cells(
        vectors,
        route_to_cells(query_set.rows, n_blocks, 1, n_shards, n_blocks),
        k,
        dimensions,
    )


def _with_buckets(
    df: DataFrame, key_fn: Callable[[np.ndarray], Iterable[np.ndarray]], dimensions: int
) -> DataFrame:
    """Hash each vector with ``key_fn`` and return one row per ``vec_id`` and ``bucket``."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "embedding", 1024 * dimensions):
            keys = np.array(list(key_fn(_to_matrix(batch["embedding"], dimensions))))
            key_lists = to_list_array(
                keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
            )
            yield pa.record_batch([batch["vec_id"], key_lists], ["vec_id", "buckets"])

    hashed_df = df.mapInArrow(hash_batches, "vec_id long, buckets array<long>")
    return hashed_df.select("vec_id", explode("buckets").alias("bucket"))


def _top_k_in_cells(
    vectors: DataFrame, queries: DataFrame, k: int, dimensions: int
) -> DataFrame:
    """Return each query's top ``k`` among the vectors sharing one of its ``buckets`` in a ``cell``."""

    def search_cell(cell_vectors: pa.Table, cell_queries: pa.Table) -> pa.Table:
        return _rerank(cell_vectors.sort_by("vec_id"), cell_queries, k, dimensions)

    cells = vectors.groupBy("cell").cogroup(queries.groupBy("cell"))
    local_top_k = cells.applyInArrow(
        search_cell, "query_id long, offer array<struct<cost double, id long>>"
    )
    # Each ``offer`` is a sorted per-cell top-k list, so only lists that start with one of a query's
    # k best distinct first entries can contribute to its global top k.
    rank_window = Window.partitionBy("query_id").orderBy(col("offer")[0])
    pruned_df = local_top_k.withColumn("place", dense_rank().over(rank_window)).filter(
        col("place") <= k
    )
    candidates = sort_array(flatten(collect_list("offer")))

    def take_distinct_top_k(ordered: Column) -> Column:
        distinct = F.filter(ordered, lambda x, i: ~x.eqNullSafe(get(ordered, i - 1)))
        return F.slice(distinct, 1, k)

    global_top_k = pruned_df.groupBy("query_id").agg(
        bind_once(candidates, take_distinct_top_k).alias("best")
    )
    return global_top_k.select(
        "query_id", posexplode("best").alias("place", "one")
    ).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        col("one.id").alias("vec_id"),
        (-col("one.cost")).alias("score"),
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), dimensions))
    has_value = (
        np.arange(dimensions)
        < pc.list_value_length(embeddings).to_numpy()[:, np.newaxis]
    )
    matrix[has_value] = pc.list_flatten(embeddings).to_numpy()
    return matrix


def _iter_candidates(
    vector_buckets: pa.ChunkedArray, probes: pa.ChunkedArray
) -> Iterator[np.ndarray]:
    """For each list in ``probes``, yield the sorted indices of the rows in any probed bucket."""
    keys, probe_keys = (
        pc.list_flatten(key_lists).to_numpy() for key_lists in (vector_buckets, probes)
    )
    order = np.argsort(keys)
    rows = pc.list_parent_indices(vector_buckets).to_numpy()[order]
    starts, ends = (
        np.searchsorted(keys[order], probe_keys, side) for side in ("left", "right")
    )
    for start, end in pairwise(
        lengths_to_offsets(pc.list_value_length(probes).to_numpy())
    ):
        is_candidate = np.zeros(len(vector_buckets), bool)
        is_candidate[
            rows[concat_ranges(starts[start:end], ends[start:end] - starts[start:end])]
        ] = True
        yield np.flatnonzero(is_candidate)


def _rerank(
    cell_vectors: pa.Table, cell_queries: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return the top ``k`` for each query that has candidates, as sorted (negated score, id) pairs."""
    ids, query_ids = (
        side["vec_id"].to_numpy() for side in (cell_vectors, cell_queries)
    )
    vectors, queries = (
        _to_matrix(side["embedding"], dimensions)
        for side in (cell_vectors, cell_queries)
    )
    candidates = _iter_candidates(cell_vectors["buckets"], cell_queries["buckets"])
    results = [(query_ids[:0], np.zeros(0), ids[:0])]
    scaled_vectors = (vectors / (np.abs(vectors).max(initial=0) or 1)).astype(
        np.float32
    )
    # Prefilter in float32, pruning candidates that miss the top k by more than the rounding error.
    tolerance = 2 * (dimensions + 2) * np.finfo(np.float32).eps
    for query_id, query, rows in zip(query_ids, queries, candidates):
        rows = rows[ids[rows] != query_id]
        if len(rows) > k:
            approx_scores = scaled_vectors.take(rows, axis=0) @ (
                query / np.abs(query).sum()
            ).astype(np.float32)
            rows = rows[
                approx_scores >= np.partition(approx_scores, -k)[-k] - tolerance
            ]
        # Sum left to right so equal vectors get equal scores; a matrix product does not guarantee this.
        scores = np.cumsum(vectors[rows] * query, axis=1)[:, -1]
        top_k = np.argsort(-scores, kind="stable")[:k]
        results.append(
            (np.full(len(top_k), query_id), -scores[top_k], ids[rows[top_k]])
        )
    result_query_ids, *fields = map(np.concatenate, zip(*results))
    starts = run_starts(result_query_ids)
    top_k_lists = to_list_array(
        pa.StructArray.from_arrays(fields, ["cost", "id"]),
        [*starts, len(result_query_ids)],
    )
    return pa.table({"query_id": result_query_ids[starts], "offer": top_k_lists})
