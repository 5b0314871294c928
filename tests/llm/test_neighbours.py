"""Test nearest neighbour search against a brute-force reference."""

from itertools import product
from math import inf, nan

import numpy as np
import pytest

from hourlake.llm import neighbours
from hourlake.llm.multiprobe import MultiProbeIndex, perturbations
from hourlake.llm.neighbours import (
    approximate_neighbours,
    exact_neighbours,
    compute_recall,
)
from hourlake.llm.queries import nearest_embeddings, read_table
from tests.builders import frame
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_extra_columns


def table(spark, rows):
    return frame(spark, "vec_id long, embedding array<float>", rows)


def brute_force_neighbours(rows, k: int, query_stride: int = 20) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    expected = []
    for query_id, query in zip(
        ids[ids % query_stride == 0], vectors[ids % query_stride == 0]
    ):
        scores = np.cumsum(vectors * query, axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        expected += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return sorted(expected)


def assert_neighbours_match(actual: list[tuple], expected: list[tuple]):
    """Assert matching ranks, nearest-first order and at least 90% recall with exact scores."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    hits = {(row[0], *row[2:]) for row in actual} & {
        (row[0], *row[2:]) for row in expected
    }
    assert len(hits) >= 0.9 * len(expected)


def make_clustered_vectors(count: int, dimensions: int = 32) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.standard_normal((count // 40, dimensions)).repeat(40, axis=0)
    points += 0.2 * rng.standard_normal(points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_perturbations_are_distinct_and_ordered_by_likelihood():
    actual = perturbations(hashes=3, count=100)
    directions = product([(0, 0), (1, 0), (0, 1)], repeat=3)
    expected = [(a[0], b[0], c[0], c[1], b[1], a[1]) for a, b, c in directions]
    assert sorted(map(tuple, actual)) == sorted(expected)
    assert (np.diff(actual @ np.array([1, 2, 3, 5, 6, 7]) ** 2) >= 0).all()


def test_probing_finds_clustered_neighbours_among_few_candidates():
    vectors = make_clustered_vectors(8000)
    queries = vectors[::40]
    index = MultiProbeIndex.draw(32, 1.0, tables=4, hashes=12, seed=0)
    index = index.tuned(queries, vectors[1::40], 0.96)
    bucket_keys = index.bucket_keys(vectors)
    candidates = [
        np.flatnonzero(np.isin(bucket_keys, keys).any(1))
        for keys in index.probe_keys(queries)
    ]
    assert index.probes > 4
    assert np.mean([40 * n + 2 in rows for n, rows in enumerate(candidates)]) >= 0.9
    assert np.mean([len(rows) for rows in candidates]) < len(vectors) / 20


def test_handles_widely_varying_norms_across_many_cells_and_slices(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_COMPONENTS", 30_000)
    norms = np.random.default_rng(1).lognormal(0, 1, (4000, 1))
    rows = list(
        enumerate((make_clustered_vectors(4000) * norms).astype(np.float32).tolist())
    )
    vectors = table(spark, rows)
    queries = vectors.filter("vec_id % 20 = 0")
    approximate = approximate_neighbours(vectors, queries, 10, tuning_queries=60)
    exact = exact_neighbours(vectors, queries, 10)
    assert collect_sorted_rows(exact) == brute_force_neighbours(rows, 10)
    assert_neighbours_match(
        collect_sorted_rows(approximate), collect_sorted_rows(exact)
    )
    assert 0.9 <= compute_recall(approximate, exact) <= 1


def test_heavily_duplicated_vector_breaks_ties_by_smallest_id(spark):
    points = make_clustered_vectors(1200).astype(np.float32)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    actual = collect_sorted_rows(
        approximate_neighbours(table(spark, rows), table(spark, rows[::20]), 5)
    )
    assert [row[2] for row in actual[:5]] == [3, 6, 9, 12, 15]
    assert_neighbours_match(actual, brute_force_neighbours(rows, 5))


@pytest.mark.usefixtures("any_ansi_mode")
def test_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [-1, 0]),
        *[(2, [0, 3])] * 2,
        (3, [2]),
        (4, [5, 1]),
        (4, [4, 1]),
    ]
    invalid_embeddings = [None, [], [0, 0], [1, None], [nan, 1], [1, -inf]]
    base_vectors = table(
        spark, [*valid_rows, *enumerate(invalid_embeddings, 5), (None, [9, 9])]
    )
    vectors = with_extra_columns(base_vectors, "rank", "score", "cell", "query_id")
    result = approximate_neighbours(vectors, vectors.filter("vec_id IN (0, 5, 7, 9)"))
    assert collect_sorted_rows(result) == [
        (0, 1, 4, 4.0),
        (0, 2, 3, 2.0),
        (0, 3, 2, 0.0),
        (0, 4, 1, -1.0),
    ]


def test_empty_inputs_return_no_rows(spark):
    single_row_df = table(spark, [(0, [1.0])])
    empty_df = table(spark, [])
    for vectors, queries in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert approximate_neighbours(vectors, queries).isEmpty()


def test_sample_recall_is_at_least_90_percent(spark, sample_dir):
    result = nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    rows = read_table(spark, sample_dir, "embeddings").collect()
    assert_neighbours_match(
        collect_sorted_rows(result), brute_force_neighbours(rows, 20)
    )
