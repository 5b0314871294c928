"""Compare each query with its reference SQL on sample, edge-case and empty tables."""

from functools import partial

import pytest

from hourlake.catalog import all_queries
from hourlake.plans.steps import run_concurrently
from tests.compare import assert_tables_equal, run_sql, get_reference_sql

QUERIES = all_queries()


@pytest.fixture(
    scope="module",
    params=[name for name in QUERIES if get_reference_sql(QUERIES[name])],
)
def results(request, spark, sample_dir, odd_dir, empty_dir):
    """Return the results of a query and its reference SQL, keyed by dataset."""
    query = QUERIES[request.param]

    def run_query_and_reference(data_dir: str):
        return query(spark, data_dir).toArrow(), run_sql(
            get_reference_sql(query), data_dir
        )

    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}
    jobs = [partial(run_query_and_reference, path) for path in data_dirs.values()]
    return dict(zip(data_dirs, run_concurrently(spark, *jobs)))


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(results, tables):
    actual, expected = results[tables]
    assert expected.num_rows or tables == "empty"
    assert_tables_equal(actual, expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(QUERIES[name])]
)
def test_queries_without_sql_accept_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
