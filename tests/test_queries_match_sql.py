"""Compare each exact query with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cataloom.queries import named_queries
from cataloom.queries.sql import duckdb_sql, sql_names
from tests.support import assert_same_table, run_sql


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a single query leaves most cores idle."""
    cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["tables"]),
        )
        for item in request.session.items
        if item.originalname == "test_query_returns_what_its_sql_states"
    ]

    def run_query(name, data_dir):
        return named_queries()[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", sql_names())
def test_query_returns_what_its_sql_states(request, results, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_table(
        results[name, data_dir].result(), run_sql(duckdb_sql(name), data_dir)
    )
