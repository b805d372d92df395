"""Parity tests comparing each query with its reference SQL statement, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from postmart.queries import sql
from postmart.queries.catalog import QUERIES
from tests.support import assert_same_rows, connect_duckdb, run_sql_query


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def snapshot(request, spark, wary_spark):
    """Yield a DuckDB connection to a snapshot and futures for the selected queries run on it."""
    dataset = request.param
    snapshot_dir = request.getfixturevalue(f"{dataset}_dir")
    session = wary_spark if dataset == "odd" else spark
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]

    def run_query(name):
        return QUERIES[name](session, snapshot_dir).toArrow()

    query_names = [case["name"] for case in cases if case["snapshot"] == dataset]
    with connect_duckdb(snapshot_dir) as connection:
        pool = ThreadPoolExecutor(max_workers=6)
        yield connection, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in sql.names()])
def test_query_matches_sql(snapshot, name):
    connection, futures = snapshot
    assert_same_rows(futures[name].result(), run_sql_query(connection, name))
