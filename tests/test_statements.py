"""Test that queries match their reference SQL in DuckDB and handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from comeback.queries.catalogue import QUERIES, get_reference_sql
from tests.compare import assert_matches_sql, connect_duckdb

QUERIES_WITH_STATEMENTS = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, medium_dir, empty_dir):
    """Run the selected cases concurrently, since each mostly waits on its own small Spark jobs."""
    data_dirs = {"odd": odd_dir, "sample": medium_dir, "empty": empty_dir}

    def check_query(name: str, dataset: str) -> None:
        result_df = QUERIES[name](spark, data_dirs[dataset])
        if name in QUERIES_WITH_STATEMENTS:
            assert_matches_sql(result_df, get_reference_sql(name), data_dirs[dataset])
        else:
            assert result_df.collect() in ([], [(0,)])

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(check_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


def test_every_reference_query_returns_rows_on_edge_case_data(odd_dir):
    connection = connect_duckdb(odd_dir)
    assert [
        name
        for name in QUERIES_WITH_STATEMENTS
        if not connection.sql(get_reference_sql(name)).limit(1).fetchall()
    ] == []
