"""Helpers for comparing query results regardless of row order."""

from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from comeback.queries import tables

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to tuples and count the occurrences of each."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal in any order, within floating-point tolerance."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    surplus = sorted((actual - expected).elements(), key=non_float_key)
    missing = sorted((expected - actual).elements(), key=non_float_key)
    assert len(surplus) == len(missing), f"surplus {surplus[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(surplus, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each standard table in `data_dir`."""
    connection = duckdb.connect()
    for name in tables.SCHEMAS:
        path = Path(tables.path(data_dir, name))
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result_df` matches the columns, types and rows of a DuckDB query."""
    expected = connect_duckdb(data_dir).sql(sql)
    spark_types = (_SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types)
    assert result_df.dtypes == list(zip(expected.columns, spark_types))
    assert_same_rows(result_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df` as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()
