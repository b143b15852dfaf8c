"""Helpers for comparing a DataFrame with DuckDB query results over the same data directory."""

from __future__ import annotations

import math

import duckdb

from wardlens.sources.folder import table_path
from wardlens.sources.schemas import SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(query: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(table_path(data_dir, table)).create_view(table)
        result = conn.sql(query)
        dtypes = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype)))
            for name, dtype in zip(result.columns, result.types)
        ]
        return dtypes, result.fetchall()


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    return run_sql(query, data_dir)[1]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(df, expected) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or (
            len(row) == len(expected_row) and all(map(_is_close, row, expected_row))
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, query: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the query result."""
    dtypes, rows = run_sql(query, data_dir)
    assert df.dtypes == dtypes, f"{df.dtypes} != {dtypes}"
    assert_same_rows(df, rows)


def get_flagged_columns(row, columns) -> set[str]:
    """Return the subset of ``columns`` whose value in the row is 1."""
    return {name for name in columns if row[name] == 1}
