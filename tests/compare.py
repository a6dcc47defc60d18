"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame

from funnelwright.plans.sql import load_statements
from funnelwright.sources.schemas import RAW_SCHEMAS

STATEMENTS = load_statements()

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per raw table."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sort_rows(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error can't change the order."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that `df` contains exactly the expected rows, in any order. Floats use a tolerance of 1e-9."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB result of the named query."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(STATEMENTS[query_name])
        expected_types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, expected_types))
        assert_rows_equal(df, result.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
