"""Helpers for order-insensitive row comparison and for running DuckDB reference queries."""

import re
from collections.abc import Iterable
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {"string": "VARCHAR"}

# Plan operators that cross join, run row-at-a-time Python UDFs or use a single partition.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Coalesce 1\b"
    r"|Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float rounding."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet file in `data_dir`."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def fetch_rows(data_dir: str, query: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        types = {
            name: DUCKDB_TYPES.get(dtype, dtype.upper())
            for name, dtype in actual.dtypes
        }
        assert types == dict(zip(expected.columns, map(str, expected.types)))
        indices = [expected.columns.index(name) for name in actual.columns]
        assert_same_rows(
            actual, ([row[i] for i in indices] for row in expected.fetchall())
        )


def physical_plan(df: DataFrame) -> str:
    """Return the plan that `explain` prints; after an action on `df`, the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def data_files(directory: str) -> set[Path]:
    """List Parquet files under `directory` recursively. Every write generates new file names."""
    return set(Path(directory).rglob("*.parquet"))
