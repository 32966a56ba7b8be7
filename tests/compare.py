"""Helpers for comparing Spark results with expected output, ignoring row order."""

import math
from collections.abc import Callable
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from volute.operators.concurrency import run_concurrently


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def check_fleets_in_parallel(
    spark: SparkSession, check: Callable[[str], object], *data_dirs: str
) -> list:
    """Run a check on several fleet datasets concurrently, since jobs this small spend most of their time waiting."""
    return run_concurrently(spark, [partial(check, data_dir) for data_dir in data_dirs])


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def _row_sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    # Offset the rounding boundary so that floats differing only in their last bit round to the same value.
    float_key = [
        round(value + 1.234e-8, 7) if isinstance(value, float) else -math.inf
        for value in row
    ]
    return exact_key, float_key


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    actual_rows = to_tuples(actual)
    for row, expected_row in zip(
        sorted(actual_rows, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, to_tuples(expected))
    return actual.num_rows
