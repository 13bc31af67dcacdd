"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.sources.landing import SCHEMAS


def connect(landing: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each landing table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{landing}/{name}.parquet')"
        )
    return connection


def _normalize_value(value: object) -> object:
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, with timestamps normalized to UTC."""
    return _to_tuples(df.toArrow())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            (i, value) for i, value in enumerate(row) if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `df` has exactly the expected rows, in any order. Floats are compared with a tolerance."""
    actual_rows = _sort_rows(collect_rows(df))
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_equal, actual_row, expected_row))
        )
        assert (
            is_equal
        ), f"found {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that `df` has the same columns and rows as the result of a DuckDB query."""
    expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_rows(df, _to_tuples(expected))
