"""Compare Spark results with DuckDB's, or with each other, regardless of row order."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps converted to naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-12,
) -> None:
    """Assert that column names and rows match. Doubles may differ by ``tolerance`` (absolute) or 1e-9 (relative)."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert actual_row == expected_row or all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert actual.num_rows == expected.num_rows


def at(text: str) -> datetime:
    """Parse an ISO timestamp as a naive UTC datetime, matching the output of :func:`rows`."""
    return datetime.fromisoformat(text)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so that floating-point error cannot misalign rows."""
    exact_key = tuple(
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    )
    return exact_key, tuple(value for value in row if isinstance(value, float))


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right
