"""Helpers for comparing results regardless of row order."""

from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from flowsentry.schemas import INPUT_TABLES


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first, so rounding differences do not affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0,) if cell is None or isinstance(cell, float) else (1, cell)
            for cell in row
        ]
        return exact_key, [
            f"{cell + 0.0:.5e}" if isinstance(cell, float) else "" for cell in row
        ]

    return sorted(rows, key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_rows(_to_tuples(df.select(*(columns or ["*"])).toArrow()))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _approx_if_float(cell: object) -> object:
    return (
        pytest.approx(cell, rel=1e-6, abs=1e-9, nan_ok=True)
        if isinstance(cell, float)
        else cell
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            map(_approx_if_float, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(query))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that column names and rows match the DuckDB result, and return the row count."""
    expected = run_sql(query, data_dir)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} != {expected.column_names}"
    assert_same_rows(_to_tuples(df.toArrow()), _to_tuples(expected))
    return expected.num_rows
