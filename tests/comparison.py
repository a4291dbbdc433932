"""Helpers for comparing a DataFrame with a DuckDB query over the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "blob": "binary",
}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process database with a view for each Parquet dataset in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match the query, ignoring row order and floating-point rounding."""
    with connect(folder) as connection:
        relation = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(name, name)
            for name in (str(dtype).lower() for dtype in relation.types)
        ]
        assert result_df.dtypes == list(zip(relation.columns, expected_types))
        expected = _sort_rows(relation.fetchall())
    actual = _sort_rows(result_df.collect())
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(
            (
                pytest.approx(value, rel=1e-7, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"
