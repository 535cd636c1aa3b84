"""Helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tenorbook.sources.extracts import TABLES
from tenorbook.sources.folders import Folder

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each extract table in ``folder``."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def _sort_rows(rows) -> list[tuple]:
    def get_sort_key(row: tuple) -> tuple:
        return tuple(
            repr(value)
            for value in row
            if value is not None and type(value) is not float
        )

    return sorted(map(tuple, rows), key=get_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, with a small tolerance for floats only."""
    actual_rows, expected_rows = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result_df: DataFrame, query: str, folder: str) -> None:
    """Assert that the column names, types and rows match the result of the DuckDB query."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(query)
        spark_types = (
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        )
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert (
            result_df.dtypes == expected_dtypes
        ), f"{result_df.dtypes} != {expected_dtypes}"
        assert_same_rows(result_df, expected.fetchall())


def collect_by_key(df: DataFrame, key_column: str, *value_columns: str) -> dict:
    """Collect a dict mapping each key to its value or tuple of values. Keys must be unique."""
    rows = df.select(key_column, *value_columns).collect()
    values_by_key = {
        row[0]: row[1] if len(value_columns) == 1 else row[1:] for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key_column} repeats"
    return values_by_key


def list_data_files(folder: Folder, substring: str = "") -> set[str]:
    """Return a table's Parquet file paths. Rewritten files get new names."""
    return {
        str(path)
        for path in Path(folder.path).rglob("*.parquet")
        if substring in str(path)
    }
