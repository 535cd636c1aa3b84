"""Test helpers for recording a job's Parquet writes and their query plans."""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from threading import Lock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

SPLIT_SIZE_CONFIG_KEY = "spark.sql.files.maxPartitionBytes"

_stdout_lock = Lock()


@dataclass(frozen=True)
class RecordedWrite:
    path: str
    plan: str
    split_size: str


def get_query_plan(df: DataFrame) -> str:
    with _stdout_lock, redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def recorded_writes(path_substring: str) -> Iterator[list[RecordedWrite]]:
    """Record Parquet writes made within the context whose path contains ``path_substring``."""
    original_parquet = DataFrameWriter.parquet
    writes = []

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        if path_substring in path:
            df = writer._df
            writes.append(
                RecordedWrite(
                    path,
                    get_query_plan(df),
                    df.sparkSession.conf.get(SPLIT_SIZE_CONFIG_KEY),
                )
            )
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield writes
