"""Test that replay feeds the full history to a streaming job while limiting the data per task."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from tenorbook.queries import streams
from tenorbook.sources.extracts import TABLES
from tenorbook.sources.splits import SPLIT_BYTES
from tests.compare import collect_by_key
from tests.rows import december, deposit, loan, write_parquet
from tests.writes import recorded_writes

MILLION = 1_000_000


@pytest.fixture
def extracts(tmp_path):
    """Write extracts for two early dates and a late one, leaving the middle replay batch empty."""
    balances = {1: 400, 2: 200, 30: 100}
    rows_by_table = {
        "deposit_snapshots": [
            deposit(day, 1, amount * MILLION) for day, amount in balances.items()
        ],
        "loan_snapshots": [loan(day, 1, 100 * MILLION) for day in balances],
    }
    for name, rows in rows_by_table.items():
        write_parquet(tmp_path / f"{name}.parquet", rows, TABLES[name])
    return str(tmp_path)


@pytest.fixture
def sorted_by(monkeypatch):
    """Capture the partitionBy columns. Spark sorts each task's rows by them before writing."""
    original_partition_by = DataFrameWriter.partitionBy
    partition_columns = set()

    def record_partition_by(writer: DataFrameWriter, *columns: str) -> DataFrameWriter:
        partition_columns.update(columns)
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", record_partition_by)
    return partition_columns


def test_withdrawal_replay_avoids_sort_and_reads_small_splits(
    spark, extracts, sorted_by
):
    with recorded_writes("/rows-") as batches:
        alerts_df = streams.stream_large_withdrawals(spark, extracts)
    assert not sorted_by
    assert [batch.split_size for batch in batches] == [str(SPLIT_BYTES)] * 2
    expected_outflows = {december(2): 200 * MILLION, december(30): 100 * MILLION}
    assert collect_by_key(alerts_df, "process_dt", "outflow") == expected_outflows


def test_ldr_monitor_replays_both_books_without_sorting(spark, extracts, sorted_by):
    ratios = collect_by_key(
        streams.stream_ldr_monitor(spark, extracts), "process_dt", "ldr"
    )
    assert sorted_by == {"month_start", "process_dt"}
    assert ratios == {december(1): 0.25, december(2): 0.5, december(30): 1.0}
