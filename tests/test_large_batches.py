"""Large batches are written without a shuffle unless their keys or row distribution require one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tenorbook.operators.months import deduplicate_by_key
from tenorbook.operators.summary import summarize
from tenorbook.schemas import SNAPSHOT_KEY, SUMMARY_DATA_COLUMNS
from tenorbook.sources import tables
from tenorbook.sources.extracts import TABLES, ExtractStreamReader
from tenorbook.sources.scratch import materialize
from tenorbook.sources.splits import SPLIT_BYTES, small_splits
from tenorbook.streaming.summary import start_summary
from tests.compare import assert_same_rows, list_data_files
from tests.rows import deposit, create_df, loan, write_parquet
from tests.writes import SPLIT_SIZE_CONFIG_KEY, recorded_writes


@pytest.fixture(autouse=True)
def every_write_is_large(monkeypatch):
    monkeypatch.setattr(tables, "SMALL_WRITE_BYTES", -1)


def test_batch_of_new_dates_is_written_without_shuffle(
    spark, warehouse, indicators, tmp_path
):
    feeds = ExtractStreamReader(spark, str(tmp_path / "feeds"))
    deposits = [deposit(1, 1), deposit(2, 1)]
    loans = [loan(1, 1), loan(2, 1)]
    for name, rows in (("deposit_snapshots", deposits), ("loan_snapshots", loans)):
        write_parquet(
            tmp_path / "feeds" / f"{name}.parquet" / "1.parquet", rows, TABLES[name]
        )
    with recorded_writes(warehouse.snapshots.folder.path) as writes:
        start_summary(warehouse, feeds.snapshots()).awaitTermination()
    assert ["Exchange" in write.plan for write in writes] == [False]
    expected_df = summarize(create_df(spark, deposits + loans), indicators)
    assert_same_rows(warehouse.summary.read().select(SUMMARY_DATA_COLUMNS), expected_df)


def test_unclustered_rows_are_repartitioned_by_date(spark, warehouse):
    date_col = F.expr("date_add(DATE '2023-12-01', CAST(id % 2 AS INT))").alias(
        "process_dt"
    )
    unclustered_df = spark.range(16, numPartitions=8).select(
        F.lit("dp").alias("book"), date_col
    )
    warehouse.snapshots.load(unclustered_df)
    assert warehouse.snapshots.read().count() == 16
    assert len(list_data_files(warehouse.snapshots.folder)) == 2


def test_oversized_partition_is_rebalanced_before_write(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 2)
    df = materialize(
        create_df(spark, [deposit(1, account) for account in range(3)]).coalesce(1)
    )
    with recorded_writes(warehouse.snapshots.folder.path) as writes:
        warehouse.snapshots.load(df)
    assert ["REBALANCE" in write.plan for write in writes] == [True]


def test_deduplication_handles_null_keys(spark):
    duplicated = [deposit(31, 1), deposit(None, 1), deposit(1, None)]
    unique = [deposit(1, 1), loan(31, 1), deposit(None, 2), deposit(2, None)]
    df = create_df(spark, duplicated + unique + duplicated)
    assert_same_rows(
        deduplicate_by_key(df, SNAPSHOT_KEY), create_df(spark, duplicated + unique)
    )


@pytest.mark.parametrize(
    ("own", "within"),
    [(None, str(SPLIT_BYTES)), ("1GB", str(SPLIT_BYTES)), ("1m", "1m")],
)
def test_split_size_is_capped_and_restored(spark, own, within):
    session = spark.newSession()
    if own:
        session.conf.set(SPLIT_SIZE_CONFIG_KEY, own)
    with pytest.raises(OSError, match=f"^{within}$"), small_splits(session):
        raise OSError(session.conf.get(SPLIT_SIZE_CONFIG_KEY))
    assert session.conf.get(SPLIT_SIZE_CONFIG_KEY, None) == own
