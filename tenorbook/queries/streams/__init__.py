"""Queries that replay the extracts through each streaming job and return its stored output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenorbook.books import DEPOSITS, LOANS, Book
from tenorbook.queries.common import create_scratch_warehouse
from tenorbook.schemas import SNAPSHOTS, SUMMARY_DATA_COLUMNS
from tenorbook.sources.extracts import SNAPSHOT_TABLES, ExtractReader
from tenorbook.sources.warehouse import Warehouse
from tenorbook.streaming import monitors
from tenorbook.streaming.alerts import ARREARS_ALERTS, WITHDRAWAL_ALERTS, AlertJob
from tenorbook.streaming.corrections import get_corrected_keys, start_corrections
from tenorbook.streaming.imports import start_import
from tenorbook.streaming.replay import replay_files, replay_tables
from tenorbook.streaming.summary import start_summary


def _replay_newest_first(
    reader: ExtractReader, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay both books in descending date order, so older dates arrive as late data."""
    table_names = list(SNAPSHOT_TABLES.values())
    replay_tables(
        reader,
        table_names,
        -F.unix_date("process_dt"),
        lambda streams: start_query(streams.snapshots()),
    )


def _run_alert_stream(reader: ExtractReader, job: AlertJob, book: Book) -> DataFrame:
    warehouse = Warehouse.temporary(reader.spark)
    replay_tables(
        reader,
        [SNAPSHOT_TABLES[book]],
        F.unix_date("process_dt"),
        lambda streams: job.start(warehouse, streams.snapshots(book)),
    )
    return job.table(warehouse).read()


def stream_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the summary maintained incrementally from the snapshot stream."""
    reader = ExtractReader(spark, sf_dir)
    warehouse = create_scratch_warehouse(reader)
    _replay_newest_first(reader, partial(start_summary, warehouse))
    return warehouse.summary.read().select(SUMMARY_DATA_COLUMNS)


def stream_ldr_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the loan-to-deposit ratio and lending headroom for each date."""
    warehouse = Warehouse.temporary(spark)
    _replay_newest_first(
        ExtractReader(spark, sf_dir), partial(monitors.start_ldr_monitor, warehouse)
    )
    return monitors.get_lending_headroom_table(warehouse).read()


def stream_run_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the run log in creation order and return each procedure's daily status."""
    warehouse = Warehouse.temporary(spark)
    replay_tables(
        ExtractReader(spark, sf_dir),
        ["run_log"],
        F.unix_date(F.col("rec_created_dt").cast("date")),
        lambda streams: monitors.start_run_monitor(warehouse, streams.run_log()),
    )
    return monitors.get_run_status_table(warehouse).read().drop("batch_id")


def stream_arrears_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an alert for each loan transition to a worse arrears stage."""
    return _run_alert_stream(ExtractReader(spark, sf_dir), ARREARS_ALERTS, LOANS)


def stream_large_withdrawals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an alert for each large drop in a customer's total deposits."""
    return _run_alert_stream(ExtractReader(spark, sf_dir), WITHDRAWAL_ALERTS, DEPOSITS)


def stream_apply_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply out-of-order corrections and return the final state of each corrected key."""
    reader = ExtractReader(spark, sf_dir)
    warehouse = create_scratch_warehouse(reader, reader.snapshots())
    replay_tables(
        reader,
        ["snapshot_corrections"],
        F.hash("correction_id"),
        lambda streams: start_corrections(warehouse, streams.corrections()),
    )
    return get_corrected_keys(warehouse)


def stream_import_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest both books' CSV files as a stream and return the inserted snapshot rows."""
    reader = ExtractReader(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.snapshots.load(reader.snapshots())
    replay_files(reader.file_lines(), partial(start_import, warehouse))
    imported_df = warehouse.snapshots.read().filter(F.isnotnull("file_id"))
    return imported_df.select(
        *SNAPSHOTS.key,
        "customer_id",
        "interest_rate",
        "vof_cof_rate",
        "balance",
        "file_id",
        "line_no",
    )
