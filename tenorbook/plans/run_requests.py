"""Process a queue of daily run requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorbook.functions.exact import zero_if_null
from tenorbook.operators.freshness import resolve_request_dates
from tenorbook.operators.report import summarize_by_date
from tenorbook.operators.scaling import (
    broadcast_if_small,
    collect_distinct_dates,
    with_row_number,
)
from tenorbook.operators.summary import OK
from tenorbook.plans.daily_run import PROCEDURE, store_days
from tenorbook.plans.run_log import RunLogger
from tenorbook.sources.frames import create_local_df
from tenorbook.sources.scratch import materialize
from tenorbook.sources.warehouse import Warehouse


def process_requests(
    warehouse: Warehouse, requests: DataFrame, snapshots: DataFrame | None = None
) -> DataFrame:
    """Process requests as if sequentially in arrival order, and return a receipt for each.

    A request without a date defaults to the day before it was submitted. Each distinct date is
    computed and written once, but every request gets its own row in the run log.
    """
    logger = RunLogger(warehouse, PROCEDURE)
    resolved = resolve_request_dates(requests)
    with logger.recording_failure("serving run requests"):
        ranked = with_row_number(
            resolved.distinct(), [], ["requested_at", "request_id"], "turn"
        )
        results = _store_dates(warehouse, collect_distinct_dates(resolved), snapshots)
        receipts = _build_receipts(ranked, results, logger.last_id())
    logger.append(receipts)
    return receipts


def _store_dates(
    warehouse: Warehouse, dates: list[date], snapshots: DataFrame | None
) -> DataFrame:
    """Write the valid dates; return each date's status, previous row count and new totals."""
    warehouse.summary.recover()
    existing_by_date = warehouse.summary.read(dates).groupBy("process_dt")
    previous_counts = materialize(
        existing_by_date.agg(F.count("*").alias("rows_before"))
    )
    outcomes, summary = store_days(warehouse, dates, snapshots)
    rows = [
        (outcome.process_dt, outcome.status, outcome.error_log) for outcome in outcomes
    ]
    return (
        create_local_df(
            warehouse.spark, rows, "process_dt date, status string, error_log string"
        )
        .join(
            summarize_by_date(summary, warehouse.indicators.read()),
            "process_dt",
            "left",
        )
        .join(previous_counts, "process_dt", "left")
    )


def _build_receipts(
    requests: DataFrame, results: DataFrame, last_log_id: int
) -> DataFrame:
    first_requests = requests.groupBy("process_dt").agg(
        F.min("turn").alias("first_turn")
    )
    date_results = broadcast_if_small(
        materialize(results.join(first_requests, "process_dt"))
    )
    succeeded = F.col("status") == OK
    is_first = F.col("turn") == F.col("first_turn")
    rows_replaced = F.when(is_first, F.col("rows_before")).otherwise(
        F.col("indicator_rows")
    )
    return requests.join(date_results, "process_dt").select(
        "request_id",
        "process_dt",
        "status",
        succeeded.alias("is_successful"),
        zero_if_null("indicator_rows").alias("rows_written"),
        zero_if_null(F.when(succeeded, rows_replaced)).alias("rows_replaced"),
        "deposit_balance",
        "loan_balance",
        (F.col("turn") + last_log_id).alias("log_id"),
        "error_log",
    )
