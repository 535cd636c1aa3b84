"""Streaming daily metrics: the loan-to-deposit ratio (LDR) and each procedure's run status.

Late rows must never be dropped, so a streaming aggregation could never evict its state. Instead,
each micro-batch is aggregated separately and merged into the stored totals for the affected dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenorbook.books import DEPOSITS, LOANS
from tenorbook.functions.dates import in_dates
from tenorbook.functions.exact import safe_divide, total, to_wide_decimal
from tenorbook.functions.rules import LDR_LIMIT, in_book, ldr_band
from tenorbook.operators.monitoring import merge_daily_status, daily_status
from tenorbook.operators.scaling import collect_distinct_dates
from tenorbook.schemas import TableSchemaSpec
from tenorbook.sources.scratch import materialize
from tenorbook.sources.tables import DatePartitionedTable
from tenorbook.sources.warehouse import Warehouse
from tenorbook.streaming.batches import BatchStateStore, start_foreach_batch

LENDING_HEADROOM = TableSchemaSpec(
    columns={
        "process_dt": "date",
        "deposit_balance": "bigint",
        "loan_balance": "bigint",
        "ldr": "double",
        "ldr_band": "string",
        "headroom": "decimal(22,2)",
    },
    key=("process_dt",),
)

RUN_STATUS = TableSchemaSpec(
    columns={
        "procedure_name": "string",
        "run_day": "date",
        "runs": "bigint",
        "failures": "bigint",
        "latest_start": "timestamp_ntz",
        "status": "string",
        "batch_id": "bigint",
    },
    key=("procedure_name", "run_day"),
)


def get_lending_headroom_table(warehouse: Warehouse) -> DatePartitionedTable:
    return DatePartitionedTable(warehouse.root / "lending_room", LENDING_HEADROOM)


def get_run_status_table(warehouse: Warehouse) -> DatePartitionedTable:
    return DatePartitionedTable(
        warehouse.root / "run_status", RUN_STATUS, day="run_day"
    )


def _sum_balances_by_book(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("book", "process_dt").agg(
        F.sum("balance").alias("balance")
    )


def compute_lending_headroom(snapshots: DataFrame) -> DataFrame:
    """Compute the LDR and the lending headroom under its limit for each date with both books."""
    deposits = F.col("deposit_balance")
    loans = F.col("loan_balance")
    return (
        snapshots.groupBy("process_dt")
        .agg(
            total("balance", in_book(DEPOSITS)).alias("deposit_balance"),
            total("balance", in_book(LOANS)).alias("loan_balance"),
            (F.bool_or(in_book(DEPOSITS)) & F.bool_or(in_book(LOANS))).alias(
                "has_both"
            ),
        )
        .filter("has_both")
        .select(
            "process_dt",
            deposits,
            loans,
            safe_divide(loans, deposits).alias("ldr"),
            ldr_band(loans, deposits).alias("ldr_band"),
            (to_wide_decimal(deposits) * F.lit(LDR_LIMIT) - loans)
            .cast("decimal(22,2)")
            .alias("headroom"),
        )
    )


def start_ldr_monitor(
    warehouse: Warehouse, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update :func:`get_lending_headroom_table` from a stream of both books, in any order."""
    folder = warehouse.streams / "ldr_monitor"
    state_store = BatchStateStore(folder / "book_totals")

    def update_headroom(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(_sum_balances_by_book(batch_df))
        totals_df = _sum_balances_by_book(
            state_store.received(batch_id, new_df).unionByName(new_df)
        )
        updated_df = state_store.hand_on(totals_df, batch_id).filter(
            in_dates(collect_distinct_dates(new_df))
        )
        get_lending_headroom_table(warehouse).replace_days(
            compute_lending_headroom(updated_df)
        )

    return start_foreach_batch(snapshots, folder, update_headroom, every)


def start_run_monitor(
    warehouse: Warehouse, run_log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update :func:`get_run_status_table` from a stream of run log rows, in any order.

    A batch's date partitions are committed together and tagged with its ID, so replays are no-ops.
    """
    table = get_run_status_table(warehouse)

    def update_run_status(batch_df: DataFrame, batch_id: int) -> None:
        table.recover()
        new_df = materialize(daily_status(batch_df))
        existing_df = table.read(collect_distinct_dates(new_df, table.day))
        if existing_df.filter(F.col("batch_id") >= batch_id).isEmpty():
            merged_df = merge_daily_status(
                existing_df.drop("batch_id").unionByName(new_df)
            )
            table.replace_days(merged_df.withColumn("batch_id", F.lit(batch_id)))

    return start_foreach_batch(
        run_log, warehouse.streams / "run_monitor", update_run_status, every
    )
