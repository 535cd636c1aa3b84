"""Streaming merge of corrections, which may be duplicated or arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenorbook.operators.corrections import (
    ARRIVAL_ORDER,
    is_delete,
    get_latest_corrections,
)
from tenorbook.operators.scaling import collect_distinct_dates
from tenorbook.plans.corrections import merge_corrections
from tenorbook.schemas import SNAPSHOTS, SNAPSHOT_KEY
from tenorbook.sources.warehouse import Warehouse
from tenorbook.streaming.batches import start_foreach_batch


def start_corrections(
    warehouse: Warehouse, corrections: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge each batch of corrections. The ledger makes merges idempotent and order-independent."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_corrections(warehouse, batch_df)

    return start_foreach_batch(
        corrections, warehouse.streams / "corrections", merge_batch, every
    )


def get_corrected_keys(warehouse: Warehouse) -> DataFrame:
    """Return every corrected key with its latest correction and current snapshot values."""
    ledger_df = warehouse.correction_ledger.read()
    latest_df = get_latest_corrections(
        ledger_df.select(*SNAPSHOT_KEY, *ARRIVAL_ORDER, is_delete().alias("is_deleted"))
    )
    joined_df = latest_df.join(
        warehouse.snapshots.read(collect_distinct_dates(ledger_df)),
        SNAPSHOT_KEY,
        "left",
    )
    value_columns = (
        "customer_id",
        "interest_rate",
        "vof_cof_rate",
        "balance",
        "funding_id",
    )
    return joined_df.select(
        *SNAPSHOTS.key, "correction_id", "is_deleted", *value_columns
    )
