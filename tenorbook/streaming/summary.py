"""Incremental updates to the summary table from streaming snapshots, including late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenorbook.functions.dates import rest_of_month
from tenorbook.operators.months import deduplicate_by_key
from tenorbook.operators.scaling import collect_distinct_dates
from tenorbook.operators.summary import LEFT_UNCLASSIFIED, NULL_MEASURE
from tenorbook.plans.daily_run import compute_days, load_cell_aggregates
from tenorbook.plans.imports import append_new_keys
from tenorbook.schemas import SNAPSHOT_KEY
from tenorbook.sources.warehouse import Warehouse
from tenorbook.streaming.batches import start_foreach_batch

# New rows cannot cause a missing book, so only these checks can fail for a previously valid date.
_NEW_ROW_ERRORS = (LEFT_UNCLASSIFIED, NULL_MEASURE)


def start_summary(
    warehouse: Warehouse, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Store and summarize a stream of both books, whose rows may arrive in any order.

    A row is appended to the snapshots table only if its key is new, so it is counted once,
    alongside rows written by other jobs. Each batch reads the dates it contains and recomputes
    the summary for them and for later dates in the same months. A date is withheld or removed from
    the summary for as long as it fails a daily run validation check.
    """

    def update_summary(batch_df: DataFrame, _batch_id: int) -> None:
        if not (batch_dates := collect_distinct_dates(batch_df)):
            return
        append_new_keys(
            warehouse, deduplicate_by_key(batch_df, SNAPSHOT_KEY), batch_dates
        )
        affected_dates = rest_of_month(batch_dates)
        indicators_df = warehouse.indicators.read()
        aggregates = load_cell_aggregates(warehouse, indicators_df, affected_dates)
        results, summary_df = compute_days(
            aggregates.rows, indicators_df, affected_dates
        )
        failed_dates = [
            result.process_dt for result in results if result.status in _NEW_ROW_ERRORS
        ]
        warehouse.summary.replace_days(summary_df, failed_dates)
        aggregates.store()

    return start_foreach_batch(
        snapshots, warehouse.streams / "summary", update_summary, every
    )
