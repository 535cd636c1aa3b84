"""Alerts that compare each daily reading for a loan or customer with the previous one.

Nearly every account has a row every day, so each micro-batch touches nearly all of the state.
State is therefore stored as a table, unioned with the batch and processed with window functions
inside the JVM, rather than looked up per key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenorbook.analytics.arrears import mark_worse_stages, stage_readings
from tenorbook.analytics.customers import deposit_readings, mark_large_withdrawals
from tenorbook.schemas import TableSchemaSpec
from tenorbook.sources.scratch import materialize
from tenorbook.sources.warehouse import Warehouse
from tenorbook.streaming.batches import BatchTable, BatchStateStore, start_foreach_batch


@dataclass(frozen=True)
class AlertJob:
    """A streaming alert job keyed by ``subject``. Expects complete dates in ascending order."""

    name: str
    subject: str
    readings: Callable[[DataFrame], DataFrame]
    mark_alerts: Callable[[DataFrame], DataFrame]
    spec: TableSchemaSpec

    def table(self, warehouse: Warehouse) -> BatchTable:
        return BatchTable(warehouse.root / self.name, self.spec)

    def late_readings(self, warehouse: Warehouse) -> BatchTable:
        """Return the table of readings skipped as late: on or before their key's last seen date."""
        key_columns = {name: self.spec.columns[name] for name in self.spec.key}
        return BatchTable(
            warehouse.root / f"{self.name}_late", TableSchemaSpec(key_columns)
        )

    def start(
        self, warehouse: Warehouse, snapshots: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        folder = warehouse.streams / self.name
        state_store = BatchStateStore(folder / "last_readings")
        window = Window.partitionBy(self.subject).orderBy("process_dt")
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        last_seen_dt = F.max(F.when(~F.col("is_fresh"), F.col("process_dt"))).over(
            full_window
        )
        is_late = F.col("is_fresh") & (F.col("process_dt") <= last_seen_dt).eqNullSafe(
            True
        )

        def emit_alerts(batch_df: DataFrame, batch_id: int) -> None:
            new_df = self.readings(batch_df)
            state_df = state_store.received(batch_id, new_df).withColumn(
                "is_fresh", F.lit(False)
            )
            readings_df = state_df.unionByName(
                new_df.withColumn("is_fresh", F.lit(True))
            )
            readings_df = readings_df.withColumn("is_late", is_late)
            flagged_df = self.mark_alerts(
                readings_df.filter("NOT is_late")
            ).withColumns(
                {
                    "is_alert": F.col("is_alert") & F.col("is_fresh"),
                    "is_latest": F.lead("process_dt").over(window).isNull(),
                }
            )
            output_df = flagged_df.filter("is_alert OR is_latest")
            late_df = readings_df.filter("is_late")
            output_df = materialize(
                output_df.unionByName(late_df, allowMissingColumns=True)
            )
            self.table(warehouse).append(output_df.filter("is_alert"), batch_id)
            self.late_readings(warehouse).append(output_df.filter("is_late"), batch_id)
            state_store.hand_on(
                output_df.filter("is_latest").select(new_df.columns), batch_id
            )

        return start_foreach_batch(snapshots, folder, emit_alerts, every)


ARREARS_ALERTS = AlertJob(
    name="arrears_alerts",
    subject="account_id",
    readings=stage_readings,
    mark_alerts=mark_worse_stages,
    spec=TableSchemaSpec(
        columns={
            "account_id": "bigint",
            "process_dt": "date",
            "customer_id": "bigint",
            "previous_stage": "int",
            "stage": "int",
            "day_past_due": "int",
            "balance": "bigint",
        },
        key=("account_id", "process_dt"),
    ),
)
"""Emits one alert each time a loan moves to a worse arrears stage."""

WITHDRAWAL_ALERTS = AlertJob(
    name="withdrawal_alerts",
    subject="customer_id",
    readings=deposit_readings,
    mark_alerts=mark_large_withdrawals,
    spec=TableSchemaSpec(
        columns={
            "customer_id": "bigint",
            "process_dt": "date",
            "previous_dt": "date",
            "previous_balance": "bigint",
            "balance": "bigint",
            "outflow": "bigint",
        },
        key=("customer_id", "process_dt"),
    ),
)
"""Emits one alert each time a customer's total deposits fall sharply."""
