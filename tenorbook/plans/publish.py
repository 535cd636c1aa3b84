"""Publish reports, views and dashboard datasets."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tenorbook.analytics.accounts import build_terms_history
from tenorbook.operators.panels import build_dashboard_metrics
from tenorbook.operators.report import VIEW_COLUMNS, daily_report, report_lines
from tenorbook.sources.frames import create_calendar_df
from tenorbook.sources.scratch import materialize, scratch_scope
from tenorbook.sources.staging import staged
from tenorbook.sources.warehouse import Warehouse

VIEW_NAME = "funding_report"
FIGURES = "figures"
TERMS_HISTORY = "terms_history"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_report(warehouse: Warehouse, report_date: date) -> DataFrame:
    """Read a date's report from the summary table, in report order; empty if it was never run."""
    summary = warehouse.summary.read([report_date])
    return daily_report(summary, warehouse.indicators.read(), report_date)


def write_reports(warehouse: Warehouse, dates: Collection[date]) -> DataFrame:
    """Write each date's report as one CSV file in report order, and return the lines."""
    lines = report_lines(warehouse.summary.read(dates), warehouse.indicators.read())
    sorted_lines = lines.sortWithinPartitions("process_dt", "report_line")
    with staged(warehouse.reports, depth=1) as staging:
        sorted_lines.write.partitionBy("process_dt").options(**_CSV_OPTIONS).csv(
            staging.path
        )
    return lines


def register_view(warehouse: Warehouse, name: str = VIEW_NAME) -> DataFrame:
    """Register the report as a temporary view in this session.

    The view is defined by SQL text, which Spark re-resolves for every query, so it immediately
    reflects new dates, reruns and renamed indicators, even when another process wrote them.
    """
    summary_sql = warehouse.summary.live_sql()
    indicators_sql = warehouse.indicators.live_sql()
    columns = ", ".join(VIEW_COLUMNS)
    query = f"SELECT {columns} FROM ({summary_sql}) JOIN ({indicators_sql}) USING (funding_id)"
    warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    return warehouse.spark.sql(query)


def publish_dashboard(warehouse: Warehouse, start: date, end: date) -> DataFrame:
    """Register the report view, overwrite its dashboard export and return the exported rows.

    Also writes a continuous calendar from ``start`` through ``end`` for date filtering.
    The previous export stays readable until both writes complete.
    """
    warehouse.summary.recover()
    view = register_view(warehouse)
    with staged(warehouse.dashboard, depth=1) as staging:
        view.hint("rebalance").write.parquet((staging / VIEW_NAME).path)
        create_calendar_df(warehouse.spark, start, end).write.parquet(
            (staging / "calendar").path
        )
    return warehouse.spark.read.schema(view.schema).parquet(
        (warehouse.dashboard / VIEW_NAME).path
    )


def refresh_dashboard_metrics(warehouse: Warehouse, report_date: date) -> DataFrame:
    """Rebuild the dashboard metrics from the summary table without reading account-level rows."""
    warehouse.summary.recover()
    with scratch_scope(), staged(warehouse.dashboard, depth=1) as staging:
        # Six panels read the summary; materialize it so its many small files are scanned once.
        summary = materialize(warehouse.summary.read().hint("rebalance"))
        metrics = build_dashboard_metrics(
            summary, warehouse.indicators.read(), report_date
        )
        metrics.hint("rebalance").write.parquet((staging / FIGURES).path)
    return warehouse.spark.read.schema(metrics.schema).parquet(
        (warehouse.dashboard / FIGURES).path
    )


def write_terms_history(
    warehouse: Warehouse, snapshots: DataFrame | None = None
) -> DataFrame:
    """Compact the daily snapshots into the account terms history table, and return that table."""
    history = build_terms_history(
        warehouse.snapshots.read() if snapshots is None else snapshots
    )
    with staged(warehouse.derived, depth=1) as staging:
        history.write.parquet((staging / TERMS_HISTORY).path)
    output_folder = warehouse.derived / TERMS_HISTORY
    return warehouse.spark.read.schema(history.schema).parquet(output_folder.path)
