"""Combine all dashboard panels into a single long-format metrics table."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tenorbook.operators import kpis
from tenorbook.operators.report import enrich_summary, report_view, filter_dates
from tenorbook.sources.frames import create_calendar_df


def build_dashboard_metrics(
    summary: DataFrame, indicators: DataFrame, report_date: date
) -> DataFrame:
    """Return a ``value`` and ``label`` per ``panel``, ``period``, ``item`` and ``measure``.

    The monthly KPIs cover the report date's year; the other panels cover the full history.
    """
    enriched_summary = enrich_summary(summary, indicators)
    report = report_view(summary, indicators)
    year_range = (
        report_date.replace(month=1, day=1),
        report_date.replace(month=12, day=31),
    )
    panels = {
        "dashboard_overview": kpis.daily_kpis(report),
        "monthly_kpis": kpis.period_kpis(
            filter_dates(report, create_calendar_df(report.sparkSession, *year_range))
        ),
        "weekly_kpi_trend": kpis.weekly_trend(report, report_date),
        "tenor_mix": kpis.tenor_mix(enriched_summary),
        "segment_mix": kpis.segment_mix(enriched_summary),
        "short_term_deposit_share": kpis.short_term_share(enriched_summary),
    }
    return reduce(
        DataFrame.unionByName, (_unpivot_panel(*panel) for panel in panels.items())
    )


def _unpivot_panel(name: str, panel: DataFrame) -> DataFrame:
    def resolve_column(*candidates: str, default: str | None = None) -> Column:
        existing_cols = (
            F.col(column) for column in candidates if column in panel.columns
        )
        return next(existing_cols, F.lit(default)).cast("string")

    measures = [
        field.name for field in panel.schema if isinstance(field.dataType, NumericType)
    ]
    wide_df = panel.select(
        F.lit(name).alias("panel"),
        resolve_column("period", "process_dt").alias("period"),
        resolve_column("funding_code", "segment", default=kpis.WHOLE_SELECTION).alias(
            "item"
        ),
        resolve_column("label", "ldr_band").alias("label"),
        *(F.col(measure).cast("double") for measure in measures),
    )
    long_df = wide_df.unpivot(
        ["panel", "period", "item", "label"], measures, "measure", "value"
    )
    return long_df.select("panel", "period", "item", "measure", "value", "label")
