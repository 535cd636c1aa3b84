"""Queries for the dashboard's dataset, KPIs and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenorbook.functions.dates import date_range
from tenorbook.operators import kpis
from tenorbook.operators.report import period_changes, report_view
from tenorbook.operators.summary import summarize_days
from tenorbook.plans.publish import publish_dashboard, refresh_dashboard_metrics
from tenorbook.plans.setup import change_indicators
from tenorbook.queries.common import (
    CHANGES_APPLIED_AT,
    REPORT_DATE,
    YEAR_END,
    YEAR_START,
    backfill_history,
    correct_and_rerun,
    build_history_view,
    build_enriched_history,
    create_summarized_warehouse,
    create_scratch_warehouse,
)
from tenorbook.sources.extracts import ExtractReader


def _build_report_year_view(reader: ExtractReader) -> DataFrame:
    dates = date_range(YEAR_START, YEAR_END)
    indicators = reader.indicators()
    return report_view(
        summarize_days(reader.snapshots(), indicators, dates), indicators
    )


def publish_report_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the full history, then publish and return the report view's dashboard export."""
    reader = ExtractReader(spark, sf_dir)
    warehouse = create_scratch_warehouse(reader)
    backfill_history(warehouse, reader)
    return publish_dashboard(warehouse, YEAR_START, YEAR_END)


def refresh_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every panel's refreshed metrics after rerunning a date and renaming indicators."""
    reader = ExtractReader(spark, sf_dir)
    warehouse = create_summarized_warehouse(reader)
    publish_dashboard(warehouse, YEAR_START, YEAR_END)
    correct_and_rerun(warehouse, reader)
    change_indicators(warehouse, reader.indicator_changes(), CHANGES_APPLIED_AT)
    return refresh_dashboard_metrics(warehouse, REPORT_DATE)


def dashboard_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily book size, loan-to-deposit ratio, rates, spread, margins and demand share."""
    return kpis.daily_kpis(build_history_view(ExtractReader(spark, sf_dir)))


def monthly_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the KPIs for each month of the report year and for the full year."""
    return kpis.period_kpis(_build_report_year_view(ExtractReader(spark, sf_dir)))


def as_of_caption(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the as-of date and caption for the report year's metrics."""
    return kpis.as_of_caption(_build_report_year_view(ExtractReader(spark, sf_dir)))


def kpi_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily deposits, loans and net spread."""
    return kpis.kpi_trend(build_history_view(ExtractReader(spark, sf_dir)))


def weekly_kpi_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return deposits, loans and net spread for each Sunday and the report date."""
    return kpis.weekly_trend(
        build_history_view(ExtractReader(spark, sf_dir)), REPORT_DATE
    )


def tenor_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each book's daily breakdown by bucket for the donut chart."""
    return kpis.tenor_mix(build_enriched_history(ExtractReader(spark, sf_dir)))


def segment_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each book's business and individual shares, and each segment's funding surplus."""
    return kpis.segment_mix(build_enriched_history(ExtractReader(spark, sf_dir)))


def short_term_deposit_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily share of deposits with a tenor of up to six months."""
    return kpis.short_term_share(build_enriched_history(ExtractReader(spark, sf_dir)))


def indicator_period_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each indicator's change since the previous report, previous month and year start."""
    return period_changes(build_enriched_history(ExtractReader(spark, sf_dir)))


def ldr_band_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the contiguous periods that the loan-to-deposit ratio spent in each colour band."""
    return kpis.ldr_episodes(dashboard_overview(spark, sf_dir))
