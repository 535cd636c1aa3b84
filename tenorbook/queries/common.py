"""Reporting dates and setup helpers shared by the predefined queries."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorbook.books import Book
from tenorbook.errors import RunError
from tenorbook.operators.report import enrich_summary, report_view
from tenorbook.operators.scaling import collect_distinct_dates
from tenorbook.operators.summary import summarize
from tenorbook.plans.backfill import backfill
from tenorbook.plans.corrections import merge_corrections
from tenorbook.plans.daily_run import run_day
from tenorbook.sources.extracts import ExtractReader
from tenorbook.sources.landing import restore_files
from tenorbook.sources.scratch import new_scratch_folder
from tenorbook.sources.warehouse import Warehouse

REPORT_DATE = date(2023, 12, 15)
RERUN_DATE = date(2023, 12, 5)
CHANGES_APPLIED_AT = datetime(2024, 1, 15)
YEAR_START = date(2023, 1, 1)
YEAR_END = date(2023, 12, 31)


def get_dates_outside_year(reader: ExtractReader) -> list[date]:
    """Return the snapshot dates outside the report year."""
    return collect_distinct_dates(
        reader.snapshots().filter(~F.col("process_dt").between(YEAR_START, YEAR_END))
    )


def backfill_history(warehouse: Warehouse, reader: ExtractReader) -> None:
    """Backfill the summary for the report year and all snapshot dates outside it."""
    backfill(
        warehouse,
        YEAR_START,
        YEAR_END,
        reader.snapshots(),
        get_dates_outside_year(reader),
    )


def build_enriched_history(reader: ExtractReader) -> DataFrame:
    """Build the summary for all dates, enriched with indicator codes and names."""
    indicators = reader.indicators()
    return enrich_summary(summarize(reader.snapshots(), indicators), indicators)


def build_history_view(reader: ExtractReader) -> DataFrame:
    """Build the report view for all dates."""
    indicators = reader.indicators()
    return report_view(summarize(reader.snapshots(), indicators), indicators)


def create_scratch_warehouse(
    reader: ExtractReader, snapshots: DataFrame | None = None
) -> Warehouse:
    """Create a temporary warehouse with the extracts' dimension and any given snapshots."""
    warehouse = Warehouse.temporary(reader.spark)
    warehouse.indicators.replace(reader.indicators())
    if snapshots is not None:
        warehouse.snapshots.load(snapshots)
    return warehouse


def create_summarized_warehouse(reader: ExtractReader) -> Warehouse:
    """Create a temporary warehouse with all snapshots and a backfilled summary."""
    warehouse = create_scratch_warehouse(reader, reader.snapshots())
    backfill_history(warehouse, reader)
    return warehouse


def correct_and_rerun(warehouse: Warehouse, reader: ExtractReader) -> None:
    """Merge the corrections and rerun ``RERUN_DATE``. A failed rerun keeps the existing summary."""
    merge_corrections(warehouse, reader.corrections())
    with suppress(RunError):
        run_day(warehouse, RERUN_DATE)


def create_scratch_landing(reader: ExtractReader, *books: Book) -> str:
    """Create a landing folder with the archived CSV files of the given books (both by default)."""
    landing = new_scratch_folder(reader.spark, "landing")
    restore_files(reader.file_lines(*books), landing)
    return landing.path
