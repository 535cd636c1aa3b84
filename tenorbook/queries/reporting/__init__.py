"""Queries for account classification, the daily summary and the funding report."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tenorbook.books import BOOKS, BUCKET_CODES, DEPOSITS, LOANS, Book
from tenorbook.errors import RunError
from tenorbook.functions.dates import tenor_days
from tenorbook.operators import summary
from tenorbook.operators.classify import classify, filter_month_to_date, with_bucket_ids
from tenorbook.plans.daily_run import run_day, run_days
from tenorbook.plans.publish import read_report
from tenorbook.plans.run_requests import process_requests
from tenorbook.queries.common import (
    REPORT_DATE,
    YEAR_END,
    YEAR_START,
    backfill_history,
    create_scratch_warehouse,
)
from tenorbook.schemas import SUMMARY_DATA_COLUMNS
from tenorbook.sources.extracts import ExtractReader
from tenorbook.sources.frames import create_calendar_df


def _classify_book(reader: ExtractReader, book: Book) -> DataFrame:
    indicators_df = reader.indicators()
    classified_df = with_bucket_ids(
        classify(reader.snapshots(book), indicators_df), indicators_df
    )
    tenor = tenor_days().alias("tenor_days")
    return classified_df.select(
        "process_dt", "account_id", tenor, "bucket_code", "bucket_id", "segment_code"
    )


def classify_deposits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each deposit snapshot by tenor bucket and customer segment."""
    return _classify_book(ExtractReader(spark, sf_dir), DEPOSITS)


def classify_loans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each loan snapshot by bucket (overdue, product or tenor) and customer segment."""
    return _classify_book(ExtractReader(spark, sf_dir), LOANS)


def _get_report_date_lines(reader: ExtractReader, codes: tuple[str, ...]) -> DataFrame:
    books = [book for book in BOOKS if set(codes) & set(book.computed_lines)]
    return summary.get_populated_lines(
        reader.snapshots(*books), reader.indicators(), REPORT_DATE, codes
    )


def deposits_by_tenor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return measures for each deposit bucket with accounts on the report date."""
    return _get_report_date_lines(ExtractReader(spark, sf_dir), DEPOSITS.buckets)


def deposits_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return measures for business and individual deposits on the report date."""
    return _get_report_date_lines(ExtractReader(spark, sf_dir), DEPOSITS.segments)


def loans_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return measures for each loan bucket with accounts on the report date."""
    return _get_report_date_lines(ExtractReader(spark, sf_dir), LOANS.buckets)


def loans_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return measures for business and individual loans on the report date."""
    return _get_report_date_lines(ExtractReader(spark, sf_dir), LOANS.segments)


def leaf_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return measures for each bucket and segment with accounts on the report date."""
    return _get_report_date_lines(
        ExtractReader(spark, sf_dir), BUCKET_CODES + DEPOSITS.segments + LOANS.segments
    )


def book_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return book-level measures on the report date."""
    return _get_report_date_lines(
        ExtractReader(spark, sf_dir), (DEPOSITS.total_code, LOANS.total_code)
    )


def mtd_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily and MTD average balances per line, including dates whose run would fail."""
    reader = ExtractReader(spark, sf_dir)
    totals_df = summary.daily_totals(
        summary.build_summary_cells(reader.snapshots(), reader.indicators())
    )
    avg_balance = summary.mtd_average().alias("avg_balance_mtd")
    return totals_df.select("process_dt", "funding_code", "balance", avg_balance)


def daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the summary for the report date without writing it."""
    reader = ExtractReader(spark, sf_dir)
    return summary.daily_summary(reader.snapshots(), reader.indicators(), REPORT_DATE)


def run_readiness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return run readiness and failure reasons for each date that is in the year or has data."""
    reader = ExtractReader(spark, sf_dir)
    calendar_df = create_calendar_df(spark, YEAR_START, YEAR_END)
    return summary.check_readiness(reader.snapshots(), reader.indicators(), calendar_df)


def run_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily job for the report date and return its output (empty if a check fails)."""
    reader = ExtractReader(spark, sf_dir)
    warehouse = create_scratch_warehouse(
        reader, filter_month_to_date(reader.snapshots(), REPORT_DATE)
    )
    with suppress(RunError):
        run_day(warehouse, REPORT_DATE)
    return warehouse.summary.read().select(SUMMARY_DATA_COLUMNS)


def backfill_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the full history and return the stored summary."""
    reader = ExtractReader(spark, sf_dir)
    warehouse = create_scratch_warehouse(reader)
    backfill_history(warehouse, reader)
    return warehouse.summary.read().select(SUMMARY_DATA_COLUMNS)


def daily_funding_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the report date's ordered sources and uses of funds from the stored summary."""
    reader = ExtractReader(spark, sf_dir)
    warehouse = create_scratch_warehouse(reader)
    run_days(warehouse, [REPORT_DATE], reader.snapshots())
    return read_report(warehouse, REPORT_DATE)


def serve_run_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run request's result, starting from an empty summary and the extracted log."""
    reader = ExtractReader(spark, sf_dir)
    warehouse = create_scratch_warehouse(reader)
    warehouse.run_log.append(reader.run_log())
    return process_requests(warehouse, reader.run_requests(), reader.snapshots())
