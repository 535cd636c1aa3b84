"""Queries that set up the warehouse and load snapshots and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorbook.books import BOOKS, DEPOSITS, LOANS, Book
from tenorbook.functions.dates import month_start
from tenorbook.functions.exact import zero_if_null, to_wide_decimal
from tenorbook.operators.classify import audit_buckets
from tenorbook.operators.dimension import MEMBER_COLUMNS, build_closure_table
from tenorbook.plans.corrections import merge_corrections
from tenorbook.plans.daily_run import store_buckets
from tenorbook.plans.imports import append_snapshots, import_files, load_whole_files
from tenorbook.plans.morning import run_morning
from tenorbook.plans.run_requests import process_requests
from tenorbook.plans.setup import change_indicators, install_drafts, set_up
from tenorbook.queries.common import (
    CHANGES_APPLIED_AT,
    REPORT_DATE,
    create_scratch_landing,
    create_scratch_warehouse,
)
from tenorbook.schemas import BOOK_SNAPSHOTS
from tenorbook.sources.extracts import ExtractReader
from tenorbook.sources.warehouse import Warehouse


def setup_reporting_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run warehouse setup twice to demonstrate idempotency, and return the stored dimension."""
    warehouse = Warehouse.temporary(spark)
    indicators = ExtractReader(spark, sf_dir).indicators()
    set_up(warehouse, indicators, strict=False)
    set_up(warehouse, indicators, strict=False)
    return warehouse.indicators.read().select(MEMBER_COLUMNS)


def maintain_indicator_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the requested indicator changes and return the stored dimension."""
    reader = ExtractReader(spark, sf_dir)
    warehouse = create_scratch_warehouse(reader)
    change_indicators(warehouse, reader.indicator_changes(), CHANGES_APPLIED_AT)
    return warehouse.indicators.read()


def install_indicator_drafts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each draft was installed or rejected, and the dimension active after it."""
    reader = ExtractReader(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    set_up(warehouse, reader.indicators(), strict=False)
    verdicts, _ = install_drafts(
        warehouse, reader.table("indicator_drafts"), reader.snapshots()
    )
    return verdicts


def indicator_tree_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the indicator hierarchy as a closure table of indicator-ancestor pairs."""
    return build_closure_table(ExtractReader(spark, sf_dir).indicators())


def store_snapshot_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load both books' history and return statistics on the stored rows per book and month."""
    reader = ExtractReader(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    for book in BOOKS:
        append_snapshots(warehouse, book, reader.book(book))
    return (
        warehouse.snapshots.read()
        .groupBy("book", month_start().alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("process_dt").cast("int").alias("day_count"),
            F.min("day_key").alias("first_day_key"),
            F.max("day_key").alias("last_day_key"),
            F.sum(to_wide_decimal("balance"))
            .cast("decimal(38,0)")
            .alias("balance_sum"),
        )
    )


def store_bucket_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write back bucket assignments and return totals per book, date and ``funding_id``."""
    reader = ExtractReader(spark, sf_dir)
    warehouse = create_scratch_warehouse(reader, reader.snapshots())
    store_buckets(warehouse, REPORT_DATE)

    group_keys = ["book", "process_dt", "funding_id"]
    previous_counts = (
        reader.snapshots().groupBy(group_keys).agg(F.count("*").alias("rows_before"))
    )
    # Rows are only reassigned from the unknown member, so an id's increase is its assigned count.
    assigned_rows = F.greatest(
        F.col("row_count") - zero_if_null("rows_before"), F.lit(0)
    )
    return (
        warehouse.snapshots.read()
        .groupBy(group_keys)
        .agg(F.count("*").alias("row_count"), F.sum("balance").alias("balance"))
        .join(previous_counts, group_keys, "left")
        .select(
            *group_keys, "row_count", assigned_rows.alias("assigned_rows"), "balance"
        )
    )


def _get_imported_rows(reader: ExtractReader, book: Book) -> DataFrame:
    warehouse = Warehouse.temporary(reader.spark)
    warehouse.snapshots.load(reader.snapshots(book))
    imported_dates = import_files(warehouse, create_scratch_landing(reader, book))
    spec = BOOK_SNAPSHOTS[book]
    value_columns = (name for name in spec.names if name not in spec.key)
    return (
        warehouse.snapshots.read(imported_dates)
        .filter(F.isnotnull("file_id"))
        .withColumnRenamed("vof_cof_rate", book.ftp_column)
        .select(*spec.key, "day_key", *value_columns, "file_id", "line_no")
    )


def import_deposit_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the deposit CSV files and return the rows added to the snapshot history."""
    return _get_imported_rows(ExtractReader(spark, sf_dir), DEPOSITS)


def import_loan_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the loan CSV files and return the rows added to the snapshot history."""
    return _get_imported_rows(ExtractReader(spark, sf_dir), LOANS)


def load_files_all_or_nothing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each CSV file on an all-or-nothing basis and return its verdict."""
    reader = ExtractReader(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.snapshots.load(reader.snapshots())
    load_whole_files(warehouse, create_scratch_landing(reader))
    return warehouse.file_verdicts.read().drop("content")


def files_to_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the morning job and return the reports for dates with newly imported rows."""
    reader = ExtractReader(spark, sf_dir)
    return run_morning(
        create_scratch_warehouse(reader, reader.snapshots()),
        create_scratch_landing(reader),
    )


def audit_stored_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report missing or stale bucket assignments after runs, a morning job and corrections."""
    reader = ExtractReader(spark, sf_dir)
    warehouse = create_scratch_warehouse(reader, reader.snapshots())
    warehouse.run_log.append(reader.run_log())
    process_requests(warehouse, reader.run_requests())
    run_morning(warehouse, create_scratch_landing(reader))
    merge_corrections(warehouse, reader.corrections())
    return audit_buckets(warehouse.snapshots.read(), warehouse.indicators.read())
