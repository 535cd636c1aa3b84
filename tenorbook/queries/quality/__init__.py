"""Data quality checks on the snapshots, incoming files and summary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorbook.functions.dates import in_dates
from tenorbook.operators import csv_lines, quality
from tenorbook.operators.acceptance import reconcile_sheets
from tenorbook.operators.scaling import collect_distinct_dates
from tenorbook.queries.common import (
    REPORT_DATE,
    YEAR_END,
    YEAR_START,
    build_enriched_history,
)
from tenorbook.sources.extracts import (
    SNAPSHOT_TABLES,
    STAGED_TABLES,
    TABLES,
    ExtractReader,
)
from tenorbook.sources.frames import create_calendar_df
from tenorbook.sources.scratch import materialize

# Maps each table that references the indicator dimension to its foreign key column.
INDICATOR_FOREIGN_KEYS = {
    "deposit_snapshots": "funding_id",
    "loan_snapshots": "funding_id",
    "snapshot_corrections": "funding_id",
    "funding_indicators": "funding_parent_id",
    "indicator_changes": "funding_parent_id",
}
CONSTRAINED_TABLES = (
    *SNAPSHOT_TABLES.values(),
    *STAGED_TABLES.values(),
    "funding_indicators",
    "run_log",
)


def post_import_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each book's row count, date coverage, duplicate keys, nulls and control totals."""
    return quality.import_checks(ExtractReader(spark, sf_dir).snapshots(), REPORT_DATE)


def row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows in each book."""
    return quality.row_counts(ExtractReader(spark, sf_dir).snapshots())


def date_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each book's date range and the number of dates missing from it."""
    return quality.date_coverage(ExtractReader(spark, sf_dir).snapshots())


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each book's nulls in the columns that the report depends on."""
    return quality.null_profile(ExtractReader(spark, sf_dir).snapshots())


def control_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each book's row count, balance and mean rate from the report date's snapshots."""
    return quality.control_totals(ExtractReader(spark, sf_dir).snapshots(), REPORT_DATE)


def input_present(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each book has rows on each date of the report year."""
    calendar = create_calendar_df(spark, YEAR_START, YEAR_END)
    return quality.input_present(ExtractReader(spark, sf_dir).snapshots(), calendar)


def constraint_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count violations per constraint in the snapshot, staging, dimension and run log tables."""
    reader = ExtractReader(spark, sf_dir)
    violation_dfs = (
        quality.constraint_violations(reader.table(name), TABLES[name]).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name in CONSTRAINED_TABLES
    )
    return reduce(DataFrame.unionByName, violation_dfs)


def orphan_indicator_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ids in snapshots, corrections and parent links that are missing from the dimension."""
    reader = ExtractReader(spark, sf_dir)
    foreign_keys = {
        name: (reader.table(name), column)
        for name, column in INDICATOR_FOREIGN_KEYS.items()
    }
    return quality.build_orphan_report(foreign_keys, reader.indicators())


def validate_file_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the CSV lines that violate the snapshot schema, with the failing rule and column."""
    return csv_lines.invalid_lines(
        csv_lines.parse_lines(ExtractReader(spark, sf_dir).file_lines())
    )


def duplicate_snapshot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find incoming account-date keys that are duplicated or already stored, with version counts."""
    reader = ExtractReader(spark, sf_dir)
    parsed = materialize(csv_lines.parse_lines(reader.file_lines()).drop("line_text"))
    # Stored keys are unique, so duplicates can only occur on dates present in the files.
    return csv_lines.repeated_keys(
        parsed, reader.snapshots().filter(in_dates(collect_distinct_dates(parsed)))
    )


def summary_tie_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each date's summary against snapshot control totals and its own leaf indicators."""
    reader = ExtractReader(spark, sf_dir)
    return quality.reconcile_summary(build_enriched_history(reader), reader.snapshots())


def reconcile_manual_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the branches' manual reports against metrics computed from their accounts."""
    reader = ExtractReader(spark, sf_dir)
    reports = reader.table("manual_reports")
    branches = reader.table("customer_branches")
    return reconcile_sheets(reports, reader.snapshots(), reader.indicators(), branches)
