"""Queries on corrections and their impact on the snapshots and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenorbook.operators.corrections import (
    build_audit_trail,
    recompute_corrected_cells,
    compute_total_revisions,
    get_valid_corrections,
)
from tenorbook.operators.report import reconcile, report_view
from tenorbook.operators.summary import summarize_cells, build_summary_cells
from tenorbook.plans.corrections import merge_corrections, restate
from tenorbook.queries.common import (
    correct_and_rerun,
    create_summarized_warehouse,
    create_scratch_warehouse,
)
from tenorbook.schemas import SNAPSHOTS, SUMMARY_DATA_COLUMNS
from tenorbook.sources.extracts import ExtractReader
from tenorbook.sources.scratch import materialize


def merge_snapshot_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the corrections and return all snapshot rows of both books."""
    reader = ExtractReader(spark, sf_dir)
    warehouse = create_scratch_warehouse(reader, reader.snapshots())
    merge_corrections(warehouse, reader.corrections())
    return warehouse.snapshots.read().select(SNAPSHOTS.names)


def rerun_backdated_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correct the snapshots, rerun one past date and return the summary table."""
    reader = ExtractReader(spark, sf_dir)
    warehouse = create_summarized_warehouse(reader)
    correct_and_rerun(warehouse, reader)
    return warehouse.summary.read().select(SUMMARY_DATA_COLUMNS)


def restate_corrected_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the summary rows restated by the corrections, marked new, changed or same."""
    reader = ExtractReader(spark, sf_dir)
    return restate(create_summarized_warehouse(reader), reader.corrections())


def reconcile_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each metric in the corrected report against its previously published value."""
    reader = ExtractReader(spark, sf_dir)
    snapshots = reader.snapshots()
    indicators = reader.indicators()
    published = materialize(build_summary_cells(snapshots, indicators))
    valid_corrections = get_valid_corrections(reader.corrections(), indicators)
    corrected = recompute_corrected_cells(
        published, snapshots, valid_corrections, indicators
    )
    return reconcile(
        actual=report_view(summarize_cells(corrected, indicators), indicators),
        expected=report_view(summarize_cells(published, indicators), indicators),
    )


def correction_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each correction's arrival delay and its effect on the stored snapshots."""
    reader = ExtractReader(spark, sf_dir)
    return build_audit_trail(
        reader.corrections(), reader.snapshots(), reader.indicators()
    )


def book_total_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the revision history of each corrected date's book total."""
    reader = ExtractReader(spark, sf_dir)
    valid_corrections = get_valid_corrections(reader.corrections(), reader.indicators())
    return compute_total_revisions(valid_corrections, reader.snapshots())
