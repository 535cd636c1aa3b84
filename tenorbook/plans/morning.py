"""The end-to-end morning job, from ingesting landing files to publishing reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorbook.operators.quality import day_profiles, summarize_profiles
from tenorbook.plans.daily_run import run_days
from tenorbook.plans.imports import importing, read_new_lines
from tenorbook.plans.publish import write_reports
from tenorbook.plans.run_log import RunLogger
from tenorbook.sources.digests import Digests
from tenorbook.sources.warehouse import Warehouse

PROCEDURE = "morning_job"


def record_checks(warehouse: Warehouse, control_date: date) -> DataFrame:
    """Run and record data quality checks on both books in full, re-reading only changed days."""
    profiles = Digests(warehouse.snapshots, warehouse.day_profiles, day_profiles)
    profiles.store()
    checks = summarize_profiles(profiles.rows, control_date)
    warehouse.import_checks.append(checks.withColumn("control_dt", F.lit(control_date)))
    return checks


def run_morning(warehouse: Warehouse, landing: str) -> DataFrame:
    """Import new files, validate and summarize each date with new rows, and return the reports.

    A date that is missing a book is logged as failed and reprocessed when that book's file
    arrives. If there are no new files, only a run log entry is written.
    """
    logger = RunLogger(warehouse, PROCEDURE)
    with (
        logger.recording_failure(f"landing folder {landing}"),
        importing(warehouse, read_new_lines(warehouse, landing)) as days,
    ):
        if days:
            record_checks(warehouse, control_date=days[-1])
        outcomes = run_days(warehouse, days)
        reports = write_reports(
            warehouse, [outcome.process_dt for outcome in outcomes if outcome.succeeded]
        )
    logger.record({None: None})
    return reports
