"""Job monitoring queries based on the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenorbook.operators import monitoring
from tenorbook.operators.corrections import get_valid_corrections
from tenorbook.operators.freshness import compute_freshness
from tenorbook.queries.reporting import run_readiness
from tenorbook.sources.extracts import ExtractReader


def operations_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest run's time, status and duration, and the frequency of job failures."""
    return monitoring.operations_status(ExtractReader(spark, sf_dir).run_log())


def run_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every run with its status and duration."""
    return monitoring.get_run_history(ExtractReader(spark, sf_dir).run_log())


def run_reliability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return failure rate and run times per procedure and month, against the one-second target."""
    return monitoring.compute_reliability(ExtractReader(spark, sf_dir).run_log())


def run_error_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group failed runs by the cause in their error message."""
    return monitoring.summarize_errors(ExtractReader(spark, sf_dir).run_log())


def run_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each procedure's outages (consecutive failures) and time to recovery."""
    return monitoring.find_outages(ExtractReader(spark, sf_dir).run_log())


def report_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify dates whose reports are late, missing or stale because of later corrections."""
    reader = ExtractReader(spark, sf_dir)
    valid_corrections = get_valid_corrections(reader.corrections(), reader.indicators())
    return compute_freshness(
        run_readiness(spark, sf_dir), reader.run_requests(), valid_corrections
    )
