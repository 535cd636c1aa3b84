"""Job health metrics derived from the run log. An unknown outcome counts as a failure."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorbook.errors import CONTEXT_PREFIX, DETAIL_PREFIX, ERROR_PREFIX
from tenorbook.functions.dates import (
    micros_between,
    month_start,
    second_boundaries_between,
)
from tenorbook.functions.exact import safe_divide
from tenorbook.operators.scaling import with_running_sums

# Status card colours.
OK_COLOUR = "#0F6E56"
FAILED_COLOUR = "#D03B3B"

TARGET_MICROS = 1_000_000
NO_CAUSE = "(none)"


def is_failed() -> Column:
    return ~F.col("is_successful").eqNullSafe(True)


def run_result() -> Column:
    return F.when(is_failed(), "ERROR").otherwise("OK")


def run_seconds() -> Column:
    return second_boundaries_between("start_time", "end_time")


def _max_over_latest_runs(value: Column) -> Column:
    """Aggregate to the maximum ``value`` among runs tied for the latest start time."""
    return F.max(F.struct("start_time", value.alias("value")))["value"]


def latest_start_time() -> Column:
    return F.max("start_time")


def latest_status() -> Column:
    """Aggregate to 'OK' only if runs exist and all those with the latest start time succeeded."""
    return F.when(~_max_over_latest_runs(is_failed()), "OK").otherwise("FAILED")


def latest_duration() -> Column:
    return second_boundaries_between(
        latest_start_time(), _max_over_latest_runs(F.col("end_time"))
    )


def failure_count() -> Column:
    return F.count_if(is_failed())


def operations_status(run_log: DataFrame) -> DataFrame:
    """Return one row with the latest run's start, status and duration, and run/failure counts."""
    return run_log.agg(
        latest_start_time().alias("latest_start"),
        latest_status().alias("status"),
        F.when(latest_status() == "OK", OK_COLOUR)
        .otherwise(FAILED_COLOUR)
        .alias("colour"),
        latest_duration().alias("latest_seconds"),
        F.count("*").alias("run_count"),
        failure_count().alias("failure_count"),
    )


def daily_status(run_log: DataFrame) -> DataFrame:
    """Aggregate runs, failures and latest status per procedure and day. Supports streaming."""
    return run_log.groupBy(
        "procedure_name", F.col("start_time").cast("date").alias("run_day")
    ).agg(
        F.count("*").alias("runs"),
        failure_count().alias("failures"),
        latest_start_time().alias("latest_start"),
        latest_status().alias("status"),
    )


def merge_daily_status(partial_statuses: DataFrame) -> DataFrame:
    """Merge partial :func:`daily_status` aggregates into the result for the full log."""
    sort_key = F.struct("latest_start", F.col("status") != "OK")
    return partial_statuses.groupBy("procedure_name", "run_day").agg(
        F.sum("runs").alias("runs"),
        F.sum("failures").alias("failures"),
        F.max("latest_start").alias("latest_start"),
        F.max_by("status", sort_key).alias("status"),
    )


def get_run_history(run_log: DataFrame) -> DataFrame:
    """Return every run with its result and duration."""
    return run_log.select(
        "log_id",
        "procedure_name",
        "start_time",
        "end_time",
        run_result().alias("result"),
        run_seconds().alias("seconds"),
    )


def compute_reliability(run_log: DataFrame) -> DataFrame:
    """Compute the failure rate and exact duration percentiles per procedure and month.

    Percentiles are derived from cumulative counts of the distinct durations, which avoids
    collecting all of a group's durations in a single task.
    """
    group_cols = ["procedure_name", "month_start"]
    elapsed = micros_between("start_time", "end_time")
    runs = run_log.select(
        "procedure_name",
        month_start("start_time").alias("month_start"),
        "is_successful",
        F.when(~is_failed() & (elapsed >= 0), elapsed).alias("micros"),
    )
    totals = runs.groupBy(group_cols).agg(
        F.count("*").alias("runs"),
        failure_count().alias("failures"),
        safe_divide(failure_count(), F.count("*")).alias("failure_rate"),
        F.count("micros").alias("timed_runs"),
        F.count_if(F.col("micros") >= TARGET_MICROS).alias("over_target"),
    )
    histogram = runs.dropna(subset="micros").groupBy(*group_cols, "micros").count()
    cumulative = with_running_sums(
        histogram, group_cols, ["micros"], {"reached": F.col("count")}
    )

    def percentile(percent: int) -> Column:
        meets_threshold = F.col("reached") * 100 >= F.col("reached_total") * percent
        return F.min(F.when(meets_threshold, F.col("micros")))

    duration_stats = cumulative.groupBy(group_cols).agg(
        percentile(50).alias("median_micros"),
        percentile(95).alias("p95_micros"),
        F.max("micros").alias("max_micros"),
    )
    return totals.join(duration_stats, group_cols, "left")


def summarize_errors(run_log: DataFrame) -> DataFrame:
    """Group failed runs by error message, masking numbers so recurring errors share a group."""
    suffix_regex = f"(?s)(?:{re.escape(DETAIL_PREFIX)}|{re.escape(CONTEXT_PREFIX)}).*"
    message = F.regexp_replace(
        F.regexp_replace("error_log", rf"\A{ERROR_PREFIX}", ""), suffix_regex, ""
    )
    cause = F.coalesce(F.regexp_replace(message, "[0-9]+", "#"), F.lit(NO_CAUSE))
    return (
        run_log.filter(is_failed())
        .groupBy(cause.alias("cause"))
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("procedure_name").alias("procedures"),
            F.count_if(F.col("error_log").contains(DETAIL_PREFIX)).alias("with_detail"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
    )


def find_outages(run_log: DataFrame) -> DataFrame:
    """Find each procedure's streaks of consecutive failures and their time to recovery.

    Uses gaps-and-islands grouping: the failures in a streak and the success that ends it share
    the same count of prior successes, which serves as the group key for streaks of any length.
    """
    order_cols = ["start_time", "log_id"]
    runs = run_log.select("procedure_name", *order_cols, is_failed().alias("failed"))
    success_flag = (~F.col("failed")).cast("int")
    return (
        with_running_sums(
            runs, ["procedure_name"], order_cols, {"successes": success_flag}
        )
        .groupBy("procedure_name", (F.col("successes") - success_flag).alias("streak"))
        .agg(
            F.min(F.struct(*order_cols)).alias("first"),
            F.count_if("failed").alias("failed_runs"),
            F.min(F.when(~F.col("failed"), F.col("start_time"))).alias("recovered_at"),
        )
        .filter(F.col("failed_runs") > 0)
        .select(
            F.col("first.log_id").alias("first_log_id"),
            "procedure_name",
            F.col("first.start_time").alias("started_at"),
            "failed_runs",
            "recovered_at",
            second_boundaries_between("first.start_time", "recovered_at").alias(
                "outage_seconds"
            ),
        )
    )
