"""Track each daily report's publication delay and whether later corrections made it stale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorbook.functions.choices import first_match
from tenorbook.functions.dates import month_start
from tenorbook.operators.scaling import broadcast_if_small
from tenorbook.operators.summary import OK
from tenorbook.sources.scratch import materialize


def resolve_request_dates(requests: DataFrame) -> DataFrame:
    """Set ``process_dt`` to each request's run date, defaulting to the day before the request."""
    previous_day = F.date_sub(F.col("requested_at").cast("date"), 1)
    return requests.withColumn("process_dt", F.coalesce("run_date", previous_day))


def compute_freshness(
    readiness: DataFrame, requests: DataFrame, valid_corrections: DataFrame
) -> DataFrame:
    """Return the request count, delay, pending corrections and state per date in ``readiness``.

    A pending correction for the report date makes its figures stale. One for an earlier day of
    the same month makes its month-to-date average stale.
    """
    request_stats = (
        resolve_request_dates(requests.distinct())
        .groupBy("process_dt")
        .agg(
            F.count("*").alias("calls"),
            F.min("requested_at").alias("first_call"),
            F.max("requested_at").alias("last_call"),
        )
    )
    is_ready = F.col("status") == OK
    published = materialize(
        readiness.join(request_stats, "process_dt", "left").select(
            "process_dt",
            "calls",
            F.when(is_ready, F.col("first_call")).alias("first_published"),
            F.when(is_ready, F.col("last_call")).alias("last_published"),
        )
    )

    corrections = valid_corrections.select(
        "correction_id", "received_at", F.col("process_dt").alias("corrected_dt")
    ).distinct()
    # Joining on the month limits each correction's fan-out to one month of report dates.
    join_condition = (month_start("corrected_dt") == month_start()) & F.expr(
        "corrected_dt <= process_dt AND (last_published IS NULL OR received_at > last_published)"
    )
    pending_counts = (
        corrections.join(broadcast_if_small(published), join_condition)
        .groupBy("process_dt")
        .agg(
            F.count("*").alias("pending_corrections"),
            F.count_if(F.col("corrected_dt") == F.col("process_dt")).alias(
                "own_corrections"
            ),
        )
    )
    state_rules = [
        (F.col("calls") == 0, "never_run"),
        (F.isnull("last_published"), "failed"),
        (F.col("own_corrections") > 0, "stale_figures"),
        (F.col("pending_corrections") > 0, "stale_average"),
    ]
    delay = F.datediff(F.col("first_published").cast("date"), "process_dt")
    return (
        published.withColumn("delay_days", delay)
        .join(pending_counts, "process_dt", "left")
        .fillna(0, ["calls", "pending_corrections", "own_corrections"])
        .withColumn("state", first_match(state_rules, "fresh"))
    )
