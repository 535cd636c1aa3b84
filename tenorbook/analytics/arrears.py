"""Loan arrears analytics supporting the report's overdue line."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorbook.analytics.accounts import (
    ACCOUNT_KEYS,
    account_history_window,
    filter_month_end_snapshots,
)
from tenorbook.functions.dates import month_start
from tenorbook.functions.exact import safe_divide, total
from tenorbook.functions.rules import (
    ARREARS_BANDS,
    arrears_band,
    arrears_stage,
    segment_name,
)
from tenorbook.operators.months import filter_months
from tenorbook.sources.frames import create_local_df
from tenorbook.sources.scratch import materialize
from tenorbook.sources.splits import small_splits

EXITED_STATE = "gone"
STATES = (*ARREARS_BANDS, EXITED_STATE)


def compute_arrears_ageing(loans: DataFrame) -> DataFrame:
    """Aggregate the loan book by date, segment and days-past-due band."""
    segment_balance = F.sum("balance").over(Window.partitionBy("process_dt", "segment"))
    return (
        loans.groupBy(
            "process_dt", segment_name().alias("segment"), arrears_band().alias("band")
        )
        .agg(
            F.count("*").alias("accounts"),
            F.count_distinct("customer_id").alias("customers"),
            total("balance").alias("balance"),
        )
        .withColumn("balance_share", safe_divide("balance", segment_balance))
    )


def _select_arrears_months(loans: DataFrame) -> DataFrame:
    """Select the months in which a loan wasn't always current, plus its next month after each.

    These cover every row of an arrears episode and the row that ends it, even after a long gap.
    """
    always_current = F.bool_and((F.col("day_past_due") <= 0).eqNullSafe(True))
    was_current = F.lag("is_current").over(
        Window.partitionBy(ACCOUNT_KEYS[::-1]).orderBy("month_start")
    )
    arrears_months = (
        loans.groupBy(*ACCOUNT_KEYS, month_start().alias("month_start"))
        .agg(always_current.alias("is_current"))
        .withColumn("was_current", was_current)
        .filter("NOT is_current OR NOT was_current")
    )
    with small_splits(loans.sparkSession):
        return materialize(arrears_months.select(*ACCOUNT_KEYS, "month_start"))


def find_arrears_episodes(loans: DataFrame) -> DataFrame:
    """Find each loan's runs of consecutive overdue rows and label them cured, closed or open.

    Uses gaps-and-islands grouping: an episode's rows and the row that ends it are all preceded by
    the same number of non-overdue rows.
    """
    is_overdue = F.col("day_past_due") > 0
    preceding_window = account_history_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_closed = F.max(F.when(~is_overdue, F.isnotnull("close_date")))
    return (
        filter_months(loans, _select_arrears_months(loans))
        .withColumn("spell", F.count_if(~is_overdue).over(preceding_window))
        .groupBy(*ACCOUNT_KEYS, "spell")
        .agg(
            F.min("process_dt").alias("first_dt"),
            F.max(F.when(is_overdue, F.col("process_dt"))).alias("last_dt"),
            F.count_if(is_overdue).alias("overdue_rows"),
            F.max("day_past_due").alias("max_days_past_due"),
            F.max(F.when(is_overdue, F.col("balance"))).alias("max_balance"),
            F.when(is_closed, "closed")
            .when(~is_closed, "cured")
            .otherwise("open")
            .alias("outcome"),
        )
        .filter(F.col("overdue_rows") > 0)
        .drop("book", "spell")
    )


def compute_monthly_transitions(loans: DataFrame) -> DataFrame:
    """Count loans by month-end ``state`` and ``next_state``, which is null at the last month end."""
    state = F.when(F.isnotnull("close_date"), EXITED_STATE).otherwise(arrears_band())
    in_next_close = F.lead("process_dt").over(account_history_window()) == F.col(
        "next_close"
    )
    next_state = F.when(
        in_next_close, F.lead("state").over(account_history_window())
    ).when(F.isnotnull("next_close"), EXITED_STATE)
    return (
        filter_month_end_snapshots(loans)
        .withColumn("state", state)
        .withColumn("next_state", next_state)
        .filter(F.col("state") != EXITED_STATE)
        .groupBy("state", "next_state")
        .agg(F.count("*").alias("loans"))
    )


def project_arrears_states(loans: DataFrame, horizon_months: int = 12) -> DataFrame:
    """Project loan counts per state from the observed monthly roll rates, assuming no new loans.

    Spark aggregates the book to transition counts between six states; only those are collected.
    """
    transition_counts = np.zeros((len(STATES), len(STATES)))
    expected_counts = np.zeros(len(STATES))
    for state, next_state, count in compute_monthly_transitions(loans).collect():
        if next_state is None:
            expected_counts[STATES.index(state)] = count
        else:
            transition_counts[STATES.index(state), STATES.index(next_state)] = count

    # Treat states with no observed outgoing transitions as absorbing.
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_probs = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    rows = []
    for months_ahead in range(horizon_months + 1):
        rows += [
            (months_ahead, *pair) for pair in zip(STATES, expected_counts.tolist())
        ]
        expected_counts = expected_counts @ transition_probs
    schema = "months_ahead int, state string, expected_accounts double"
    return create_local_df(loans.sparkSession, rows, schema)


def stage_readings(loans: DataFrame) -> DataFrame:
    """Return each loan row with its arrears stage."""
    stage = arrears_stage().alias("stage")
    return loans.select(
        "account_id", "process_dt", "customer_id", stage, "day_past_due", "balance"
    )


def mark_worse_stages(readings: DataFrame) -> DataFrame:
    """Add ``is_alert`` to :func:`stage_readings`, true when a loan's stage exceeds its previous one."""
    previous_stage = F.lag("stage", default=0).over(
        Window.partitionBy("account_id").orderBy("process_dt")
    )
    return readings.withColumns(
        {"previous_stage": previous_stage, "is_alert": F.col("stage") > previous_stage}
    )
