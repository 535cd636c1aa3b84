"""Account history analytics.

An account has at most one row per date, so the size of a per-account window partition is bounded
by the number of dates, regardless of book size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tenorbook.functions.dates import month_start, in_dates, tenor_days
from tenorbook.functions.exact import zero_if_null, safe_divide, total
from tenorbook.operators.classify import classify
from tenorbook.operators.scaling import broadcast_if_small
from tenorbook.sources.frames import create_local_df
from tenorbook.sources.scratch import materialize

ACCOUNT_KEYS = ["book", "account_id"]
NO_BUCKET = "NONE"
TERM_COLUMNS = [
    "customer_id",
    "account_type",
    "customer_type",
    "interest_rate",
    "open_date",
    "maturity_date",
    "close_date",
]


def account_history_window() -> WindowSpec:
    # Spark's fast prefix sort only covers the first key, so the high-cardinality key goes first.
    return Window.partitionBy("account_id", "book").orderBy("process_dt")


def _book_history_window() -> WindowSpec:
    """Return a per-book window ordered by date, for DataFrames with one row per book and date."""
    return Window.partitionBy("book").orderBy("process_dt")


def get_first_account_records(snapshots: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each account's earliest record, with ``extra_aggs`` computed over all of its rows.

    Columns are aggregated individually rather than as a struct, so Spark can prune those the
    caller doesn't use.
    """
    value_columns = (name for name in snapshots.columns if name not in ACCOUNT_KEYS)
    first_values = (F.min_by(name, "process_dt").alias(name) for name in value_columns)
    return snapshots.groupBy(ACCOUNT_KEYS).agg(*first_values, *extra_aggs)


def filter_month_end_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each book's last snapshot of each month, with ``previous_close`` and ``next_close``.

    The month-end dates (at most two per month) are collected first so the scan skips other dates.
    """
    month_ends = (
        snapshots.groupBy("book", month_start())
        .agg(F.max("process_dt").alias("process_dt"))
        .select(
            "book",
            "process_dt",
            F.lag("process_dt").over(_book_history_window()),
            F.lead("process_dt").over(_book_history_window()),
        )
        .collect()
    )
    schema = "book string, process_dt date, previous_close date, next_close date"
    month_end_lookup = broadcast_if_small(
        create_local_df(snapshots.sparkSession, month_ends, schema)
    )
    is_month_end = in_dates(row.process_dt for row in month_ends)
    return snapshots.filter(is_month_end).join(month_end_lookup, ["book", "process_dt"])


def compute_tenor_distribution(snapshots: DataFrame) -> DataFrame:
    """Compute each book's account distribution by original tenor, including cumulative counts."""
    book_window = Window.partitionBy("book")
    cumulative_accounts = F.sum("accounts").over(book_window.orderBy("tenor_days"))
    return (
        get_first_account_records(snapshots)
        .groupBy("book", tenor_days().alias("tenor_days"))
        .agg(F.count("*").alias("accounts"), total("balance").alias("balance"))
        .dropna(subset="tenor_days")
        .withColumn("cumulative_accounts", cumulative_accounts)
        .withColumn(
            "cumulative_share",
            safe_divide("cumulative_accounts", F.sum("accounts").over(book_window)),
        )
    )


def compute_balance_movement(snapshots: DataFrame) -> DataFrame:
    """Split each book's balance change between dates into entries, exits, increases and decreases.

    Only accounts present on both dates need matching. Entries and exits are derived by subtracting
    those accounts from each date's totals, which avoids an outer join.
    """
    amount = zero_if_null("balance")
    change = F.col("amount") - F.col("amount_before")
    by_last_seen = (
        snapshots.select(
            "book",
            "process_dt",
            amount.alias("amount"),
            F.lag("process_dt").over(account_history_window()).alias("last_seen"),
            F.lag(amount).over(account_history_window()).alias("amount_before"),
        )
        .groupBy("book", "process_dt", "last_seen")
        .agg(
            F.count("*").alias("accounts"),
            F.sum("amount").alias("amount"),
            F.sum("amount_before").alias("amount_before"),
            total(change, change > 0).alias("increases"),
            total(-change, change < 0).alias("decreases"),
        )
    )
    daily_totals = by_last_seen.groupBy("book", "process_dt").agg(
        F.sum("accounts").alias("accounts"),
        F.sum("amount").alias("closing"),
        F.max_by(F.struct(*by_last_seen.columns), "last_seen").alias("most_recent"),
    )

    def previous_value(name: str) -> Column:
        return F.lag(name).over(_book_history_window())

    def retained_total(name: str) -> Column:
        is_retained = F.col("most_recent.last_seen") == previous_value("process_dt")
        return zero_if_null(F.when(is_retained, F.col(f"most_recent.{name}")))

    return daily_totals.select(
        "book",
        "process_dt",
        previous_value("process_dt").alias("previous_dt"),
        previous_value("closing").alias("opening"),
        (F.col("accounts") - retained_total("accounts")).alias("entered_accounts"),
        (F.col("closing") - retained_total("amount")).alias("entered"),
        (previous_value("accounts") - retained_total("accounts")).alias(
            "exited_accounts"
        ),
        (previous_value("closing") - retained_total("amount_before")).alias("exited"),
        retained_total("increases").alias("increases"),
        retained_total("decreases").alias("decreases"),
        "closing",
    ).dropna(subset="previous_dt")


def compute_bucket_transitions(
    snapshots: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Aggregate accounts and balances by bucket transition between consecutive month ends."""
    account_window = account_history_window()
    current_state = F.struct(F.col("bucket_code").alias("code"), "balance")
    absent_state = F.struct(
        F.lit(NO_BUCKET).alias("code"), F.lit(0).cast("bigint").alias("balance")
    )
    in_previous_close = F.lag("process_dt").over(account_window) == F.col(
        "previous_close"
    )
    in_next_close = (
        F.lead("process_dt").over(account_window).eqNullSafe(F.col("next_close"))
    )

    def build_transition(close_dt: Column, source: Column, target: Column) -> Column:
        return F.struct(
            close_dt.alias("close_dt"), source.alias("source"), target.alias("target")
        )

    incoming_transition = build_transition(
        F.when(F.isnotnull("previous_close"), F.col("process_dt")),
        F.when(in_previous_close, F.lag(current_state).over(account_window)).otherwise(
            absent_state
        ),
        current_state,
    )
    exit_transition = build_transition(
        F.when(~in_next_close, F.col("next_close")), current_state, absent_state
    )
    return (
        classify(filter_month_end_snapshots(snapshots), indicators)
        .select("book", F.array(incoming_transition, exit_transition).alias("moves"))
        .select("book", F.inline("moves"))
        .dropna(subset="close_dt")
        .groupBy(
            "book",
            "close_dt",
            F.col("source.code").alias("from_code"),
            F.col("target.code").alias("to_code"),
        )
        .agg(
            F.count("*").alias("accounts"),
            total("source.balance").alias("from_balance"),
            total("target.balance").alias("to_balance"),
        )
    )


def build_terms_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's terms; ``valid_to`` is exclusive."""
    account_window = account_history_window()
    unbounded_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_terms = F.struct(
        *(F.lag(name).over(account_window).alias(name) for name in TERM_COLUMNS)
    )
    period_starts = snapshots.select(
        *ACCOUNT_KEYS,
        "process_dt",
        *TERM_COLUMNS,
        (F.struct(*TERM_COLUMNS) != previous_terms).alias("changed"),
        F.row_number().over(account_window).alias("position"),
        F.lag("process_dt").over(account_window).alias("day_before"),
        F.count("*").over(unbounded_window).alias("account_rows"),
        F.max("process_dt").over(unbounded_window).alias("final_day"),
    ).filter(F.col("changed") | (F.col("position") == 1))

    next_position = F.coalesce(
        F.lead("position").over(account_window), F.col("account_rows") + 1
    )
    return period_starts.select(
        *ACCOUNT_KEYS,
        F.col("process_dt").alias("valid_from"),
        F.lead("process_dt").over(account_window).alias("valid_to"),
        F.coalesce(F.lead("day_before").over(account_window), "final_day").alias(
            "last_seen"
        ),
        (next_position - F.col("position")).alias("row_count"),
        *TERM_COLUMNS,
    )


def find_snapshot_gaps(snapshots: DataFrame) -> DataFrame:
    """Find gaps where an account is missing on dates its book was loaded and later reappears."""
    load_dates = snapshots.select("book", "process_dt").distinct()
    load_dates = materialize(
        load_dates.withColumn("position", F.row_number().over(_book_history_window()))
    )

    def get_date_positions(date_col: str) -> DataFrame:
        return broadcast_if_small(
            load_dates.toDF("book", date_col, f"{date_col}_position")
        )

    candidate_gaps = snapshots.select(
        *ACCOUNT_KEYS,
        F.lag("process_dt").over(account_history_window()).alias("last_seen"),
        F.col("process_dt").alias("next_seen"),
        F.lag("balance").over(account_history_window()).alias("balance_before"),
        F.col("balance").alias("balance_after"),
    ).filter(F.datediff("next_seen", "last_seen") > 1)
    missed_days = (F.col("next_seen_position") - F.col("last_seen_position") - 1).alias(
        "missed_days"
    )
    return (
        candidate_gaps.join(get_date_positions("last_seen"), ["book", "last_seen"])
        .join(get_date_positions("next_seen"), ["book", "next_seen"])
        .select(
            *ACCOUNT_KEYS,
            "last_seen",
            "next_seen",
            missed_days,
            "balance_before",
            "balance_after",
        )
        .filter(F.col("missed_days") > 0)
    )
