"""Customer-level analytics.

The data can be skewed, with one customer holding a large share of all accounts, so rows are always
aggregated per customer before any sort or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorbook.analytics.accounts import ACCOUNT_KEYS, filter_month_end_snapshots
from tenorbook.books import BUSINESS, DEPOSITS, LOANS, Book
from tenorbook.functions.dates import day_bit, days_from_bitmask, month_start
from tenorbook.functions.exact import (
    zero_if_null,
    rounded_ratio,
    safe_divide,
    total,
    to_wide_decimal,
)
from tenorbook.functions.rules import in_book, is_business, segment_text
from tenorbook.operators.scaling import with_running_sums
from tenorbook.sources.scratch import materialize

TOP_CUSTOMERS = 20

# A withdrawal is large if it is at least this amount and at least previous balance / divisor.
LARGE_OUTFLOW = 50_000_000
LARGE_OUTFLOW_DIVISOR = 4

_BOOK_DATE_KEYS = ["book", "process_dt"]


def compute_monthly_positions(snapshots: DataFrame) -> DataFrame:
    """Average each customer's deposits and loans per month, over days with a non-null balance.

    Those days are tracked in a day-of-month bitmask, so a single pass over the accounts yields
    both the distinct day count and the distinct account count.
    """
    account_months = snapshots.groupBy(
        "customer_id", month_start().alias("month_start"), *ACCOUNT_KEYS
    ).agg(
        F.sum(to_wide_decimal("balance")).alias("balance_days"),
        F.bit_or(F.when(F.isnotnull("balance"), day_bit())).alias("days"),
        F.max("day_past_due").alias("day_past_due"),
    )

    def average_balance(book: Book) -> Column:
        day_count = F.bit_count(F.bit_or(F.when(in_book(book), F.col("days"))))
        mean = rounded_ratio(total("balance_days", in_book(book)), day_count, 20, 2)
        return zero_if_null(mean).cast("decimal(20,2)")

    return account_months.groupBy("customer_id", "month_start").agg(
        average_balance(DEPOSITS).alias("avg_deposits"),
        average_balance(LOANS).alias("avg_loans"),
        (average_balance(DEPOSITS) - average_balance(LOANS)).alias("net_funding"),
        F.count_if(in_book(DEPOSITS)).alias("deposit_accounts"),
        F.count_if(in_book(LOANS)).alias("loan_accounts"),
        F.max("day_past_due").alias("max_days_past_due"),
    )


def _get_positive_customer_balances(snapshots: DataFrame) -> DataFrame:
    """Sum balances by book, date and customer, keeping only positive totals."""
    return (
        snapshots.groupBy(*_BOOK_DATE_KEYS, "customer_id")
        .agg(F.count("*").alias("accounts"), F.sum("balance").alias("balance"))
        .filter(F.col("balance") > 0)
    )


def rank_top_customers(snapshots: DataFrame, top_n: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the top depositors and borrowers per date, including ties, with their book share.

    Spark applies the rank limit within each task first, so only each date's top-N candidates are
    shuffled.
    """
    customer_balances = materialize(_get_positive_customer_balances(snapshots))
    rank_window = Window.partitionBy("process_dt", "book").orderBy(F.desc("balance"))
    book_totals = customer_balances.groupBy(_BOOK_DATE_KEYS).agg(
        F.sum("balance").alias("book_balance")
    )
    return (
        customer_balances.withColumn("size_rank", F.rank().over(rank_window))
        .filter(F.col("size_rank") <= top_n)
        .join(book_totals, _BOOK_DATE_KEYS)
        .select(
            *_BOOK_DATE_KEYS,
            "customer_id",
            "size_rank",
            "accounts",
            "balance",
            safe_divide("balance", "book_balance").alias("book_share"),
        )
    )


def compute_concentration(snapshots: DataFrame) -> DataFrame:
    """Compute the Herfindahl index, Gini coefficient and top-customer share at each month end."""
    customer_balances = _get_positive_customer_balances(
        filter_month_end_snapshots(snapshots)
    ).drop("accounts")
    running_sum_inputs = {"place": F.lit(1), "held": F.col("balance")}
    ranked = with_running_sums(
        customer_balances,
        _BOOK_DATE_KEYS,
        ["balance", "customer_id"],
        running_sum_inputs,
    )

    customer_count = F.col("place_total")
    book_balance = F.col("held_total")
    customers_above = customer_count - F.col("place")
    balance_above = book_balance - F.col("held")
    gini_term = to_wide_decimal("balance") * (2 * F.col("place") - customer_count - 1)
    metrics = ranked.groupBy(_BOOK_DATE_KEYS).agg(
        F.count("*").alias("customers"),
        F.sum("balance").alias("balance"),
        F.sum(safe_divide("balance", book_balance) ** 2).alias("hhi"),
        safe_divide(
            F.sum(gini_term), to_wide_decimal(F.sum("balance")) * F.count("*")
        ).alias("gini"),
        safe_divide(
            total("balance", customers_above * 100 < customer_count), F.sum("balance")
        ).alias("top_percent_share"),
        F.count_if(balance_above < F.col("held")).alias("customers_for_half"),
    )
    return metrics.withColumnRenamed("process_dt", "close_dt")


def find_segment_conflicts(snapshots: DataFrame) -> DataFrame:
    """Find customers in both segments on one day, or with a case or spacing variant of 'Business'."""
    is_near_miss = ~is_business() & segment_text().rlike(rf"(?i)\A *{BUSINESS} *\z")
    count_conditions = {
        "business_rows": is_business(),
        "individual_rows": ~is_business(),
        "near_miss_rows": is_near_miss,
    }
    business_day_mask = F.bit_or(F.when(is_business(), day_bit()))
    individual_day_mask = F.bit_or(F.when(~is_business(), day_bit()))
    conflict_dates = F.when(F.col("conflicts") != 0, days_from_bitmask("conflicts"))
    return (
        snapshots.groupBy("customer_id", month_start().alias("month_start"))
        .agg(
            business_day_mask.bitwiseAND(individual_day_mask).alias("conflicts"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        .groupBy("customer_id")
        .agg(
            total(F.bit_count("conflicts")).cast("int").alias("conflict_days"),
            F.min(F.array_min(conflict_dates)).alias("first_conflict_dt"),
            F.max(F.array_max(conflict_dates)).alias("last_conflict_dt"),
            *(F.sum(name).alias(name) for name in count_conditions),
        )
        .filter((F.col("conflict_days") > 0) | (F.col("near_miss_rows") > 0))
    )


def deposit_readings(deposits: DataFrame) -> DataFrame:
    """Return each customer's total deposits for dates with at least one non-null balance."""
    non_null_deposits = deposits.dropna(subset="balance")
    return non_null_deposits.groupBy("customer_id", "process_dt").agg(
        F.sum("balance").alias("balance")
    )


def mark_large_withdrawals(readings: DataFrame) -> DataFrame:
    """Add ``is_alert`` to :func:`deposit_readings`, true for a large drop from the previous balance."""
    customer_window = Window.partitionBy("customer_id").orderBy("process_dt")
    outflow = F.col("outflow")
    meets_relative_threshold = to_wide_decimal(
        outflow
    ) * LARGE_OUTFLOW_DIVISOR >= F.col("previous_balance")
    return (
        readings.withColumn("previous_dt", F.lag("process_dt").over(customer_window))
        .withColumn("previous_balance", F.lag("balance").over(customer_window))
        .withColumn("outflow", F.col("previous_balance") - F.col("balance"))
        .withColumn("is_alert", (outflow >= LARGE_OUTFLOW) & meets_relative_threshold)
    )
