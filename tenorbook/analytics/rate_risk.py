"""Sensitivity of net interest income to rate shocks over a one-year horizon."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorbook.books import DEPOSITS, LOANS, Book
from tenorbook.functions.exact import rounded_ratio, total, to_wide_decimal
from tenorbook.functions.rules import in_book

RATE_SHOCKS = (-2, -1, 1, 2)
DAYS_PER_YEAR = 365


def compute_income_sensitivity(
    snapshots: DataFrame, shocks: Sequence[int] = RATE_SHOCKS
) -> DataFrame:
    """Compute the change in interest cost and income per shock, for each date with both books.

    Shocks are in percentage points. Balances stay constant and accounts reprice at maturity. Demand
    deposits reprice immediately; loans without a maturity never do. Rate cuts stop at a floor of 0.
    """
    days_to_maturity = F.datediff("maturity_date", "process_dt")
    days_to_reprice = F.coalesce(
        days_to_maturity, F.when(in_book(DEPOSITS), 0).otherwise(DAYS_PER_YEAR)
    )
    exposed_days = DAYS_PER_YEAR - _clamp(days_to_reprice, DAYS_PER_YEAR)
    is_priced = (F.col("balance") > 0) & F.isnotnull("interest_rate")
    # The effective shock depends only on how far a rate can fall, so pre-aggregate by that.
    max_rate_cut = _clamp(F.col("interest_rate"), max(map(abs, shocks)))
    exposures = snapshots.groupBy("process_dt", "book", max_rate_cut.alias("room")).agg(
        total(to_wide_decimal("balance") * exposed_days, is_priced)
        .cast("decimal(24,0)")
        .alias("exposure")
    )

    def interest_change(book: Book) -> Column:
        effective_shock = F.greatest("shock", -F.col("room"))
        interest = total(F.col("exposure") * effective_shock, in_book(book))
        return rounded_ratio(interest, F.lit(100 * DAYS_PER_YEAR), 24, 2)

    net_change = F.col("loan_income_change") - F.col("deposit_cost_change")
    return (
        exposures.withColumn("shock", F.explode(F.lit(list(shocks))))
        .groupBy("process_dt", "shock")
        .agg(
            interest_change(DEPOSITS).alias("deposit_cost_change"),
            interest_change(LOANS).alias("loan_income_change"),
            (F.bool_or(in_book(DEPOSITS)) & F.bool_or(in_book(LOANS))).alias(
                "has_both"
            ),
        )
        .filter("has_both")
        .drop("has_both")
        .withColumn("net_change", net_change.cast("decimal(24,2)"))
    )


def _clamp(value: Column, upper_bound: int) -> Column:
    return F.least(F.greatest(value, F.lit(0)), F.lit(upper_bound))
