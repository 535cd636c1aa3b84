"""Liquidity analytics: maturity gaps and core deposits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorbook.books import DEPOSITS, LOANS
from tenorbook.functions.choices import first_match, upper_bound_cases
from tenorbook.functions.exact import zero_if_null, safe_divide, total
from tenorbook.functions.rules import in_book

# Maturity ladder: on demand, then the maximum days to maturity per band, then an open-ended band.
ON_DEMAND_BAND = 1
DAYS_LEFT_LIMITS = {2: 0, 3: 7, 4: 30, 5: 90, 6: 180, 7: 365, 8: 1825}
LONGEST_BAND = 9

CORE_DAYS = 90


def compute_liquidity_gaps(snapshots: DataFrame) -> DataFrame:
    """Compute maturing loans minus maturing deposits per band, for each date with both books."""
    band_cases = [
        (in_book(DEPOSITS) & F.isnull("maturity_date"), ON_DEMAND_BAND),
        *upper_bound_cases(F.datediff("maturity_date", "process_dt"), DAYS_LEFT_LIMITS),
    ]
    balances = F.struct(
        total("balance", in_book(DEPOSITS)).alias("deposits"),
        total("balance", in_book(LOANS)).alias("loans"),
    )
    daily_ladders = (
        snapshots.groupBy(
            "process_dt", first_match(band_cases, LONGEST_BAND).alias("band")
        )
        .agg(
            balances.alias("balances"),
            F.bool_or(in_book(DEPOSITS)).alias("has_deposits"),
            F.bool_or(in_book(LOANS)).alias("has_loans"),
        )
        .groupBy("process_dt")
        .agg(
            # collect_list is bounded: a date has at most nine bands.
            F.map_from_entries(F.collect_list(F.struct("band", "balances"))).alias(
                "by_band"
            ),
            (F.bool_or("has_deposits") & F.bool_or("has_loans")).alias("has_both"),
        )
    )
    band_balances = F.try_element_at("by_band", "band")
    deposits = zero_if_null(band_balances["deposits"])
    loans = zero_if_null(band_balances["loans"])
    return (
        daily_ladders.filter("has_both")
        .withColumn(
            "band", F.explode(F.sequence(F.lit(ON_DEMAND_BAND), F.lit(LONGEST_BAND)))
        )
        .select(
            "process_dt",
            "band",
            deposits.alias("deposit_balance"),
            loans.alias("loan_balance"),
            (loans - deposits).alias("gap"),
        )
        .withColumn(
            "cumulative_gap",
            F.sum("gap").over(Window.partitionBy("process_dt").orderBy("band")),
        )
    )


def compute_core_deposits(
    deposits: DataFrame, lookback_days: int = CORE_DAYS
) -> DataFrame:
    """For each date, sum the demand accounts' minimum balances over the last ``lookback_days``."""
    demand_deposits = deposits.filter(
        F.isnull("maturity_date") & F.isnotnull("balance")
    ).select(
        "account_id", "process_dt", F.greatest("balance", F.lit(0)).alias("balance")
    )
    lookback_window = (
        Window.partitionBy("account_id")
        .orderBy(F.unix_date("process_dt"))
        .rangeBetween(1 - lookback_days, Window.currentRow)
    )
    return (
        demand_deposits.withColumn("core", F.min("balance").over(lookback_window))
        .groupBy("process_dt")
        .agg(
            F.count("*").alias("accounts"),
            F.sum("balance").alias("balance"),
            F.sum("core").alias("core_balance"),
        )
        .withColumn("core_share", safe_divide("core_balance", "balance"))
    )
