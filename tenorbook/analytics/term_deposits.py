"""Term deposit outcomes: early settlement, payout at maturity and rollover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorbook.analytics.accounts import get_first_account_records
from tenorbook.functions.dates import month_start
from tenorbook.functions.exact import safe_divide, total
from tenorbook.operators.classify import classify
from tenorbook.operators.scaling import with_row_number
from tenorbook.sources.scratch import materialize


def find_early_settlements(deposits: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return deposits closed before their original maturity, with their first and last bucket.

    Early settlement often overwrites the maturity date, which moves the account to another bucket.
    """
    mutable_columns = [
        "customer_id",
        "open_date",
        "maturity_date",
        "close_date",
        "funding_id",
    ]
    funded_date = F.when(F.col("balance") > 0, F.col("process_dt"))
    settlements = get_first_account_records(
        deposits,
        *(
            F.max_by(name, "process_dt").alias(f"last_{name}")
            for name in mutable_columns
        ),
        F.max_by("balance", funded_date).alias("settled_amount"),
    ).filter(F.col("last_close_date") < F.col("maturity_date"))

    initial_state = classify(settlements, indicators).drop("segment_code")
    latest_state = initial_state.withColumnsRenamed(
        {"bucket_code": "first_bucket", "maturity_date": "agreed_maturity"}
    ).withColumns({name: F.col(f"last_{name}") for name in mutable_columns})
    is_overwritten = ~F.col("maturity_date").eqNullSafe(F.col("agreed_maturity"))
    return classify(latest_state, indicators).select(
        "account_id",
        "customer_id",
        "agreed_maturity",
        "close_date",
        F.datediff("agreed_maturity", "close_date").alias("days_early"),
        is_overwritten.alias("maturity_overwritten"),
        "first_bucket",
        F.col("bucket_code").alias("last_bucket"),
        "settled_amount",
    )


def get_placements(deposits: DataFrame) -> DataFrame:
    """Return one row per term deposit with its original terms, ``amount`` and ``matured`` flag."""
    closures = deposits.select(
        "account_id", F.col("close_date").alias("maturity_date")
    ).dropna()
    return (
        get_first_account_records(
            deposits, F.greatest(F.max("balance"), F.lit(0)).alias("amount")
        )
        .filter(F.col("maturity_date") > F.col("open_date"))
        .select("account_id", "customer_id", "open_date", "maturity_date", "amount")
        .join(
            closures.distinct().withColumn("matured", F.lit(True)),
            closures.columns,
            "left",
        )
        .fillna({"matured": False})
    )


def _build_deposit_events(placements: DataFrame) -> DataFrame:
    """Explode each deposit into an opening event and, if it matured, a maturity event."""

    def build_event(event_date: Column, is_opening: bool) -> Column:
        return F.struct(
            event_date.alias("event_dt"), F.lit(is_opening).alias("is_opening")
        )

    matured_date = F.when(F.col("matured"), F.col("maturity_date"))
    events = F.inline(
        F.array(build_event(F.col("open_date"), True), build_event(matured_date, False))
    )
    return placements.select("account_id", "customer_id", "amount", events).dropna(
        subset="event_dt"
    )


def compute_rollover_rates(deposits: DataFrame) -> DataFrame:
    """Compute the monthly share of matured funds that customers rolled over on the same day."""
    is_opening = F.col("is_opening")
    return (
        _build_deposit_events(get_placements(deposits))
        .groupBy("customer_id", "event_dt")
        .agg(
            F.count_if(~is_opening).alias("accounts"),
            total("amount", ~is_opening).alias("due"),
            total("amount", is_opening).alias("placed"),
        )
        .filter(F.col("accounts") > 0)
        .groupBy(month_start("event_dt").alias("month_start"))
        .agg(
            F.sum("accounts").alias("matured_accounts"),
            F.sum("due").alias("matured_amount"),
            F.sum(F.least("due", "placed")).alias("rolled_amount"),
        )
        .withColumn("rollover_rate", safe_divide("rolled_amount", "matured_amount"))
    )


def match_renewals(placements: DataFrame) -> DataFrame:
    """Link each deposit to the one it ``renews``.

    For each customer and date, the k-th deposit opened is paired with the k-th that matured.
    """
    group_keys = ["customer_id", "event_dt"]
    is_opening = F.col("is_opening")
    account_id = F.col("account_id")
    return (
        with_row_number(
            _build_deposit_events(placements).drop("amount"),
            [*group_keys, "is_opening"],
            ["account_id"],
            "turn",
        )
        .groupBy(*group_keys, "turn")
        .agg(
            F.max(F.when(is_opening, account_id)).alias("account_id"),
            F.max(F.when(~is_opening, account_id)).alias("renews"),
        )
        .select("account_id", "renews")
        .dropna()
    )


def _find_root_placements(links: DataFrame) -> DataFrame:
    """Find each renewing deposit's root placement and the number of ``renewals`` since it.

    Uses pointer jumping, so a chain of n links takes about log2(n) iterations. Deposits whose
    root is already resolved skip further lookups.
    """
    chains = links.select(
        "account_id",
        F.col("renews").alias("root_account_id"),
        F.lit(1).alias("renewals"),
        F.lit(False).alias("arrived"),
    )
    while not (unresolved := chains.filter(~F.col("arrived"))).isEmpty():
        ancestors = chains.toDF(
            "root_account_id", "next_root", "next_renewals", "next_arrived"
        )
        updated = unresolved.join(ancestors, "root_account_id", "left").select(
            "account_id",
            F.coalesce("next_root", "root_account_id").alias("root_account_id"),
            (F.col("renewals") + F.coalesce("next_renewals", F.lit(0))).alias(
                "renewals"
            ),
            F.coalesce("next_arrived", F.lit(True)).alias("arrived"),
        )
        chains = materialize(chains.filter("arrived").unionByName(updated))
    return chains.drop("arrived")


def build_renewal_chains(deposits: DataFrame) -> DataFrame:
    """Trace every term deposit back through its renewals to the root placement."""
    placements = materialize(get_placements(deposits))
    links = materialize(match_renewals(placements))
    renewed = links.select(
        F.col("renews").alias("account_id"), F.lit(False).alias("is_last")
    )
    root_open_dates = placements.select(
        F.col("account_id").alias("root_account_id"),
        F.col("open_date").alias("chain_open_date"),
    )
    return (
        placements.join(_find_root_placements(links), "account_id", "left")
        .join(renewed, "account_id", "left")
        .fillna({"renewals": 0, "is_last": True})
        .withColumn("root_account_id", F.coalesce("root_account_id", "account_id"))
        .join(root_open_dates, "root_account_id")
        .select(
            "account_id",
            "customer_id",
            "root_account_id",
            "renewals",
            "chain_open_date",
            F.datediff("maturity_date", "chain_open_date").alias("chain_days"),
            "is_last",
        )
    )
