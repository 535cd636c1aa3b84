"""Handle late-arriving, corrected and deleted snapshot rows.

Corrections affect only a few dates in a long history. Those dates are collected first, so that
snapshots can be filtered to them before joining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorbook.books import BOOK_NAMES, LOANS, UNCLASSIFIED
from tenorbook.functions.choices import first_match
from tenorbook.functions.dates import in_dates
from tenorbook.functions.exact import zero_if_null, total
from tenorbook.functions.rules import in_book
from tenorbook.operators.scaling import (
    broadcast_if_small,
    collect_distinct_dates,
    latest_per_key,
)
from tenorbook.operators.summary import build_summary_cells
from tenorbook.schemas import SNAPSHOTS, SNAPSHOT_KEY

UPSERT = "upsert"
DELETE = "delete"
ARRIVAL_ORDER = ["received_at", "correction_id"]
VALUE_COLUMNS = [name for name in SNAPSHOTS.names if name not in SNAPSHOT_KEY]


def is_delete() -> Column:
    return F.col("change_kind").eqNullSafe(DELETE)


def validate_corrections(corrections: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add ``reason`` to each correction: its first validation error, or null if it is valid."""
    known_ids = indicators.select("funding_id", F.lit(True).alias("id_known"))

    def is_null_or_not_in(name: str, *allowed: str) -> Column:
        return F.isnull(name) | ~F.col(name).isin(*allowed)

    checks = [
        (is_null_or_not_in("book", *BOOK_NAMES), "unknown_book"),
        (F.isnull("process_dt") | F.isnull("account_id"), "missing_key"),
        (is_null_or_not_in("change_kind", UPSERT, DELETE), "unknown_kind"),
        (~is_delete() & F.isnull("customer_id"), "missing_customer"),
        (
            ~is_delete() & F.isnotnull("funding_id") & F.isnull("id_known"),
            "unknown_funding_id",
        ),
    ]
    joined = corrections.join(broadcast_if_small(known_ids), "funding_id", "left")
    return joined.select(*corrections.columns, first_match(checks).alias("reason"))


def get_valid_corrections(corrections: DataFrame, indicators: DataFrame) -> DataFrame:
    return (
        validate_corrections(corrections, indicators)
        .filter(F.isnull("reason"))
        .drop("reason")
    )


def refused_corrections(corrections: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return the distinct corrections that fail validation, each with its ``reason``."""
    return (
        validate_corrections(corrections, indicators)
        .filter(F.isnotnull("reason"))
        .distinct()
    )


def get_latest_corrections(valid_corrections: DataFrame) -> DataFrame:
    """Return the most recently received correction for each key."""
    return latest_per_key(valid_corrections, SNAPSHOT_KEY, ARRIVAL_ORDER)


def _select_stored_ids(stored: DataFrame) -> DataFrame:
    return stored.select(*SNAPSHOT_KEY, F.col("funding_id").alias("stored_id"))


def get_new_ledger_entries(
    latest_corrections: DataFrame, ledger: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the latest corrections not yet in the ledger, each with its key's ``original_id``."""
    original_ids = ledger.groupBy(SNAPSHOT_KEY).agg(
        F.min("original_id").alias("noted_id")
    )
    return (
        latest_corrections.join(ledger, [*SNAPSHOT_KEY, *ARRIVAL_ORDER], "left_anti")
        .join(original_ids, SNAPSHOT_KEY, "left")
        .join(_select_stored_ids(stored), SNAPSHOT_KEY, "left")
        .withColumn(
            "original_id", F.coalesce("noted_id", "stored_id", F.lit(UNCLASSIFIED))
        )
    )


def get_effective_corrections(ledger: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest ledger entry for each key, with its bucket resolved in ``funding_id``.

    An entry without a bucket keeps the stored one, unless a superseded correction set that bucket
    or deleted the row. In that case it falls back to the row's original bucket.
    """
    entry = F.struct(*(name for name in ledger.columns if name not in SNAPSHOT_KEY))
    latest = ledger.groupBy(SNAPSHOT_KEY).agg(
        F.max_by(entry, F.struct(*ARRIVAL_ORDER)).alias("entry"),
        F.collect_set("funding_id").alias("supplied_ids"),
    )
    retained_id = F.when(
        ~F.array_contains("supplied_ids", F.col("stored_id")), F.col("stored_id")
    )
    return (
        latest.join(_select_stored_ids(stored), SNAPSHOT_KEY, "left")
        .select(*SNAPSHOT_KEY, "entry.*", retained_id.alias("own_id"))
        .withColumn("funding_id", F.coalesce("funding_id", "own_id", "original_id"))
    )


def _pack_stored_values(snapshots: DataFrame) -> DataFrame:
    value_cols = (name for name in snapshots.columns if name not in SNAPSHOT_KEY)
    return snapshots.select(*SNAPSHOT_KEY, F.struct(*value_cols).alias("stored"))


def _build_upsert_columns() -> dict[str, Column]:
    """Build the upserted row's columns from the correction and the ``stored`` row, if any."""
    return {name: F.col(name) for name in VALUE_COLUMNS} | {
        "day_past_due": F.when(in_book(LOANS), zero_if_null("day_past_due")),
        "funding_id": F.coalesce(
            "funding_id", "stored.funding_id", F.lit(UNCLASSIFIED)
        ),
    }


def apply_corrections(snapshots: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Apply inserts, updates and deletes to ``snapshots``, preserving any extra columns."""
    upsert_cols = _build_upsert_columns()

    def merge_column(name: str) -> Column:
        if name in SNAPSHOT_KEY:
            return F.col(name)
        stored = F.col(f"stored.{name}")
        return F.when(F.isnull("change_kind"), stored).otherwise(
            upsert_cols.get(name, stored)
        )

    return (
        _pack_stored_values(snapshots)
        .join(latest_corrections, SNAPSHOT_KEY, "full")
        .filter(~is_delete())
        .select(*(merge_column(name).alias(name) for name in snapshots.columns))
    )


def recompute_corrected_cells(
    cells: DataFrame,
    snapshots: DataFrame,
    valid_corrections: DataFrame,
    indicators: DataFrame,
) -> DataFrame:
    """Return the summary ``cells`` with corrections applied, recomputing only affected dates."""
    is_affected = in_dates(collect_distinct_dates(valid_corrections))
    merged = apply_corrections(
        snapshots.filter(is_affected), get_latest_corrections(valid_corrections)
    )
    return cells.filter(~is_affected).unionByName(
        build_summary_cells(merged, indicators)
    )


def build_audit_trail(
    corrections: DataFrame, snapshots: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return each correction's occurrence count, outcome, balance change and arrival delay."""
    correction_counts = corrections.groupBy(corrections.columns).agg(
        F.count("*").alias("copies")
    )
    valid_corrections = get_valid_corrections(corrections, indicators)
    stored = _pack_stored_values(
        snapshots.select(SNAPSHOTS.names).filter(
            in_dates(collect_distinct_dates(valid_corrections))
        )
    )

    row_exists = F.isnotnull("stored")
    new_row = F.struct(
        *(value.alias(name) for name, value in _build_upsert_columns().items())
    )
    outcomes = [
        (is_delete() & row_exists, "deleted"),
        (is_delete(), "not_found"),
        (~row_exists, "inserted"),
        (new_row == F.col("stored"), "unchanged"),
    ]
    balance_after = zero_if_null(F.when(~is_delete(), F.col("balance")))
    effects = (
        get_latest_corrections(valid_corrections)
        .join(stored, SNAPSHOT_KEY, "left")
        .select(
            "correction_id",
            first_match(outcomes, "updated").alias("effect"),
            (balance_after - zero_if_null("stored.balance")).alias("balance_change"),
        )
    )
    unapplied_outcome = F.when(F.isnull("reason"), "superseded").otherwise("refused")
    return (
        validate_corrections(correction_counts, indicators)
        .join(effects, "correction_id", "left")
        .select(
            "correction_id",
            "copies",
            F.coalesce("effect", unapplied_outcome).alias("outcome"),
            zero_if_null("balance_change").alias("balance_change"),
            F.datediff(F.col("received_at").cast("date"), "process_dt").alias(
                "delay_days"
            ),
        )
    )


def compute_total_revisions(
    valid_corrections: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compute each corrected day's book total as of every date on which it received corrections.

    Instead of replaying merges, take each key's last correction per arrival date, compute its
    delta from the key's previous state, and accumulate the deltas.
    """
    stored = snapshots.filter(
        in_dates(collect_distinct_dates(valid_corrections))
    ).select(*SNAPSHOT_KEY, "balance")
    day_key = ["book", "process_dt"]
    initial_totals = stored.groupBy(day_key).agg(
        F.count("*").alias("first_rows"), total("balance").alias("first_balance")
    )

    arrival_order = F.struct(*ARRIVAL_ORDER)
    states = (
        valid_corrections.select(
            *SNAPSHOT_KEY, *ARRIVAL_ORDER, "change_kind", "balance"
        )
        .distinct()
        .groupBy(*SNAPSHOT_KEY, F.col("received_at").cast("date").alias("known_on"))
        .agg(
            F.count("*").alias("corrections"),
            F.max_by((~is_delete()).cast("int"), arrival_order).alias("present"),
            F.max_by(
                zero_if_null(F.when(~is_delete(), F.col("balance"))), arrival_order
            ).alias("amount"),
        )
        .join(_pack_stored_values(stored), SNAPSHOT_KEY, "left")
    )

    def compute_delta(name: str, initial_value: Column) -> Column:
        previous_value = F.lag(name).over(
            Window.partitionBy(SNAPSHOT_KEY).orderBy("known_on")
        )
        return F.col(name) - F.coalesce(previous_value, initial_value)

    deltas = {
        "row_change": compute_delta("present", F.isnotnull("stored").cast("int")),
        "revision": compute_delta("amount", zero_if_null("stored.balance")),
    }
    running_window = Window.partitionBy(day_key).orderBy("known_on")
    return (
        states.withColumns(deltas)
        .groupBy(*day_key, "known_on")
        .agg(*(F.sum(name).alias(name) for name in ("corrections", *deltas)))
        .join(initial_totals, day_key, "left")
        .select(
            *day_key,
            "known_on",
            "corrections",
            (
                zero_if_null("first_rows") + F.sum("row_change").over(running_window)
            ).alias("acct_cnt"),
            (
                zero_if_null("first_balance") + F.sum("revision").over(running_window)
            ).alias("balance"),
            "revision",
        )
    )
