"""Merge corrections into the snapshots table and restate the affected summary dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tenorbook.functions.dates import rest_of_month
from tenorbook.operators.corrections import (
    apply_corrections,
    get_effective_corrections,
    get_new_ledger_entries,
    refused_corrections,
    get_valid_corrections,
    get_latest_corrections,
)
from tenorbook.operators.report import flag_restatements
from tenorbook.operators.scaling import collect_distinct_dates
from tenorbook.plans.daily_run import run_days
from tenorbook.schemas import SNAPSHOT_KEY
from tenorbook.sources.scratch import materialize, scratch_scope
from tenorbook.sources.warehouse import Warehouse

PROCEDURE = "restatement"


def merge_corrections(warehouse: Warehouse, corrections: DataFrame) -> list[date]:
    """Apply the latest valid correction for each key and return the affected dates.

    Only those dates are read and rewritten. Invalid corrections are quarantined with a reason.
    Corrections are written to a ledger first, and the latest ledger entry for each key is applied,
    so a late-arriving older correction never overwrites a newer one.
    """
    table = warehouse.snapshots
    ledger = warehouse.correction_ledger
    indicators = warehouse.indicators.read()
    table.recover()
    warehouse.refused_corrections.append_missing(
        refused_corrections(corrections, indicators)
    )
    with scratch_scope():
        latest = materialize(
            get_latest_corrections(get_valid_corrections(corrections, indicators))
        )
        if days := collect_distinct_dates(latest):
            existing = table.read(days)
            ledger.append(get_new_ledger_entries(latest, ledger.read(days), existing))
            entries = ledger.read(days).join(latest, SNAPSHOT_KEY, "left_semi")
            effective = get_effective_corrections(entries, existing)
            table.replace_days(apply_corrections(existing, effective), days)
    return days


def restate(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Merge corrections and recompute the summary for every affected date.

    This covers each corrected date and, because of the month-to-date average, later dates in the
    same month that have snapshots. Returns the rewritten rows flagged 'new', 'changed' or 'same'.
    """
    corrected = merge_corrections(warehouse, corrections)
    affected = {
        *corrected,
        *collect_distinct_dates(warehouse.snapshots.read(rest_of_month(corrected))),
    }
    warehouse.summary.recover()
    previous_summary = materialize(warehouse.summary.read(affected))
    outcomes = run_days(warehouse, affected, procedure=PROCEDURE)
    rewritten = [outcome.process_dt for outcome in outcomes if outcome.succeeded]
    return flag_restatements(warehouse.summary.read(rewritten), previous_summary)
