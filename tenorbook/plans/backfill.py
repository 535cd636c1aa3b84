"""Backfill a date range, in a single pass or in resumable steps."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorbook.functions.dates import date_range, month_to_date
from tenorbook.operators.scaling import latest_per_key
from tenorbook.operators.summary import OK
from tenorbook.plans.daily_run import DayOutcome, run_days
from tenorbook.schemas import BACKFILL_PROGRESS
from tenorbook.sources.frames import create_local_df
from tenorbook.sources.warehouse import Warehouse

PROCEDURE = "backfill"


def backfill(
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    snapshots: DataFrame | None = None,
    also: Collection[date] = (),
) -> list[DayOutcome]:
    """Summarize ``start_date`` through ``end_date`` inclusive, plus any dates in ``also``.

    The account rows for those months are re-read in a single scan. Bucket assignments are not
    written back.
    """
    return _recompute(
        warehouse, {*date_range(start_date, end_date), *also}, snapshots, PROCEDURE
    )


def _recompute(
    warehouse: Warehouse,
    days: Collection[date],
    snapshots: DataFrame | None,
    procedure: str,
) -> list[DayOutcome]:
    if snapshots is None:
        warehouse.snapshots.recover()
        snapshots = warehouse.snapshots.read(month_to_date(days))
    return run_days(warehouse, days, snapshots, procedure)


@dataclass(frozen=True)
class ResumableBackfill:
    """A backfill that checkpoints completed dates and skips them on restart.

    A date is checkpointed only after its rows are written, so an interrupted write is overwritten
    by the next attempt. Dates that failed validation are retried, since their input may have been
    fixed. Each attempt is logged under its own procedure name.
    """

    warehouse: Warehouse
    first: date
    last: date
    snapshots: DataFrame | None = None
    also: Collection[date] = ()
    months_per_step: int = 3

    @property
    def name(self) -> str:
        return f"{self.first}..{self.last}"

    def progress(self) -> DataFrame:
        """Return the latest status and attempt number for each date attempted so far."""
        checkpoints = self.warehouse.backfill_progress.read().filter(
            F.col("backfill") == self.name
        )
        return latest_per_key(checkpoints, ["process_dt"], ["attempt"])

    def run(self) -> list[DayOutcome]:
        """Process the dates not completed by an earlier attempt and return their outcomes."""
        checkpoints = self.progress().collect()
        attempt = max((row.attempt for row in checkpoints), default=0) + 1
        completed = {row.process_dt for row in checkpoints if row.status == OK}
        remaining = sorted({*date_range(self.first, self.last), *self.also} - completed)
        outcomes = []
        # Steps align with month boundaries, so no month is read twice.
        for _, days in groupby(remaining, self._step_of):
            outcomes += self.run_step(list(days), attempt)
        return outcomes

    def run_step(self, days: list[date], attempt: int) -> list[DayOutcome]:
        procedure = f"{PROCEDURE}_attempt_{attempt}"
        outcomes = _recompute(self.warehouse, days, self.snapshots, procedure)
        rows = [
            (self.name, outcome.process_dt, attempt, outcome.status)
            for outcome in outcomes
        ]
        progress = create_local_df(self.warehouse.spark, rows, BACKFILL_PROGRESS.ddl)
        self.warehouse.backfill_progress.append(progress.coalesce(1))
        return outcomes

    def _step_of(self, day: date) -> int:
        return (day.year * 12 + day.month - 1) // self.months_per_step
