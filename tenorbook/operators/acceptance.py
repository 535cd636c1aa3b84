"""Acceptance check that reconciles each value in the manual reports with account snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorbook.functions.choices import first_match
from tenorbook.functions.dates import month_to_date, in_dates
from tenorbook.operators.report import (
    MEASURE_TYPE,
    DISPLAY_MEASURES,
    unpivot_measures,
    enrich_summary,
)
from tenorbook.operators.scaling import broadcast_if_small, collect_distinct_dates
from tenorbook.operators.summary import summarize
from tenorbook.schemas import MANUAL_REPORTS

MATCH = "match"
WHOLE_BANK_ID = 0
SHEET_KEY = ["branch_id", "process_dt"]

_LINE_KEY = list(MANUAL_REPORTS.key)
_MEASURES = [name for name in MANUAL_REPORTS.names if name not in _LINE_KEY]


def reconcile_sheets(
    sheets: DataFrame,
    snapshots: DataFrame,
    indicators: DataFrame,
    branches: DataFrame | None = None,
) -> DataFrame:
    """Compare each value in each sheet with the value computed from its branch's accounts.

    ``branches`` maps customers to a ``branch_id``; if omitted, sheets cover the whole bank. All
    branches are summarized in one scan of the sheets' months. A value's ``status`` is
    ``run_failed`` if a validation check blocks that branch and date, ``unknown_line`` if the
    computed report has no such code, ``not_printed`` if the sheet omits the value, and otherwise
    ``match`` or ``differs``.
    """
    accounts = snapshots.filter(in_dates(month_to_date(collect_distinct_dates(sheets))))
    if branches is None:
        default_branch = {"branch_id": F.lit(WHOLE_BANK_ID).cast("bigint")}
        accounts = accounts.withColumns(default_branch)
        sheets = sheets.withColumns(default_branch)
    else:
        accounts = accounts.join(broadcast_if_small(branches.dropna()), "customer_id")

    summary = summarize(accounts, indicators, per=["branch_id"])
    matched_summary = summary.join(
        sheets.select(SHEET_KEY).distinct(), SHEET_KEY, "left_semi"
    )
    reports = enrich_summary(matched_summary, indicators).selectExpr(
        *_LINE_KEY, *DISPLAY_MEASURES
    )
    reported = unpivot_measures(sheets.distinct(), _LINE_KEY, _MEASURES, "printed")
    computed = unpivot_measures(reports, _LINE_KEY, _MEASURES, "computed")

    sheet_window = Window.partitionBy(SHEET_KEY)
    statuses = [
        (F.count("computed").over(sheet_window) == 0, "run_failed"),
        (F.isnull("computed"), "unknown_line"),
        (F.isnull("printed"), "not_printed"),
        (F.col("difference") == 0, MATCH),
    ]
    return (
        reported.join(computed, [*_LINE_KEY, "measure"], "full")
        .withColumn(
            "difference", (F.col("computed") - F.col("printed")).cast(MEASURE_TYPE)
        )
        .withColumn("status", first_match(statuses, "differs"))
        .withColumn(
            "sheet_accepted", F.bool_and(F.col("status") == MATCH).over(sheet_window)
        )
    )
