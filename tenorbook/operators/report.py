"""Report views of the daily summary, and comparisons between reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorbook.books import DEPOSITS, LOANS
from tenorbook.functions.dates import month_start
from tenorbook.operators.classify import filter_run_date
from tenorbook.operators.scaling import broadcast_if_small
from tenorbook.schemas import MEASURES, SUMMARY, SUMMARY_DATA_COLUMNS

MEASURE_TYPE = "decimal(22,2)"

# The view's columns are SQL expressions so they can be reused to define a named view.
DISPLAY_RATES = (
    "CAST(interest_rate AS decimal(8,2)) AS interest_rate",
    "CAST(vof_cof_rate AS decimal(8,2)) AS vof_cof_rate",
    "CAST(round(vof_cof_rate, 2) - round(interest_rate, 2) AS decimal(8,2)) AS margin",
)
BOOK_LABEL = (
    f"if(startswith(upper(trim(funding_code)), '{DEPOSITS.section_code}'), "
    f"'{DEPOSITS.name}', '{LOANS.name}')"
)
"""The book a report line is grouped under on dashboards, including manually added lines."""

TENOR_LEAF_FLAG = (
    "CAST(funding_level = 2 AND substring(funding_code, 3, 2) = '01' AS int)"
)
"""1 for report lines that can be summed by tenor without double-counting accounts."""

VIEW_COLUMNS = (
    "process_dt",
    "funding_id",
    "funding_code",
    "concat(repeat('   ', greatest(funding_level, 0)), funding_name) AS funding_name",
    "funding_level",
    "sort_order",
    "avg_balance_mtd",
    "balance",
    "acct_cnt",
    *DISPLAY_RATES,
    f"{BOOK_LABEL} AS book",
    f"{TENOR_LEAF_FLAG} AS is_tenor_leaf",
)

DISPLAY_MEASURES = (
    "CAST(avg_balance_mtd AS decimal(20,0)) AS avg_balance",
    "balance",
    *DISPLAY_RATES,
)


def enrich_summary(summary: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add each indicator's code, name, level and sort order to the summary."""
    labels = indicators.select(
        "funding_id", "funding_code", "funding_name", "funding_level", "sort_order"
    )
    return summary.join(broadcast_if_small(labels), "funding_id")


def report_view(summary: DataFrame, indicators: DataFrame) -> DataFrame:
    """Build the dashboard dataset for all dates, with indented names and rates to two decimals."""
    return enrich_summary(summary, indicators).selectExpr(*VIEW_COLUMNS)


def report_lines(summary: DataFrame, indicators: DataFrame) -> DataFrame:
    """Build the printable report, with line numbers, for every date in ``summary``."""
    report_window = Window.partitionBy("process_dt").orderBy("sort_order", "funding_id")
    return enrich_summary(summary, indicators).select(
        "process_dt",
        "funding_code",
        F.row_number().over(report_window).alias("report_line"),
        "funding_name",
        *map(F.expr, DISPLAY_MEASURES),
        F.when(F.col("acct_cnt") > 0, F.col("process_dt")).alias("data_date"),
    )


def daily_report(
    summary: DataFrame, indicators: DataFrame, report_date: date
) -> DataFrame:
    """Return the sources and uses of funds for one date, sorted by report line."""
    lines = report_lines(filter_run_date(summary, report_date), indicators).drop(
        "process_dt"
    )
    # A date has one row per indicator, and the window has already put them in one partition.
    return lines.coalesce(1).sortWithinPartitions("report_line")


def filter_dates(view: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Filter ``view`` to the dates in ``dates_df``, such as a subset of the calendar."""
    return view.join(
        broadcast_if_small(dates_df.select("process_dt")), "process_dt", "left_semi"
    )


def summarize_by_date(summary: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return one row per date with its row count and each book's balance and MTD average."""
    code = F.col("funding_code")
    agg_exprs = [
        F.max(F.when(code == book.total_code, F.col(measure))).alias(f"{prefix}_{name}")
        for prefix, book in (("deposit", DEPOSITS), ("loan", LOANS))
        for name, measure in (("balance", "balance"), ("avg_mtd", "avg_balance_mtd"))
    ]
    by_date = enrich_summary(summary, indicators).groupBy("process_dt")
    return by_date.agg(F.count("*").alias("indicator_rows"), *agg_exprs)


def period_changes(enriched: DataFrame) -> DataFrame:
    """Compute each line's change since the previous report, previous month and start of year."""
    balance = F.col("balance")
    rate = F.col("interest_rate")
    line_window = Window.partitionBy("funding_id").orderBy("process_dt")
    previous_dt, previous_balance = (
        F.lag(c).over(line_window) for c in ("process_dt", "balance")
    )
    month_window = Window.partitionBy("funding_id", month_start()).orderBy("process_dt")
    year_window = Window.partitionBy("funding_id", F.year("process_dt")).orderBy(
        "process_dt"
    )
    return enriched.withColumn("previous_balance", previous_balance).select(
        "process_dt",
        "funding_code",
        "balance",
        previous_dt.alias("previous_dt"),
        (balance - F.col("previous_balance")).alias("day_change"),
        (rate - F.lag(rate).over(line_window))
        .cast("decimal(12,6)")
        .alias("rate_change"),
        (balance - F.first("previous_balance").over(month_window)).alias(
            "month_change"
        ),
        (balance - F.first(balance).over(year_window)).alias("year_change"),
    )


def unpivot_measures(
    df: DataFrame, key: list[str], measures: list[str], value_col: str
) -> DataFrame:
    """Unpivot ``measures`` to one row per key and ``measure``, with the value in ``value_col``."""
    cast_df = df.select(
        *key, *(F.col(measure).cast(MEASURE_TYPE) for measure in measures)
    )
    return cast_df.unpivot(key, measures, "measure", value_col)


def reconcile(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare two report views by measure. A value missing from either side is a mismatch."""
    key = ["process_dt", "funding_code"]
    measures = list(MEASURES)
    difference = (F.col("actual") - F.col("expected")).cast(MEASURE_TYPE)
    return (
        unpivot_measures(expected, key, measures, "expected")
        .join(
            unpivot_measures(actual, key, measures, "actual"), [*key, "measure"], "full"
        )
        .withColumns({"difference": difference, "matches": difference.eqNullSafe(0)})
    )


def flag_restatements(after: DataFrame, before: DataFrame) -> DataFrame:
    """Flag each summary row in ``after`` as 'new', 'changed' or 'same' relative to ``before``."""
    key = list(SUMMARY.key)
    previous = before.select(*key, F.struct(*MEASURES).alias("earlier"))
    change = (
        F.when(F.col("earlier").isNull(), "new")
        .when(F.col("earlier") == F.struct(*MEASURES), "same")
        .otherwise("changed")
    )
    return after.join(previous, key, "left").select(
        *SUMMARY_DATA_COLUMNS, change.alias("change")
    )
