"""Build the daily summary, with one row per date and report line.

The same query plan handles one day or many years. Only :func:`account_sums` processes account
rows: before any join or shuffle, it pre-aggregates them into additive cells, one per date and
account class. All downstream steps operate on those cells, partitioned by calendar month.

The ``per`` parameter lists extra grouping columns, such as branch. Each group is summarized and
validated independently.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorbook.books import BOOKS, BUCKET_CODES, DEPOSITS, LOANS, UNCLASSIFIED
from tenorbook.functions.choices import code_array, first_match, isin_codes
from tenorbook.functions.dates import day_key, month_start, month_to_date, in_dates
from tenorbook.functions.exact import ftp_margin, rounded_ratio, total, to_wide_decimal
from tenorbook.functions.rules import in_book, per_book
from tenorbook.operators.classify import (
    CLASS_KEY,
    filter_run_date,
    filter_month_to_date,
    resolve_codes,
    with_bucket_ids,
    with_class_key,
    with_codes,
)
from tenorbook.operators.scaling import broadcast_if_small
from tenorbook.schemas import MEASURES, SUMMARY_DATA_COLUMNS

OK = "ok"
NO_INPUT = "no_input"
ONE_BOOK = "one_book"
LEFT_UNCLASSIFIED = "unclassified"
NULL_MEASURE = "null_measure"

CELL_KEY = ["process_dt", *CLASS_KEY]
ADDITIVE_MEASURES = {
    "acct_cnt": "count(*)",
    "balance": "sum(balance)",
    "rate_sum": "sum(interest_rate)",
    "rate_count": "count(interest_rate)",
    "ftp_sum": "sum(vof_cof_rate)",
    "ftp_count": "count(vof_cof_rate)",
}

# A month has a few thousand cells regardless of input size, so a few partitions are enough.
MONTH_PARTITIONS = 8

_DAY_KEY = ["month_start", "process_dt"]
_COMPUTED_CODES = DEPOSITS.computed_lines + LOANS.computed_lines
_NO_RULE = "(no rule)"


def account_sums(snapshots: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate snapshots by ``CELL_KEY`` into the sums and counts all measures derive from."""
    agg_exprs = (
        F.expr(f"{expr} AS {name}") for name, expr in ADDITIVE_MEASURES.items()
    )
    return with_class_key(snapshots).groupBy(*per, *CELL_KEY).agg(*agg_exprs)


def build_summary_cells(snapshots: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add bucket and segment codes to :func:`account_sums`. Several cells may share both codes."""
    return with_codes(account_sums(snapshots), indicators)


def repartition_by_month(cells: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Add ``month_start`` and repartition by it, unless the column already exists.

    Every downstream aggregation and window is keyed by month, so this is the last shuffle.
    """
    if "month_start" in cells.columns:
        return cells
    df = cells.withColumn("month_start", month_start())
    if per:
        return df.repartition(*per, "month_start")
    return (
        df.coalesce(1)
        if cells.isLocal()
        else df.repartition(MONTH_PARTITIONS, "month_start")
    )


def daily_totals(cells: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Roll up each cell into three report lines: its bucket, its segment and its book's total."""
    codes = F.array(
        "bucket_code", "segment_code", per_book(lambda book: book.total_code)
    )
    return (
        repartition_by_month(cells, per)
        .withColumn("funding_code", F.explode(codes))
        .groupBy(*per, *_DAY_KEY, "funding_code")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in ADDITIVE_MEASURES))
    )


def mtd_average(per: Sequence[str] = ()) -> Column:
    """Return an expression over :func:`daily_totals` for a line's month-to-date average balance.

    Days on which the line has no balance are excluded rather than counted as zero.
    """
    mtd_window = Window.partitionBy(*per, "month_start", "funding_code").orderBy(
        "process_dt"
    )
    balance_sum = F.sum(to_wide_decimal("balance")).over(mtd_window)
    day_count = F.count("balance").over(mtd_window)
    return rounded_ratio(balance_sum, day_count, 20, 2)


def compute_line_measures(cells: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute the six measures per date for each bucket, segment and book total with accounts."""
    lines = daily_totals(cells, per).select(
        *per,
        *_DAY_KEY,
        "funding_code",
        "balance",
        mtd_average(per).alias("avg_balance_mtd"),
        "acct_cnt",
        rounded_ratio("rate_sum", "rate_count", 12, 6).alias("interest_rate"),
        rounded_ratio("ftp_sum", "ftp_count", 12, 6).alias("vof_cof_rate"),
    )
    return lines.withColumn(
        "margin", ftp_margin("vof_cof_rate", "interest_rate", scale=6)
    )


def zero_fill(lines: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """For each date in ``lines``, add a row of zeros for every computed line with no accounts.

    Only missing lines are filled. Null measures on existing lines are preserved for validation.
    """
    zero_fields = (f"CAST(0 AS {dtype}) AS {name}" for name, dtype in MEASURES.items())
    zeros = f"struct({', '.join(zero_fields)})"
    # Map keys are unique because a date has at most one line per code.
    by_code = (
        f"map_from_entries(collect_list((funding_code, struct({', '.join(MEASURES)}))))"
    )
    return (
        lines.groupBy(*per, *_DAY_KEY)
        .agg(F.expr(by_code).alias("by_code"))
        .select(
            "*",
            F.explode(code_array([*_COMPUTED_CODES, _NO_RULE])).alias("funding_code"),
        )
        .selectExpr(
            "* EXCEPT (by_code)", f"inline(array(nvl(by_code[funding_code], {zeros})))"
        )
    )


def fan_out_totals(lines: DataFrame, indicators: DataFrame) -> DataFrame:
    """Join each line to every indicator that displays it; ``funding_id`` is null if unmatched.

    A book's total maps to three indicators. Indicators without a rule all map to one zero-filled
    placeholder line, so a left join covers the whole dimension.
    """
    code_mappings = [
        *((isin_codes("funding_code", book.totals), book.total_code) for book in BOOKS),
        (isin_codes("funding_code", _COMPUTED_CODES), F.col("funding_code")),
    ]
    indicator_lookup = indicators.filter(F.col("funding_id") != UNCLASSIFIED).select(
        "funding_id",
        F.col("funding_code").alias("shown_as"),
        first_match(code_mappings, _NO_RULE).alias("funding_code"),
    )
    return lines.join(broadcast_if_small(indicator_lookup), "funding_code", "left")


def build_draft_summary(
    cells: DataFrame, indicators: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Summarize every date with data, adding the date's row counts and ``status`` to each row.

    The status identifies the first validation check the date fails: only one book has rows; the
    dimension is missing a bucket used in the month to date, or a line used that day; or a line
    has only nulls for one of its measures.
    """
    day_window = f"OVER (PARTITION BY {', '.join([*per, *_DAY_KEY])})"
    mtd_window = (
        f"OVER (PARTITION BY {', '.join([*per, 'month_start'])} ORDER BY process_dt)"
    )
    deposit_rows, loan_rows = (
        f"max(if(funding_code = '{book.total_code}', acct_cnt, NULL)) {day_window}"
        for book in BOOKS
    )
    missing_line = "funding_id IS NULL AND acct_cnt > 0"
    missing_bucket = f"{missing_line} AND funding_code IN {BUCKET_CODES}"
    has_totals = " AND ".join(
        f"max(shown_as <=> '{book.total_code}') {day_window}" for book in BOOKS
    )
    status = f"""CASE
        WHEN least({deposit_rows}, {loan_rows}) = 0 THEN '{ONE_BOOK}'
        WHEN max({missing_bucket}) {mtd_window} THEN '{LEFT_UNCLASSIFIED}'
        WHEN max({missing_line}) {day_window} OR NOT ({has_totals}) THEN '{LEFT_UNCLASSIFIED}'
        WHEN max(balance IS NULL OR margin IS NULL) {day_window} THEN '{NULL_MEASURE}'
        ELSE '{OK}' END"""
    return fan_out_totals(
        zero_fill(compute_line_measures(cells, per), per), indicators
    ).select(
        "*",
        day_key().alias("day_key"),
        F.expr(deposit_rows).alias("deposit_rows"),
        F.expr(loan_rows).alias("loan_rows"),
        F.expr(status).alias("status"),
    )


def day_status(draft: DataFrame) -> DataFrame:
    """Return each book's row count and the validation status for every date with data."""
    statuses = draft.select(*_DAY_KEY, "deposit_rows", "loan_rows", "status").distinct()
    return statuses.drop("month_start")


def check_readiness(
    snapshots: DataFrame, indicators: DataFrame, days: DataFrame
) -> DataFrame:
    """Return :func:`day_status` for every date with data and every ``process_dt`` in ``days``."""
    statuses = day_status(
        build_draft_summary(build_summary_cells(snapshots, indicators), indicators)
    )
    defaults = {"deposit_rows": 0, "loan_rows": 0, "status": NO_INPUT}
    return statuses.join(days, "process_dt", "full").fillna(defaults)


def passing_rows(draft: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the summary rows for dates that pass validation."""
    is_reportable = (F.col("status") == OK) & F.isnotnull("funding_id")
    return draft.filter(is_reportable).selectExpr(*per, *SUMMARY_DATA_COLUMNS)


def summarize_cells(cells: DataFrame, indicators: DataFrame) -> DataFrame:
    return passing_rows(build_draft_summary(cells, indicators))


def summarize(
    snapshots: DataFrame, indicators: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Summarize every date in ``snapshots`` that passes validation, in a single scan."""
    cells = with_codes(account_sums(snapshots, per), indicators)
    return passing_rows(build_draft_summary(cells, indicators, per), per)


def summarize_days(
    snapshots: DataFrame, indicators: DataFrame, days: Collection[date]
) -> DataFrame:
    """Summarize ``days``, reading only their months since checks and averages never span months."""
    return summarize(
        snapshots.filter(in_dates(month_to_date(days))), indicators
    ).filter(in_dates(days))


def daily_summary(
    snapshots: DataFrame, indicators: DataFrame, run_date: date
) -> DataFrame:
    """Summarize one date from month-to-date data only. The result is empty if validation fails."""
    return summarize_days(snapshots, indicators, [run_date])


def get_populated_lines(
    snapshots: DataFrame, indicators: DataFrame, run_date: date, codes: tuple[str, ...]
) -> DataFrame:
    """Return measures for the ``codes`` that have accounts on the run date, skipping validation."""
    lines = compute_line_measures(
        build_summary_cells(filter_month_to_date(snapshots, run_date), indicators)
    )
    filtered = filter_run_date(lines, run_date).filter(
        F.col("funding_code").isin(*codes)
    )
    resolved = resolve_codes(filtered, indicators, "funding_code", "funding_id")
    return resolved.select("process_dt", "funding_code", "funding_id", *MEASURES)


def count_unclassified(snapshots: DataFrame, indicators: DataFrame) -> DataFrame:
    """Count month-to-date rows whose bucket is missing from the dimension, per date and book."""
    is_unclassified = F.col("bucket_id") == UNCLASSIFIED
    mtd_window = Window.partitionBy(month_start()).orderBy("process_dt")
    return (
        with_bucket_ids(build_summary_cells(snapshots, indicators), indicators)
        .groupBy("process_dt")
        .agg(
            *(
                total("acct_cnt", is_unclassified & in_book(book)).alias(book.name)
                for book in BOOKS
            )
        )
        .select(
            "process_dt",
            F.sum(DEPOSITS.name).over(mtd_window).alias("deposit_rows_mtd"),
            F.sum(LOANS.name).over(mtd_window).alias("loan_rows_mtd"),
        )
        .withColumn(
            "run_blocked", F.col("deposit_rows_mtd") + F.col("loan_rows_mtd") > 0
        )
    )
