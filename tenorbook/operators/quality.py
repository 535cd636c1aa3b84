"""Data quality checks. Each returns its results; jobs decide which violations are fatal."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorbook.books import BUCKET_CODES, DEPOSITS, LOANS
from tenorbook.errors import ConstraintError
from tenorbook.functions.choices import isin_codes
from tenorbook.functions.exact import display_rate, rounded_ratio, total
from tenorbook.functions.rules import book_for_code, in_book
from tenorbook.operators.months import filter_months, find_months_with_duplicates
from tenorbook.operators.scaling import broadcast_if_small
from tenorbook.schemas import SNAPSHOTS, TableSchemaSpec
from tenorbook.sources.frames import create_books_df

# Columns profiled for nulls after an import. A null maturity date indicates a demand deposit.
PROFILED_COLUMNS = {
    "null_process_dt": "process_dt",
    "null_account_id": "account_id",
    "null_interest_rate": "interest_rate",
    "null_ftp_rate": "vof_cof_rate",
    "null_balance": "balance",
    "null_maturity_date": "maturity_date",
}


def _profile_days(snapshots: DataFrame) -> DataFrame:
    """Compute the statistics used by the checks, per book and date, in a single scan."""
    return snapshots.groupBy("book", "process_dt").agg(
        F.count("*").alias("row_count"),
        F.sum("balance").alias("balance"),
        F.sum("interest_rate").alias("rate_sum"),
        F.count("interest_rate").alias("rate_count"),
        *(
            F.count_if(F.isnull(column)).alias(name)
            for name, column in PROFILED_COLUMNS.items()
        ),
    )


def _aggregate_by_book(profile: DataFrame, *aggs: Column) -> DataFrame:
    padded = profile.unionByName(
        create_books_df(profile.sparkSession), allowMissingColumns=True
    )
    return padded.groupBy("book").agg(*aggs)


def _count_aggs(*names: str) -> list[Column]:
    return [total(name).alias(name) for name in names]


def _coverage_aggs() -> list[Column]:
    day_count = F.count("process_dt").cast("int")
    min_dt = F.min("process_dt")
    max_dt = F.max("process_dt")
    return [
        day_count.alias("day_count"),
        min_dt.alias("first_date"),
        max_dt.alias("last_date"),
        (F.datediff(max_dt, min_dt) + 1 - day_count).alias("missing_days"),
    ]


def _control_total_aggs(condition: Column) -> list[Column]:
    def sum_matching(name: str) -> Column:
        return F.sum(F.when(condition, F.col(name)))

    return [
        total("row_count", condition).alias("control_rows"),
        sum_matching("balance").alias("control_balance"),
        rounded_ratio(sum_matching("rate_sum"), sum_matching("rate_count"), 8, 2).alias(
            "control_rate"
        ),
    ]


def row_counts(snapshots: DataFrame) -> DataFrame:
    """Count the rows in each book, returning 0 for an empty book."""
    return _aggregate_by_book(_profile_days(snapshots), *_count_aggs("row_count"))


def date_coverage(snapshots: DataFrame) -> DataFrame:
    """Return each book's date range and the number of missing dates within it."""
    return _aggregate_by_book(_profile_days(snapshots), *_coverage_aggs())


def null_profile(snapshots: DataFrame) -> DataFrame:
    """Count nulls per book in the columns that the report depends on."""
    return _aggregate_by_book(_profile_days(snapshots), *_count_aggs(*PROFILED_COLUMNS))


def control_totals(snapshots: DataFrame, control_date: date) -> DataFrame:
    """Return each book's row count, balance and mean rate on one date, ignoring classification."""
    date_filter = F.col("process_dt") == control_date
    return _aggregate_by_book(
        _profile_days(snapshots.filter(date_filter)), *_control_total_aggs(date_filter)
    )


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str] = SNAPSHOTS.key
) -> DataFrame:
    """Return duplicate keys with their row count in ``copies``.

    For daily keys, per-key counts are computed only in months with more rows than distinct dates.
    """
    if "process_dt" in key_cols and dict(df.dtypes)["process_dt"] == "date":
        df = filter_months(df, find_months_with_duplicates(df, key_cols))
    return (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def day_profiles(snapshots: DataFrame) -> DataFrame:
    """Build one profile row per book and date, as input to :func:`summarize_profiles`."""
    group_cols = ["book", "process_dt"]
    profile = _profile_days(snapshots)
    duplicates = find_duplicate_keys(snapshots).select(
        *group_cols, F.lit(1).alias("repeated_keys")
    )
    metric_aggs = (
        F.max(name).alias(name) for name in profile.columns if name not in group_cols
    )
    combined = profile.unionByName(duplicates, allowMissingColumns=True)
    return combined.groupBy(group_cols).agg(*metric_aggs, *_count_aggs("repeated_keys"))


def summarize_profiles(profiles: DataFrame, control_date: date) -> DataFrame:
    return _aggregate_by_book(
        profiles,
        *_count_aggs("row_count"),
        *_coverage_aggs(),
        *_count_aggs("repeated_keys", *PROFILED_COLUMNS),
        *_control_total_aggs(F.col("process_dt") == control_date),
    )


def import_checks(snapshots: DataFrame, control_date: date) -> DataFrame:
    """Summarize row counts, date coverage, duplicate keys, nulls and control totals per book."""
    return summarize_profiles(day_profiles(snapshots), control_date)


def input_present(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """Flag whether each book has rows for each ``process_dt`` in ``dates``."""
    flags = {"has_deposits": DEPOSITS, "has_loans": LOANS}
    availability = snapshots.groupBy("process_dt").agg(
        *(F.bool_or(in_book(book)).alias(name) for name, book in flags.items())
    )
    return dates.join(availability, "process_dt", "left").fillna(False, list(flags))


def constraint_violations(df: DataFrame, spec: TableSchemaSpec) -> DataFrame:
    """Count violations per table constraint, as ``rule``, ``column_name`` and ``violations``.

    Columns missing from ``df`` pass if the table has a default for them. Uniqueness checks count
    the rows beyond the first for each key, and nulls are never treated as duplicates.
    """
    input_types = dict(df.dtypes)
    defaulted_cols = {*spec.defaults, *spec.stamped}
    checks = {}
    for name, sql_type in spec.columns.items():
        value = F.col(name) if name in input_types else F.lit(None)
        if name in spec.not_null and (
            name in input_types or name not in defaulted_cols
        ):
            checks["not_null", name] = value.isNull()
        if name in spec.max_length:
            checks["max_length", name] = F.char_length(value) > spec.max_length[name]
        if input_types.get(name, sql_type) != sql_type:
            checks["fits_type", name] = (
                value.isNotNull() & value.try_cast(sql_type).isNull()
            )

    def build_result(rule: str, column: str, count: Column) -> Column:
        return F.struct(
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            count.alias("violations"),
        )

    def agg_to_rows(source: DataFrame, *aggs: Column) -> DataFrame:
        return source.agg(F.array(*aggs).alias("findings")).select(F.inline("findings"))

    results = [
        agg_to_rows(
            df,
            *(build_result(*rule, F.count_if(cond)) for rule, cond in checks.items()),
        )
    ]
    for rule, key_cols in [
        ("primary_key", list(spec.key)),
        *(("unique", [c]) for c in spec.unique),
    ]:
        if key_cols and input_types.keys() >= set(key_cols):
            duplicate_agg = build_result(
                rule, ", ".join(key_cols), total(F.col("copies") - 1)
            )
            results.append(
                agg_to_rows(
                    find_duplicate_keys(df.dropna(subset=key_cols), key_cols),
                    duplicate_agg,
                )
            )
    return reduce(DataFrame.unionByName, results)


def require_valid(df: DataFrame, spec: TableSchemaSpec, table: str) -> None:
    """Raise :class:`ConstraintError` on any not-null, primary key or data type violation."""
    is_fatal = F.col("rule").isin("not_null", "primary_key", "fits_type") & (
        F.col("violations") > 0
    )
    violations = constraint_violations(df, spec).filter(is_fatal).collect()
    if violations:
        details = "; ".join(
            f"{v.rule}({v.column_name}): {v.violations} rows"
            for v in sorted(violations)
        )
        raise ConstraintError(f"rows for {table} break its rules: {details}")


def find_orphan_keys(df: DataFrame, id_col: str, indicators: DataFrame) -> DataFrame:
    """Return non-null ids in ``id_col`` that are missing from the dimension, with row counts."""
    used_ids = df.groupBy(F.col(id_col).alias("missing_id")).agg(
        F.count("*").alias("row_count")
    )
    known_ids = indicators.select(F.col("funding_id").alias("missing_id"))
    return used_ids.dropna().join(
        broadcast_if_small(known_ids), "missing_id", "left_anti"
    )


def build_orphan_report(
    foreign_keys: Mapping[str, tuple[DataFrame, str]], indicators: DataFrame
) -> DataFrame:
    """Run :func:`find_orphan_keys` on a mapping of table name to (DataFrame, id column)."""
    orphan_dfs = (
        find_orphan_keys(df, id_col, indicators).select(
            F.lit(table).alias("source_table"), "*"
        )
        for table, (df, id_col) in foreign_keys.items()
    )
    return reduce(DataFrame.unionByName, orphan_dfs)


def reconcile_summary(enriched_summary: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Reconcile each date's summary against snapshot control totals and its own leaf lines."""
    code = F.col("funding_code")
    is_total = code.isin(DEPOSITS.total_code, LOANS.total_code)
    is_bucket = isin_codes("funding_code", BUCKET_CODES)
    is_segment = code.isin(*DEPOSITS.segments, *LOANS.segments)
    avg_balance_diff = total("avg_balance_mtd", is_bucket) - total(
        "avg_balance_mtd", is_total
    )
    group_cols = ["process_dt", "book"]
    reported = (
        enriched_summary.withColumn(
            "book", book_for_code("funding_code", lambda book: book.computed_lines)
        )
        .groupBy(group_cols)
        .agg(
            display_rate(F.max(F.when(is_total, F.col("interest_rate")))).alias(
                "reported_rate"
            ),
            total("balance", is_bucket).alias("bucket_balance"),
            total("acct_cnt", is_bucket).alias("bucket_accounts"),
            total("balance", is_segment).alias("segment_balance"),
            avg_balance_diff.cast("decimal(22,2)").alias("avg_gap"),
            total("balance", is_total).alias("total_balance"),
        )
    )
    control_balance = F.col("control_balance")
    ties_out = (
        control_balance.eqNullSafe(F.col("total_balance"))
        & control_balance.eqNullSafe(F.col("bucket_balance"))
        & control_balance.eqNullSafe(F.col("segment_balance"))
        & (F.col("bucket_accounts") == F.col("control_rows"))
    )
    controls = (
        _profile_days(snapshots)
        .groupBy(group_cols)
        .agg(*_control_total_aggs(F.lit(True)))
    )
    return (
        controls.join(reported, group_cols)
        .withColumn("ties_out", ties_out)
        .drop("total_balance")
    )
