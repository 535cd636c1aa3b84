"""Infer the rules that reproduce a manually prepared report from account snapshots.

The report has one row per ``process_dt`` and ``funding_code``, with the reported ``balance``,
``avg_balance``, ``interest_rate``, ``vof_cof_rate`` and ``margin``. Each candidate rule is scored
by the number of reported values it matches exactly, so inference tolerates a few typos. The
snapshots are scanned once, and all candidates are computed from the resulting aggregate.

The ``per`` parameter lists columns that split the accounts and the report into groups, such as
branches, whose rules are inferred independently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorbook.books import BUSINESS, DEPOSITS, Book
from tenorbook.functions.choices import code_index
from tenorbook.functions.dates import month_start, tenor_days
from tenorbook.functions.exact import (
    zero_if_null,
    rounded_ratio,
    total,
    to_wide_decimal,
)
from tenorbook.functions.rules import (
    DEMAND_BUCKET,
    DEPOSIT_TENOR_LIMITS,
    LOAN_PRODUCTS,
    LOAN_TENOR_LIMITS,
    OVERDUE_BUCKET,
    book_for_code,
    bucket_code,
    in_book,
    rule_bucket_no,
)
from tenorbook.operators.classify import with_supplied_bucket
from tenorbook.operators.scaling import broadcast_if_small, earliest_per_key
from tenorbook.sources.scratch import materialize

SEGMENT_COLUMNS = ("account_type", "customer_type")

# Only the order of the tenor buckets is assumed; their limits are inferred.
_TENOR_BUCKETS = [*DEPOSIT_TENOR_LIMITS, *LOAN_TENOR_LIMITS]
_NAMED_BUCKETS = [DEMAND_BUCKET, OVERDUE_BUCKET, *LOAN_PRODUCTS]
_TENOR_LOWER_BOUND = -(10**7)
_DAY_KEY = ["book", "process_dt"]


def _aggregate_rule_inputs(
    snapshots: DataFrame, indicators: DataFrame, per: Sequence[str]
) -> DataFrame:
    """Aggregate snapshots by date and by every attribute that a candidate rule may use.

    ``placed`` is the bucket code when no tenor limit applies: it was assigned manually or is
    determined by the product.
    """
    rule_code = bucket_code(rule_bucket_no())
    named_bucket = F.when(rule_code.isin(_NAMED_BUCKETS), rule_code)
    return (
        with_supplied_bucket(snapshots, indicators)
        .groupBy(
            *per,
            *_DAY_KEY,
            F.coalesce("supplied_code", named_bucket).alias("placed"),
            tenor_days().alias("tenor"),
            *(F.col(name).eqNullSafe(BUSINESS).alias(name) for name in SEGMENT_COLUMNS),
            F.isnull("close_date").alias("is_open"),
        )
        .agg(
            F.sum("balance").alias("held"),
            F.sum("interest_rate").alias("rate_sum"),
            F.count("interest_rate").alias("rate_count"),
            F.sum(to_wide_decimal("balance") * F.col("interest_rate")).alias(
                "interest"
            ),
            F.sum(F.when(F.isnotnull("interest_rate"), F.col("balance"))).alias(
                "rated"
            ),
        )
    )


def _filter_report_lines(
    report: DataFrame, get_codes: Callable[[Book], tuple[str, ...]]
) -> DataFrame:
    return report.withColumn("book", book_for_code("funding_code", get_codes)).dropna(
        subset="book"
    )


def _score_candidates(
    df: DataFrame,
    per: Sequence[str],
    rule: str,
    reported_col: str,
    candidates: Mapping[str, Column],
) -> DataFrame:
    matches = {
        name: value.eqNullSafe(F.col(reported_col))
        for name, value in candidates.items()
    }
    return (
        df.select(
            *per,
            "book",
            reported_col,
            *(is_match.alias(name) for name, is_match in matches.items()),
        )
        .dropna(subset=reported_col)
        .unpivot([*per, "book"], list(matches), "candidate", "hit")
        .groupBy(*per, "book", F.lit(rule).alias("rule"), "candidate")
        .agg(F.count("*").alias("figures"), F.count_if("hit").alias("reproduced"))
    )


def _round_candidates(
    candidates: Mapping[str, Column], places: int
) -> dict[str, Column]:
    return {name: F.round(value, places) for name, value in candidates.items()}


def _score_segment_columns(
    rule_inputs: DataFrame, report: DataFrame, per: Sequence[str]
) -> DataFrame:
    day_key = [*per, *_DAY_KEY]
    balances = rule_inputs.groupBy(day_key).agg(
        *(total("held", F.col(c)).alias(c) for c in SEGMENT_COLUMNS)
    )
    joined = _filter_report_lines(report, lambda book: (book.business_code,)).join(
        balances, day_key, "left"
    )
    return _score_candidates(
        joined, per, "segment_column", "balance", {c: F.col(c) for c in SEGMENT_COLUMNS}
    )


def _score_averaging_rules(
    rule_inputs: DataFrame, report: DataFrame, per: Sequence[str]
) -> list[DataFrame]:
    series_key = [*per, "book"]
    day_key = [*per, *_DAY_KEY]
    daily = rule_inputs.groupBy(day_key).agg(
        F.sum(to_wide_decimal("held")).alias("held"),
        *(
            F.sum(name).alias(name)
            for name in ("rate_sum", "rate_count", "interest", "rated")
        ),
        *(
            total(c, F.col("is_open")).alias(f"open_{c}")
            for c in ("rate_sum", "rate_count")
        ),
    )
    joined = materialize(
        daily.join(
            _filter_report_lines(report, lambda book: (book.total_code,)),
            day_key,
            "full",
        )
    )

    month_window = Window.partitionBy(*series_key, month_start()).orderBy("process_dt")
    date_window = Window.partitionBy(series_key).orderBy(F.unix_date("process_dt"))
    windows = {
        "month_to_date": month_window,
        "year_to_date": Window.partitionBy(*series_key, F.year("process_dt")).orderBy(
            "process_dt"
        ),
        "last_30_days": date_window.rangeBetween(-29, 0),
    }
    averages = {
        name: rounded_ratio(
            F.sum("held").over(window), F.count("held").over(window), 20, 2
        )
        for name, window in windows.items()
    }
    averages["month_to_date_by_calendar_days"] = rounded_ratio(
        F.sum("held").over(month_window), F.dayofmonth("process_dt"), 20, 2
    )
    rates = {
        "all_accounts": rounded_ratio("rate_sum", "rate_count", 12, 6),
        "open_accounts": rounded_ratio("open_rate_sum", "open_rate_count", 12, 6),
        "weighted_by_balance": rounded_ratio("interest", "rated", 30, 6),
    }
    spread = F.col("vof_cof_rate") - F.col("interest_rate")
    margins = {"ftp_minus_customer": spread, "customer_minus_ftp": -spread}
    return [
        _score_candidates(
            joined,
            per,
            "average_balance",
            "avg_balance",
            _round_candidates(averages, places=0),
        ),
        _score_candidates(
            joined,
            per,
            "mean_rate",
            "interest_rate",
            _round_candidates(rates, places=2),
        ),
        _score_candidates(joined, per, "margin", "margin", margins),
    ]


def _infer_bucket_limits(
    rule_inputs: DataFrame, report: DataFrame, per: Sequence[str]
) -> DataFrame:
    """Find the range of upper limits for each tenor bucket that matches the most report dates.

    The total of the first k buckets equals the total balance up to the k-th limit. Each date's
    cumulative sum by bucket is therefore joined to its cumulative sum by tenor, and each match
    counts as a vote for all limits from that tenor up to the next. This avoids a search over
    combinations of limits.
    """
    day_key = [*per, *_DAY_KEY]
    bucket_index = code_index("funding_code", _TENOR_BUCKETS)
    preassigned = rule_inputs.groupBy(
        *day_key, F.col("placed").alias("funding_code")
    ).agg(F.sum("held").alias("placed_balance"))
    tenor_balance = F.col("balance") - zero_if_null("placed_balance")
    reported_totals = materialize(
        _filter_report_lines(
            report.filter(bucket_index >= 0), lambda book: book.buckets
        )
        .join(preassigned, [*day_key, "funding_code"], "left")
        .withColumn(
            "so_far",
            F.sum(tenor_balance).over(
                Window.partitionBy(day_key).orderBy(bucket_index)
            ),
        )
        .select(*day_key, "funding_code", "so_far")
    )

    tenor_window = Window.partitionBy(day_key).orderBy("tenor")
    has_term = F.when(in_book(DEPOSITS), F.col("tenor") > 0).otherwise(
        F.isnotnull("tenor")
    )
    sentinel_rows = reported_totals.select(
        *day_key, F.lit(_TENOR_LOWER_BOUND).alias("tenor")
    )
    tenor_totals = (
        rule_inputs.filter(F.isnull("placed") & has_term)
        .unionByName(sentinel_rows, allowMissingColumns=True)
        .groupBy(*day_key, "tenor")
        .agg(total("held").alias("held"))
        .withColumn("so_far", F.sum("held").over(tenor_window))
        .withColumn("next_tenor", F.lead("tenor").over(tenor_window))
    )

    bucket_key = [*per, "book", "funding_code"]
    limit_window = Window.partitionBy(bucket_key).orderBy("limit_from")
    endpoints = F.posexplode(F.array("tenor", "next_tenor")).alias(
        "is_end", "limit_from"
    )
    ranges = (
        reported_totals.join(tenor_totals, [*day_key, "so_far"])
        .select(*bucket_key, endpoints)
        .dropna()
        .groupBy(*bucket_key, "limit_from")
        .agg(F.sum(1 - 2 * F.col("is_end")).alias("vote_change"))
        .filter(F.col("vote_change") != 0)
        .withColumn("reproduced", F.sum("vote_change").over(limit_window))
        .withColumn("limit_to", F.lead("limit_from").over(limit_window) - 1)
        .withColumn("shortfall", -F.col("reproduced"))
    )
    best_ranges = earliest_per_key(ranges, bucket_key, ["shortfall", "limit_from"])
    return (
        reported_totals.groupBy(bucket_key)
        .agg(F.count("*").alias("figures"))
        .join(best_ranges, bucket_key, "left")
        .select(
            *per,
            "book",
            F.concat(F.lit("limit_of_"), "funding_code").alias("rule"),
            F.lit("original_tenor").alias("candidate"),
            F.nullif("limit_from", F.lit(_TENOR_LOWER_BOUND)).alias("limit_from"),
            "limit_to",
            "figures",
            zero_if_null("reproduced").alias("reproduced"),
        )
    )


def infer_rules(
    snapshots: DataFrame,
    indicators: DataFrame,
    report: DataFrame,
    per: Sequence[str] = (),
) -> DataFrame:
    """Score candidate rules against the report, returning one row per book, rule and candidate.

    ``figures`` counts the reported values and ``reproduced`` counts those the candidate matches.
    ``is_best`` flags the top-scoring candidates for each rule. For a bucket's upper tenor limit,
    all values from ``limit_from`` through ``limit_to`` score equally; null means unbounded.
    """
    rule_inputs = materialize(_aggregate_rule_inputs(snapshots, indicators, per))
    report = materialize(report)
    score_dfs = [
        _infer_bucket_limits(rule_inputs, report, per),
        _score_segment_columns(rule_inputs, report, per),
        *_score_averaging_rules(rule_inputs, report, per),
    ]
    scores = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), score_dfs
    )
    match_count = F.col("reproduced")
    max_match_count = F.max(match_count).over(Window.partitionBy(*per, "book", "rule"))
    return scores.withColumn(
        "is_best", (match_count == max_match_count) & (match_count > 0)
    )


def infer_branch_rules(
    sheets: DataFrame, snapshots: DataFrame, indicators: DataFrame, branches: DataFrame
) -> DataFrame:
    """Run :func:`infer_rules` per ``branch_id``, using its sheets and its customers' accounts.

    Funding codes are trimmed and uppercased, then report lines are deduplicated. Customers
    without a branch are excluded.
    """
    accounts = snapshots.join(broadcast_if_small(branches.dropna()), "customer_id")
    report_lines = sheets.withColumn(
        "funding_code", F.upper(F.trim("funding_code"))
    ).distinct()
    return infer_rules(accounts, indicators, report_lines, per=["branch_id"])
