"""Dashboard KPIs computed from the report view.

The measures are aggregates, so each works for one date or any selection of dates: balances are
summed, rates averaged, and ratios are ratios of sums. They read the total lines directly, because
summing leaf lines would count every account twice, once by bucket and once by segment.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorbook.books import DEPOSITS, LOANS, Book
from tenorbook.functions.exact import (
    display_rate,
    rounded_ratio,
    safe_divide,
    total,
    to_wide_decimal,
)
from tenorbook.functions.rules import DEMAND_BUCKET, book_for_code, ldr_band
from tenorbook.sources.frames import create_local_df

BILLION = 1e9
WHOLE_SELECTION = "ALL"
DATE_FORMAT = "dd/MM/yyyy"
UNITS_NOTE = "amounts in whole currency units, rates in percent per year"
SUNDAY = 1

# Term deposit buckets of up to six months. The 1-5 month bucket is also reported separately.
SHORT_TERM_BUCKETS = ("DP01002", "DP01003", "DP01004")
ONE_TO_FIVE_MONTHS = "DP01003"


def _is_line(*codes: str) -> Column:
    return F.col("funding_code").isin(*codes)


def _sum_balance(code: str) -> Column:
    return F.sum(F.when(_is_line(code), to_wide_decimal("balance")))


def _mean_rate(rate_col: str, book: Book) -> Column:
    rates = F.when(_is_line(book.section_code), F.col(rate_col))
    return F.try_divide(F.sum(rates), F.count(rates))


def total_deposits() -> Column:
    """Return the total deposit balance in billions."""
    return _sum_balance(DEPOSITS.section_code).cast("double") / BILLION


def total_loans() -> Column:
    """Return the total loan balance in billions."""
    return _sum_balance(LOANS.section_code).cast("double") / BILLION


def loan_to_deposit() -> Column:
    return safe_divide(
        _sum_balance(LOANS.section_code), _sum_balance(DEPOSITS.section_code)
    )


def demand_share() -> Column:
    return safe_divide(_sum_balance(DEMAND_BUCKET), _sum_balance(DEPOSITS.total_code))


def deposit_rate() -> Column:
    return _mean_rate("interest_rate", DEPOSITS)


def loan_rate() -> Column:
    return _mean_rate("interest_rate", LOANS)


def net_spread() -> Column:
    return loan_rate() - deposit_rate()


def deposit_margin() -> Column:
    return _mean_rate("vof_cof_rate", DEPOSITS) - deposit_rate()


def loan_margin() -> Column:
    return _mean_rate("vof_cof_rate", LOANS) - loan_rate()


def _volume_metrics() -> list[Column]:
    return [total_deposits().alias("deposits_bn"), total_loans().alias("loans_bn")]


def _rate_metrics() -> dict[str, Column]:
    return {
        "deposit_rate": deposit_rate(),
        "loan_rate": loan_rate(),
        "net_spread": net_spread(),
        "deposit_margin": deposit_margin(),
        "loan_margin": loan_margin(),
    }


def daily_kpis(report: DataFrame) -> DataFrame:
    """Compute the headline KPIs for each date."""
    return report.groupBy("process_dt").agg(
        *_volume_metrics(),
        loan_to_deposit().alias("ldr"),
        ldr_band(
            _sum_balance(LOANS.section_code), _sum_balance(DEPOSITS.section_code)
        ).alias("ldr_band"),
        *(display_rate(rate).alias(name) for name, rate in _rate_metrics().items()),
        demand_share().alias("demand_share"),
        F.date_format("process_dt", DATE_FORMAT).alias("as_of"),
    )


def period_kpis(report: DataFrame) -> DataFrame:
    """Compute monthly KPIs plus a grand total row, which is present even for empty input."""
    periods = F.array(F.date_format("process_dt", "yyyy-MM"), F.lit(WHOLE_SELECTION))
    total_placeholder = create_local_df(
        report.sparkSession, [(WHOLE_SELECTION,)], "period string"
    )
    return (
        report.withColumn("period", F.explode(periods))
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.count_distinct("process_dt").cast("int").alias("day_count"),
            *_volume_metrics(),
            loan_to_deposit().alias("ldr"),
            demand_share().alias("demand_share"),
            *(
                rate.cast("double").alias(name)
                for name, rate in _rate_metrics().items()
            ),
            F.max("process_dt").alias("as_of"),
        )
        # An unpartitioned window is safe here: there is only one row per period.
        .withColumn("as_of", F.max("as_of").over(Window.partitionBy()))
    )


def as_of_caption(report: DataFrame) -> DataFrame:
    """Return the latest date with data and a table caption stating that date."""
    latest_date = F.max("process_dt")
    caption = F.concat(
        F.lit("Figures as of "),
        F.date_format(latest_date, DATE_FORMAT),
        F.lit(f"; {UNITS_NOTE}"),
    )
    return report.agg(latest_date.alias("as_of"), caption.alias("caption"))


def kpi_trend(report: DataFrame) -> DataFrame:
    """Compute deposits, loans and net spread for each date."""
    spread = display_rate(net_spread()).alias("net_spread")
    return report.groupBy("process_dt").agg(*_volume_metrics(), spread)


def weekly_trend(report: DataFrame, report_date: date) -> DataFrame:
    """Compute the KPI trend for every Sunday in the full history, plus the report date."""
    is_report_date = F.col("process_dt") == report_date
    weekly_rows = report.filter((F.dayofweek("process_dt") == SUNDAY) | is_report_date)
    return kpi_trend(weekly_rows).withColumn("is_report_date", is_report_date)


def tenor_mix(enriched_summary: DataFrame) -> DataFrame:
    """Compute each rule-assigned bucket's share per date and book, as an integer percentage.

    Only buckets with a positive balance are returned and included in the denominator.
    """
    buckets = enriched_summary.select(
        "process_dt",
        "funding_code",
        book_for_code("funding_code", lambda book: book.rule_buckets).alias("book"),
        F.regexp_replace("funding_name", r"\A[a-z]\. ", "").alias("label"),
        "balance",
    ).filter(F.col("book").isNotNull() & (F.col("balance") > 0))
    book_total = F.sum(to_wide_decimal("balance")).over(
        Window.partitionBy("process_dt", "book")
    )
    share_pct = rounded_ratio(to_wide_decimal("balance") * 100, book_total, 3, 0)
    return buckets.withColumn("share_pct", share_pct.cast("int"))


def segment_mix(enriched_summary: DataFrame) -> DataFrame:
    """Compute each segment's share of both books and its funding surplus (deposits minus loans)."""
    is_business = _is_line(DEPOSITS.business_code, LOANS.business_code)
    date_window = Window.partitionBy("process_dt")
    deposits = F.col("deposit_balance")
    loans = F.col("loan_balance")

    def sum_segment(name: str, in_segment: Column) -> Column:
        return F.struct(
            F.lit(name).alias("segment"),
            total("balance", in_segment & _is_line(*DEPOSITS.segments)).alias(
                "deposit_balance"
            ),
            total("balance", in_segment & _is_line(*LOANS.segments)).alias(
                "loan_balance"
            ),
        )

    segments = F.array(
        sum_segment("business", is_business), sum_segment("individual", ~is_business)
    )
    return (
        enriched_summary.groupBy("process_dt")
        .agg(segments.alias("segments"))
        .select("process_dt", F.inline("segments"))
        .withColumns(
            {
                "deposit_share": safe_divide(
                    deposits, F.sum(deposits).over(date_window)
                ),
                "loan_share": safe_divide(loans, F.sum(loans).over(date_window)),
                "funding_surplus": deposits - loans,
            }
        )
    )


def short_term_share(enriched_summary: DataFrame) -> DataFrame:
    """Compute the share of each date's deposits held in term deposits of up to six months."""
    short_term_balance = total("balance", _is_line(*SHORT_TERM_BUCKETS))
    one_to_five_month_balance = total("balance", _is_line(ONE_TO_FIVE_MONTHS))
    deposits = total("balance", _is_line(DEPOSITS.total_code))
    return enriched_summary.groupBy("process_dt").agg(
        short_term_balance.alias("short_term_balance"),
        deposits.alias("deposit_balance"),
        safe_divide(short_term_balance, deposits).alias("short_term_share"),
        safe_divide(one_to_five_month_balance, deposits).alias(
            "one_to_five_month_share"
        ),
    )


def ldr_episodes(daily_metrics: DataFrame) -> DataFrame:
    """Group consecutive report dates in the same loan-to-deposit ratio band into episodes.

    ``daily_metrics`` is the output of :func:`daily_kpis`. It has one row per date, so the
    unpartitioned window stays small.
    """
    date_window = Window.orderBy("process_dt")
    band_changed = ~F.col("ldr_band").eqNullSafe(F.lag("ldr_band").over(date_window))
    return (
        daily_metrics.filter(F.col("ldr").isNotNull())
        .withColumn("band_changed", band_changed)
        .withColumn("episode", F.count_if("band_changed").over(date_window))
        .groupBy("episode")
        .agg(
            F.min("process_dt").alias("first_dt"),
            F.max("process_dt").alias("last_dt"),
            F.min("ldr_band").alias("ldr_band"),
            F.count("*").cast("int").alias("report_days"),
            F.min("ldr").alias("min_ldr"),
            F.max("ldr").alias("max_ldr"),
            F.min_by("process_dt", F.struct(-F.col("ldr"), "process_dt")).alias(
                "peak_dt"
            ),
        )
        .drop("episode")
    )
