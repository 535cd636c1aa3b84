"""Tests for exact arithmetic, date helpers and loan-to-deposit ratio (LDR) bands."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest

from tenorbook import schemas
from tenorbook.errors import format_error
from tenorbook.functions import dates
from tenorbook.functions.exact import exact_mean, ftp_margin, rounded_ratio
from tenorbook.functions.rules import ldr_band
from tenorbook.sources.frames import create_calendar_df, create_local_df
from tests.rows import december, deposit, create_df, run


def round_half_away_from_zero(value: Fraction, scale: int) -> Fraction:
    units = int(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(units if value >= 0 else -units, 10**scale)


@pytest.mark.parametrize("scale", [0, 2, 6])
def test_rounded_ratio_equals_fraction_arithmetic(spark, scale):
    rng = Random(scale)
    pairs = [
        (
            Decimal(rng.randrange(-(10**digits), 10**digits)) / 100,
            rng.choice([-8, 3, 7, 160, 10**12]),
        )
        for digits in (2, 5, 12, 24)
        for _ in range(200)
    ]
    # Include exact ties and the nearest values on either side to catch double-rounding errors.
    pairs += [
        (sign * (5 * 10**11 + Decimal(offset) / 100), 10 ** (12 + scale))
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    df = create_local_df(spark, pairs, "a decimal(26,2), b bigint")
    for a, b, ratio in df.select("*", rounded_ratio("a", "b", 30, scale)).collect():
        assert Fraction(ratio) == round_half_away_from_zero(Fraction(a) / b, scale)


def test_rounded_ratio_is_null_for_zero_divisor_or_null_operand(spark):
    df = create_local_df(spark, [(1, 0), (1, None), (None, 3)], "a bigint, b bigint")
    assert df.select(rounded_ratio("a", "b", 12, 6)).distinct().collect() == [(None,)]


def test_exact_mean_rounds_ties_without_floating_point_error(spark):
    df = create_df(
        spark, [deposit(1, n, rate="3.09" if n == 0 else "3.00") for n in range(160)]
    )
    assert df.agg(exact_mean("interest_rate")).first()[0] == Decimal("3.000563")


def test_margin_rounds_each_rate_before_subtracting(spark):
    rates_df = spark.sql("SELECT 7.500000 AS ftp, 6.275000 AS rate")
    margins = rates_df.select(
        ftp_margin("ftp", "rate", 2), ftp_margin("ftp", "rate", 6)
    ).first()
    assert margins == (Decimal("1.22"), Decimal("1.225"))


def test_durations_count_second_boundaries_and_ignore_daylight_saving(spark):
    cases = [
        ("2023-12-15 06:00:10.900", "2023-12-15 06:00:11.100", 1, 200_000),
        ("2023-12-15 06:00:10.100", "2023-12-15 06:00:10.900", 0, 800_000),
        ("2023-12-15 06:00:11.100", "2023-12-15 06:00:10.900", -1, -200_000),
        ("2023-03-12 01:30:00", "2023-03-12 02:30:00", 3600, 3_600_000_000),
        ("1969-12-31 23:59:59.900", "1970-01-01 00:00:00.100", 1, 200_000),
        ("2023-12-15 06:00:10", None, None, None),
    ]
    log_df = create_df(
        spark, [run(n, *case[:2]) for n, case in enumerate(cases)], schemas.RUN_LOG
    )
    time_cols = ("start_time", "end_time")
    durations_df = log_df.select(
        dates.second_boundaries_between(*time_cols), dates.micros_between(*time_cols)
    )
    assert durations_df.collect() == [case[2:] for case in cases]


def test_ldr_band_is_exact_at_thresholds(spark):
    large_balance = 10**18
    cases = [
        (85 * large_balance // 100 - 1, large_balance, "green"),
        (85, 100, "yellow"),
        (90, 100, "yellow"),
        (9 * large_balance // 10 + 1, large_balance, "red"),
        (-95, -100, "red"),
        (95, -100, "green"),
        (5, 0, None),
        (None, 5, None),
    ]
    df = create_local_df(
        spark, [case[:2] for case in cases], "loans bigint, deposits bigint"
    )
    assert df.select("*", ldr_band("loans", "deposits")).collect() == cases


def test_calendar_range_is_inclusive_and_contiguous(spark):
    calendar_df = create_calendar_df(spark, date(2024, 2, 28), date(2024, 3, 1)).select(
        dates.day_key()
    )
    assert calendar_df.collect() == [(20240228,), (20240229,), (20240301,)]


def test_month_to_date_and_rest_of_month_ranges():
    run_dates = [december(2), date(2024, 2, 28), december(1)]
    assert dates.month_to_date(run_dates)[:3] == [
        december(1),
        december(2),
        date(2024, 2, 1),
    ]
    assert dates.rest_of_month(run_dates)[-3:] == [
        december(31),
        date(2024, 2, 28),
        date(2024, 2, 29),
    ]
    assert (
        len(dates.month_to_date(run_dates)),
        len(dates.rest_of_month(run_dates)),
    ) == (30, 33)


def test_format_error_omits_empty_sections():
    assert format_error("a", "b", "c") == "ERROR: a | DETAIL: b | CONTEXT: c"
    assert format_error("a", "", "c") == "ERROR: a | CONTEXT: c"
    assert format_error("a") == "ERROR: a"
