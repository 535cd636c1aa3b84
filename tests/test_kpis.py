"""Tests for dashboard KPIs computed from a sample report."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pytest import approx

from tenorbook import schemas
from tenorbook.operators import kpis
from tenorbook.operators.report import enrich_summary, report_view, filter_dates
from tenorbook.sources.frames import create_calendar_df, create_local_df
from tests.compare import collect_by_key
from tests.rows import FUNDING_IDS, december, create_df

# A sample report for 15 December 2023: balance in millions, customer rate and FTP rate.
SAMPLE = {
    "DP": (7_583_225, "3.92", "6.72"),
    "DP01": (7_583_225, "3.92", "6.72"),
    "DP01001": (72_997, "0.30", "5.00"),
    "DP01002": (234_361, "0.30", "5.11"),
    "DP01003": (3_259_747, "6.41", "7.87"),
    "DP01004": (1_218_689, "6.40", "7.87"),
    "DP02001": (2_965_899, "3.91", "6.70"),
    "DP02002": (4_617_326, "3.92", "6.73"),
    "LN": (6_647_995, "12.08", "13.55"),
    "LN02001": (4_396_948, "12.07", "13.52"),
    "LN02002": (2_251_047, "12.08", "13.56"),
}


def create_summary_df(spark, lines_by_day: dict[int, dict[str, tuple]]):
    rows = [
        {
            "process_dt": december(day),
            "funding_id": FUNDING_IDS[code],
            "balance": balance_millions * 10**6,
            "interest_rate": Decimal(rate),
            "vof_cof_rate": Decimal(ftp_rate),
        }
        for day, lines in lines_by_day.items()
        for code, (balance_millions, rate, ftp_rate) in lines.items()
    ]
    return create_df(spark, rows, schemas.SUMMARY)


@pytest.fixture(scope="module")
def sample(spark, indicators):
    return report_view(create_summary_df(spark, {15: SAMPLE}), indicators)


def test_daily_kpis(sample):
    assert kpis.daily_kpis(sample).first().asDict() == {
        "process_dt": december(15),
        "deposits_bn": approx(7583.225),
        "loans_bn": approx(6647.995),
        "ldr": approx(0.876671, abs=1e-6),
        "ldr_band": "yellow",
        "deposit_rate": Decimal("3.92"),
        "loan_rate": Decimal("12.08"),
        "net_spread": Decimal("8.16"),
        "deposit_margin": Decimal("2.80"),
        "loan_margin": Decimal("1.47"),
        "demand_share": approx(0.009626, abs=1e-6),
        "as_of": "15/12/2023",
    }


def test_shares_by_term_and_segment(sample):
    assert kpis.short_term_share(sample).first()[-2:] == approx(
        (0.621477, 0.429863), abs=1e-6
    )
    shares = collect_by_key(
        kpis.segment_mix(sample), "segment", "deposit_share", "loan_share"
    )
    assert shares["individual"][0] == approx(0.608887, abs=1e-6)
    assert shares["business"][1] == approx(0.661395, abs=1e-6)


def test_tenor_mix_shares_are_relative_to_displayed_buckets(spark, indicators):
    balances = {"LN01001": 1, "LN01002": 7, "LN01003": 0, "LN01004": -5, "LN01009": 92}
    summary_df = create_summary_df(
        spark, {1: {code: (balance, "1", "1") for code, balance in balances.items()}}
    )
    mix_df = kpis.tenor_mix(enrich_summary(summary_df, indicators))
    assert collect_by_key(mix_df, "label", "share_pct") == {
        "Overdue": 13,
        "Savings-backed": 88,
    }


def test_period_kpis_use_ratio_of_sums_and_latest_selected_date(spark, indicators):
    lines_by_day = {
        1: {"DP": (100, "3.004", "5"), "LN": (100, "9", "9")},
        2: {"DP": (900, "4.004", "5"), "LN": (400, "9", "9")},
        20: {"DP": (0, "1", "1"), "LN": (5, "1", "1")},
    }
    report_df = report_view(create_summary_df(spark, lines_by_day), indicators)
    filtered_df = filter_dates(
        report_df, create_calendar_df(spark, december(1), december(10))
    )
    periods = collect_by_key(
        kpis.period_kpis(filtered_df), "period", "ldr", "deposit_rate", "as_of"
    )
    assert periods == dict.fromkeys(("2023-12", "ALL"), (0.5, 3.5, december(2)))
    assert "02/12/2023" in kpis.as_of_caption(filtered_df).first().caption
    ratios = collect_by_key(kpis.daily_kpis(report_df), "process_dt", "ldr", "ldr_band")
    assert ratios[december(20)] == (None, None)


def test_ldr_episodes_span_date_gaps_and_break_peak_ties_by_earliest_date(spark):
    rows = [
        (1, 0.8, "green"),
        (2, None, None),
        (5, 0.8, "green"),
        (6, 0.95, "red"),
        (7, 0.7, "green"),
    ]
    daily_df = create_local_df(
        spark,
        [(december(day), ratio, band) for day, ratio, band in rows],
        "process_dt date, ldr double, ldr_band string",
    )
    assert collect_by_key(
        kpis.ldr_episodes(daily_df), "first_dt", "last_dt", "report_days", "peak_dt"
    ) == {
        december(1): (december(5), 2, december(1)),
        december(6): (december(6), 1, december(6)),
        december(7): (december(7), 1, december(7)),
    }
