"""Tests that arrears episodes are detected without sorting months with no arrears activity."""

from __future__ import annotations

from datetime import date

from tenorbook.analytics.arrears import find_arrears_episodes
from tests.compare import assert_same_rows
from tests.rows import create_df, loan
from tests.writes import get_query_plan


def test_finds_episodes_across_gaps_with_semi_join_before_window(spark):
    def snapshot_date(month: int) -> date:
        return date(2023, month, 28)

    days_past_due = {1: 0, 2: 5, 4: 60, 6: 0, 7: 0, 8: -1, 9: 3}
    rows = [
        loan(snapshot_date(month), 1, day_past_due=days)
        for month, days in days_past_due.items()
    ]
    rows += [
        loan(snapshot_date(12), 1, close_date=snapshot_date(12)),
        loan(snapshot_date(2), 2),
        loan(snapshot_date(3), None, day_past_due=1),
    ]
    episodes_df = find_arrears_episodes(create_df(spark, rows))
    assert "LeftSemi" in get_query_plan(episodes_df).rpartition("Window")[2]
    expected = [
        (1, snapshot_date(2), snapshot_date(4), 2, 60, 80, "cured"),
        (1, snapshot_date(9), snapshot_date(9), 1, 3, 80, "closed"),
        (None, snapshot_date(3), snapshot_date(3), 1, 1, 80, "open"),
    ]
    assert_same_rows(episodes_df, expected)
