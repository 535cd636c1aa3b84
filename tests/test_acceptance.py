"""Tests for reconciling manual reports against reports computed from each branch's accounts."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tenorbook.queries import quality, sql
from tests.compare import assert_same_rows, get_data_folder, connect_duckdb

MEASURES = ("balance", "avg_balance", "interest_rate", "vof_cof_rate", "margin")
REPORT_COLUMNS_SQL = f"process_dt, funding_code, {', '.join(MEASURES)}"
BRANCH_REPORT_SQL = sql.expand_macros("""
    WITH snapshots AS (
        FROM (${both_books})
        WHERE customer_id IN (SELECT customer_id FROM customer_branches WHERE branch_id = $1)
    )
    FROM (${report_rows})
    """)


def fetch_reports_by_date(connection, from_clause: str, branch_id: int) -> dict:
    reports = defaultdict(dict)
    cursor = connection.execute(
        f"SELECT {REPORT_COLUMNS_SQL} {from_clause}", [branch_id]
    )
    for day, code, *values in cursor.fetchall():
        reports[day] |= {
            (code, measure): value for measure, value in zip(MEASURES, values)
        }
    return reports


def status(reported, computed, computed_report: dict) -> str:
    if computed is None:
        return "unknown_line" if computed_report else "run_failed"
    if reported is None:
        return "not_printed"
    return "match" if reported == computed else "differs"


def compute_expected_rows(connection, branch_id: int) -> list[tuple]:
    rows = []
    computed_reports = fetch_reports_by_date(
        connection, f"FROM ({BRANCH_REPORT_SQL})", branch_id
    )
    manual_reports = fetch_reports_by_date(
        connection, "FROM manual_reports WHERE branch_id = $1", branch_id
    )
    for day, manual_report in manual_reports.items():
        pairs = {
            key: (manual_report.get(key), computed_reports[day].get(key))
            for key in manual_report | computed_reports[day]
        }
        statuses = {
            key: status(*pair, computed_reports[day]) for key, pair in pairs.items()
        }
        accepted = set(statuses.values()) == {"match"}
        for key, pair in pairs.items():
            difference = None if None in pair else pair[1] - pair[0]
            rows.append(
                (branch_id, day, *key, *pair, difference, statuses[key], accepted)
            )
    return rows


@pytest.mark.parametrize("source", ["given", "awkward", "empty"])
def test_reconciles_manual_reports_per_branch(
    spark, awkward_folder, empty_folder, source
):
    folder = {"awkward": awkward_folder, "empty": empty_folder}.get(
        source, get_data_folder("sf0.01")
    )
    with connect_duckdb(folder) as connection:
        branches = connection.sql(
            "SELECT DISTINCT branch_id FROM manual_reports"
        ).fetchall()
        expected = [
            row
            for (branch_id,) in branches
            for row in compute_expected_rows(connection, branch_id)
        ]
    assert_same_rows(quality.reconcile_manual_reports(spark, folder), expected)
