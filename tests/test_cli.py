"""End-to-end tests for the command-line interface."""

from __future__ import annotations

from datetime import datetime

import pytest

from tenorbook.cli import STREAMS, main
from tenorbook.plans.publish import read_report
from tenorbook.sources.extracts import TABLES
from tests.rows import (
    make_correction,
    december,
    deposit,
    create_df,
    write_landing_file,
    loan,
    make_indicator_rows,
    write_parquet,
)


@pytest.fixture
def tenorbook(spark, tmp_path, capsys):
    """Provide a CLI runner that returns the exit code and combined stdout and stderr."""

    def run_command(*args) -> tuple[int, str]:
        exit_code = main(["--warehouse", str(tmp_path / "warehouse"), *map(str, args)])
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_csv_import_to_report_end_to_end(tenorbook, tmp_path):
    write_landing_file(tmp_path, "dp", 1, [deposit(15, 1, 1234)])
    write_landing_file(tmp_path, "ln", 1, [loan(15, 1, 567)])
    assert tenorbook("setup") == (0, "")
    assert tenorbook("import", tmp_path)[1].count("|loaded") == 2
    assert tenorbook("run", "2023-12-15") == (0, "2023-12-15: ok\n")

    _, report = tenorbook("report", "2023-12-15")
    assert (
        report.index("green")
        < report.index("Sources of funds")
        < report.index("Uses of funds")
    )
    assert "|OK" in tenorbook("status")[1]
    assert tenorbook("expired") == (0, "")
    assert "/snapshots/_replaced/" in tenorbook("expired", "9999-01-01")[1]


def test_reconcile_detects_single_mismatched_value(
    spark, tenorbook, warehouse, tmp_path
):
    warehouse.snapshots.append(
        create_df(spark, [deposit(15, 1, 1234), loan(15, 1, 567)])
    )
    tenorbook("run", "2023-12-15")
    report_pdf = (
        read_report(warehouse, december(15)).toPandas().assign(process_dt="2023-12-15")
    )
    report_pdf.to_csv(tmp_path / "right.csv", index=False)
    assert tenorbook("reconcile", tmp_path / "right.csv")[0] == 0

    report_pdf.loc[report_pdf.funding_code == "DP01001", "balance"] = 1243
    report_pdf.to_csv(tmp_path / "mistyped.csv", index=False)
    exit_code, output = tenorbook("reconcile", tmp_path / "mistyped.csv")
    (mismatch,) = (
        line.replace(" ", "") for line in output.splitlines() if "differs" in line
    )
    assert exit_code == 1 and "|DP01001|balance|1243.00|1234.00|-9.00|" in mismatch


def test_extracts_to_corrected_dashboard_end_to_end(spark, tenorbook, tmp_path):
    extracts_dir = tmp_path / "extracts"
    requested_at = datetime(2023, 12, 3, 6)
    name_change = {
        "change_id": 1,
        "changed_at": requested_at,
        "funding_name": "Funding",
    }
    tables = {
        "deposit_snapshots": [deposit(1, 1), deposit(2, 1)],
        "loan_snapshots": [loan(1, 1)],
        "funding_indicators": make_indicator_rows(),
        "indicator_changes": [make_indicator_rows()[0] | name_change],
        "snapshot_corrections": [make_correction(1, loan(2, 1))],
        "run_requests": [{"request_id": 1, "requested_at": requested_at}],
    }
    for name, rows in tables.items():
        write_parquet(extracts_dir / f"{name}.parquet", rows, TABLES[name])

    assert tenorbook("setup", "--extracts", extracts_dir) == (0, "")
    assert tenorbook("install-indicators", extracts_dir) == (0, "")
    assert tenorbook("change-indicators", extracts_dir) == (0, "")
    assert tenorbook("load-history", extracts_dir) == (0, "")
    assert "|12.00" in tenorbook("check", "2023-12-01")[1]
    assert (
        "1 of 2 dates"
        in tenorbook("backfill", "2023-12-01", "2023-12-02", "--resumable")[1]
    )
    assert "|one_book|1" in tenorbook("serve", extracts_dir)[1]
    assert "|new   |33" in tenorbook("correct", extracts_dir, "--restate")[1]
    assert "|dp  |agrees|2" in tenorbook("audit")[1]
    assert tenorbook("publish", "2023-12-01", "2023-12-31") == (0, "")
    assert tenorbook("refresh", "2023-12-02") == (0, "")

    published_df = spark.read.parquet(f"{tmp_path}/warehouse/dashboard/funding_report")
    assert published_df.where("funding_name = 'Funding'").count() == 2


@pytest.mark.parametrize("job", STREAMS)
def test_stream_exits_cleanly_on_empty_input(tenorbook, tmp_path, job):
    assert tenorbook("stream", job, tmp_path / "feeds") == (0, "")


def test_failed_run_returns_nonzero_exit_code(tenorbook):
    exit_code, output = tenorbook("run", "2023-12-15")
    assert exit_code == 1 and "no input rows for 2023-12-15" in output
    assert "|FAILED" in tenorbook("status")[1]
