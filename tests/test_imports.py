"""Tests for historical loads, CSV imports and the morning job. All file contents are synthetic."""

from __future__ import annotations

import csv
import gzip
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from tenorbook.books import LOANS
from tenorbook.errors import ConstraintError
from tenorbook.operators.quality import import_checks
from tenorbook.plans import morning
from tenorbook.plans.imports import append_snapshots, import_files, load_whole_files
from tenorbook.sources.folders import Folder
from tenorbook.sources.frames import create_local_df
from tenorbook.sources.landing import (
    list_new_files,
    add_line_numbers,
    read_lines,
    restore_files,
)
from tenorbook.sources.tables import AppendOnlyTable
from tenorbook.streaming.imports import start_import
from tests.compare import assert_same_rows, collect_by_key, list_data_files
from tests.faults import failing
from tests.rows import (
    FUNDING_IDS,
    to_csv_line,
    december,
    deposit,
    create_df,
    write_landing_file,
    loan,
)

LINES_SCHEMA = "book string, file_id bigint, line_no bigint, line_text string"


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing area"


def read_landed_lines(spark, landing):
    lines_df = add_line_numbers(read_lines(Folder(spark, str(landing))))
    return lines_df.select("book", "file_id", "line_no", "line_text")


def fail_validation_result_writes(warehouse):
    return failing(
        AppendOnlyTable,
        "append_missing",
        when=lambda table, _: table is warehouse.file_verdicts,
    )


def test_line_numbers_are_preserved_across_input_splits(spark, landing):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    texts = ["é" * (line_no % 23) for line_no in range(300)] + ["x" * 1500, "last"]
    write_landing_file(landing, "dp", 7, texts, end="\r\n")
    write_landing_file(landing, "ln", 7, ["only"]).with_name("8.csv.gz").write_bytes(
        gzip.compress(b"a\nb")
    )

    expected = [
        ("dp", 7, line_no, text) for line_no, text in enumerate(["header", *texts], 1)
    ]
    expected += [
        ("ln", 7, 1, "header"),
        ("ln", 7, 2, "only"),
        ("ln", 8, 1, "a"),
        ("ln", 8, 2, "b"),
    ]
    assert_same_rows(read_landed_lines(session, landing), expected)


def test_duplicate_or_ambiguous_file_ids_raise(spark, landing):
    original_path = write_landing_file(landing, "dp", 1, ["a"])
    duplicate_path = original_path.with_name("branch-01.csv")
    duplicate_path.write_text("header\nb")
    with pytest.raises(ConstraintError, match="same number"):
        read_landed_lines(spark, landing)
    duplicate_path.rename(original_path.with_name("accounts-2024-02-01.csv"))
    with pytest.raises(SparkRuntimeException, match="accounts-2024-02-01.csv"):
        read_landed_lines(spark, landing)


def test_archived_lines_round_trip_through_multipart_files(spark, landing):
    texts = ["", " padded ", '"a,b",', "carriage\rreturn", "trailing\r", "😀", "\\"]
    lines = [
        ("dp", 3, line_no, texts[line_no % 7])
        for line_no in range(2, 40)
        if line_no != 13
    ]
    archive_df = create_local_df(
        spark, Random(0).sample(lines, len(lines)), LINES_SCHEMA
    )
    restore_files(archive_df, Folder(spark, str(landing)), lines_per_part=10)
    assert len(list(landing.rglob("first_line=*"))) == 5
    assert_same_rows(read_landed_lines(spark, landing), lines)


def test_append_snapshots_applies_defaults_and_skips_existing_keys(spark, warehouse):
    ddl = "process_dt date, account_id int, customer_id int"
    append_snapshots(
        warehouse, LOANS, create_local_df(spark, [(december(1), 1, 5)], ddl)
    )
    overlapping_df = create_local_df(
        spark, [(december(1), 1, 6), (december(1), 2, 7)], ddl
    )
    append_snapshots(warehouse, LOANS, overlapping_df)
    snapshots_df = warehouse.snapshots.read()
    rows = collect_by_key(
        snapshots_df, "account_id", "customer_id", "day_past_due", "funding_id"
    )
    assert rows == {1: (5, 0, -1), 2: (7, 0, -1)}


@pytest.mark.parametrize(
    ("second_row", "complaint"),
    [
        ((1, 0, -1), "primary_key"),
        ((2, None, -1), "not_null"),
        ((2, 0, 99), "funding_id 99"),
    ],
)
def test_constraint_violation_rejects_entire_batch(
    spark, warehouse, second_row, complaint
):
    ddl = "process_dt date, customer_id int, account_id int, day_past_due int, funding_id int"
    batch_df = create_local_df(
        spark, [(december(1), 5, *row) for row in ((1, 0, -1), second_row)], ddl
    )
    with pytest.raises(ConstraintError, match=complaint):
        append_snapshots(warehouse, LOANS, batch_df)
    assert not list_data_files(warehouse.snapshots.folder)


def test_retried_import_loads_or_rejects_each_line_once(spark, warehouse, landing):
    warehouse.snapshots.append(create_df(spark, [deposit(1, 1, 5)]))
    malformed_line = to_csv_line(deposit(1, 3), balance="n/a")
    write_landing_file(
        landing, "dp", 1, [deposit(1, 1), deposit(1, 2, 20), malformed_line, ""]
    )
    write_landing_file(
        landing,
        "dp",
        2,
        [to_csv_line(deposit(1, 2, 99), account_id=" 02"), deposit(2, 3, 30)],
    )

    with fail_validation_result_writes(warehouse):
        import_files(warehouse, landing)
    assert import_files(warehouse, landing) == [december(1), december(2)]

    rows = collect_by_key(
        warehouse.snapshots.read(), "account_id", "balance", "file_id", "line_no"
    )
    assert rows == {1: (5, None, None), 2: (20, 1, 3), 3: (30, 2, 3)}
    rejected = sorted(warehouse.rejected_lines.read().collect())
    assert [(line.file_id, line.line_no, line.reason) for line in rejected] == [
        (1, 2, "key_exists"),
        (1, 4, "bad_value"),
        (1, 5, "field_count"),
        (2, 2, "repeated_key"),
    ]
    assert (rejected[1].line_text, rejected[1].column_name) == (
        malformed_line,
        "balance",
    )
    file_stats = collect_by_key(
        warehouse.file_verdicts.read(), "file_id", "data_lines", "rows_added"
    )
    assert file_stats == {1: (4, 1), 2: (2, 1)}


@pytest.mark.parametrize("load", [import_files, load_whole_files])
def test_validation_handles_very_long_lines(warehouse, landing, load):
    commas = "," * 25_000
    long_lines = [
        to_csv_line(deposit(1, 1)) + commas,
        to_csv_line(deposit(1, 2), account_type=f'a"{commas}"b'),
        to_csv_line(deposit(1, 3, account_type=commas)),
        to_csv_line(deposit(1, 4, account_type='",' * 25_000)),
    ]
    write_landing_file(landing, "dp", 1, long_lines)
    write_landing_file(landing, "dp", 2, [deposit(1, 5)])
    load(warehouse, landing)
    reasons = collect_by_key(warehouse.rejected_lines.read(), "line_no", "reason")
    assert reasons == {
        2: "field_count",
        3: "field_count",
        4: "bad_value",
        5: "bad_value",
    }
    assert collect_by_key(warehouse.snapshots.read(), "account_id", "file_id") == {5: 2}


def test_deleted_rows_are_not_reloaded_from_processed_files(warehouse, landing):
    write_landing_file(landing, "dp", 1, [deposit(1, 1)])
    import_files(warehouse, landing)
    warehouse.snapshots.replace_days(create_df(warehouse.spark, []), [december(1)])
    write_landing_file(landing, "ln", 1, [loan(2, 2)])
    assert import_files(warehouse, landing) == [december(2)]
    assert collect_by_key(warehouse.snapshots.read(), "account_id", "book") == {2: "ln"}


def stream_files(warehouse, landing) -> None:
    start_import(warehouse, landing).awaitTermination()


@pytest.mark.parametrize("load", [import_files, load_whole_files, stream_files])
def test_reused_file_id_with_different_content_is_recorded_as_rejected(
    warehouse, landing, load
):
    original_path = write_landing_file(landing, "dp", 1, [deposit(1, 1, 100)])
    load(warehouse, landing)
    original_path.with_name("copy-1.csv").write_bytes(original_path.read_bytes())
    load(warehouse, landing)
    resent_lines = [to_csv_line(deposit(1, 1, 999)), to_csv_line(deposit(1, 2))]
    original_path.with_name("resent-1.csv").write_text(
        "\n".join(["header", *resent_lines])
    )
    for _ in range(2):
        load(warehouse, landing)

    assert collect_by_key(warehouse.snapshots.read(), "account_id", "balance") == {
        1: 100
    }
    rejected = collect_by_key(warehouse.rejected_lines.read(), "line_text", "reason")
    assert rejected == dict.fromkeys(resent_lines, "reused_number")
    file_stats = collect_by_key(
        warehouse.file_verdicts.read(), "verdict", "data_lines", "rows_added"
    )
    assert file_stats == {"loaded": (1, 1), "reused_number": (2, 0)}
    assert (
        list_new_files(
            Folder(warehouse.spark, str(landing)), warehouse.seen_files.read()
        )
        == []
    )


def test_import_detects_file_overwritten_in_place(warehouse, landing):
    for account in (1, 22):
        write_landing_file(landing, "dp", 1, [deposit(1, account)])
        import_files(warehouse, landing)
    assert collect_by_key(warehouse.rejected_lines.read(), "line_no", "reason") == {
        2: "reused_number"
    }


def test_load_whole_files_matches_sequential_loading(warehouse, landing):
    rng = Random(4)
    file_id_by_account, expected_statuses = {}, {}
    for file_id in range(1, 41):
        accounts = [
            rng.randrange(file_id, file_id + 7) for _ in range(rng.randrange(4))
        ]
        write_landing_file(
            landing, "dp", file_id, [deposit(1, account) for account in accounts]
        )
        if len(set(accounts)) < len(accounts):
            expected_statuses[file_id] = "repeated_key"
        elif file_id_by_account.keys() & accounts:
            expected_statuses[file_id] = "key_exists"
        else:
            expected_statuses[file_id] = "loaded"
            file_id_by_account |= dict.fromkeys(accounts, file_id)

    load_whole_files(warehouse, landing)
    assert (
        collect_by_key(warehouse.file_verdicts.read(), "file_id", "verdict")
        == expected_statuses
    )
    assert (
        collect_by_key(warehouse.snapshots.read(), "account_id", "file_id")
        == file_id_by_account
    )


def test_rejected_file_does_not_block_others_and_failed_load_is_retryable(
    warehouse, landing
):
    write_landing_file(
        landing, "ln", 1, [loan(1, 1, 10), to_csv_line(loan(1, 2), day_past_due="")]
    )
    write_landing_file(landing, "ln", 2, [loan(1, 1, 20), loan(1, 2, 20)])
    with fail_validation_result_writes(warehouse):
        load_whole_files(warehouse, landing)
    load_whole_files(warehouse, landing)

    file_results = collect_by_key(
        warehouse.file_verdicts.read(), "file_id", "verdict", "rows_added"
    )
    assert file_results == {1: ("invalid_lines", 0), 2: ("loaded", 2)}
    rows = collect_by_key(
        warehouse.snapshots.read(), "account_id", "balance", "day_key", "funding_id"
    )
    assert rows == dict.fromkeys((1, 2), (20, 20231201, -1))


def test_morning_job_completes_date_when_missing_book_arrives(warehouse, landing):
    write_landing_file(landing, "dp", 1, [deposit(1, 1, 100), deposit(2, 1, 300)])
    write_landing_file(landing, "ln", 1, [loan(2, 1)])
    with failing(morning, "run_days"):
        morning.run_morning(warehouse, landing)

    def run_and_collect_averages() -> dict:
        report_df = morning.run_morning(warehouse, landing).filter("report_line = 1")
        return collect_by_key(report_df, "process_dt", "avg_balance")

    assert run_and_collect_averages() == {december(2): 200}
    write_landing_file(landing, "ln", 2, [loan(1, 1)])
    assert run_and_collect_averages() == {december(1): 100}

    files_before = list_data_files(warehouse.snapshots.folder) | list_data_files(
        warehouse.summary.folder
    )
    assert run_and_collect_averages() == {}
    assert (
        list_data_files(warehouse.snapshots.folder)
        | list_data_files(warehouse.summary.folder)
        == files_before
    )

    (report_path,) = Path(warehouse.reports.path, "process_dt=2023-12-02").glob("*.csv")
    lines = csv.DictReader(report_path.read_text(encoding="utf-8").splitlines())
    assert [line["funding_code"] for line in lines] == list(FUNDING_IDS)
    runs = sorted(warehouse.run_log.read().dropna(subset="process_dt").collect())
    outcomes = [(run.process_dt.day, run.is_successful) for run in runs]
    assert outcomes == [(1, False), (2, True), (1, True)]
    assert not warehouse.import_checks.read().filter("control_balance = 300").isEmpty()


def test_morning_job_checks_cover_all_snapshots_after_late_arriving_files(
    spark, warehouse, landing
):
    history = [
        make_row(day, 1)
        for day in range(2, 10)
        for make_row in (deposit, loan)
        if day != 5
    ]
    warehouse.snapshots.append(create_df(spark, [*history, deposit(3, 1, None)]))
    for file_id, day in enumerate((10, 1), 1):
        write_landing_file(landing, "dp", file_id, [deposit(day, 1), deposit(day, 2)])
        morning.run_morning(warehouse, landing)
        expected_df = import_checks(warehouse.snapshots.read(), december(day))
        actual_df = warehouse.import_checks.read().filter(f"day(control_dt) = {day}")
        assert_same_rows(actual_df.select(expected_df.columns), expected_df)
        warehouse.snapshots.replace_days(create_df(spark, []), [december(9)])

    checks_by_book = collect_by_key(
        actual_df, "book", "row_count", "day_count", "missing_days", "repeated_keys"
    )
    assert checks_by_book == {"dp": (11, 8, 2, 1), "ln": (6, 6, 1, 0)}
