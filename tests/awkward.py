"""Small synthetic extracts with many nulls, ties, duplicates and boundary values."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

from tenorbook.operators.dimension import STANDARD_LINES
from tenorbook.sources.extracts import TABLES
from tests.rows import (
    FUNDING_IDS,
    make_correction,
    to_csv_line,
    deposit,
    loan,
    make_indicator_rows,
    run,
    write_parquet,
)

DAYS = [date.fromisoformat(day) for day in """
        2022-12-30 2022-12-31 2023-01-01 2023-02-28 2023-07-15 2023-07-19 2023-07-20 2023-07-21
        2023-09-15 2023-09-16 2023-09-17 2023-10-15 2023-11-30 2023-12-01 2023-12-03 2023-12-04
        2023-12-05 2023-12-14 2023-12-15 2023-12-17 2024-01-02
    """.split()]
NEW_DAYS = [date(2024, 1, 3), date(2024, 1, 4)]
DAY_WITHOUT_LOANS = date(2023, 12, 4)
DAY_WITHOUT_DEPOSITS = date(2023, 2, 28)
DAY_WITHOUT_FTP = date(2023, 12, 14)

DEPOSIT_TENORS = [None] * 4 + [
    -3,
    0,
    1,
    24,
    25,
    165,
    166,
    195,
    196,
    225,
    226,
    345,
    346,
    375,
    376,
]
DEPOSIT_TENORS += [405, 406, 705, 706]
LOAN_TENORS = [None, -3, 0, 365, 366, 1825, 1826, 3650, 3651, 5475, 5476]
SEGMENTS = ["Business"] * 4 + ["Individual"] * 4
SEGMENTS += [" business ", "BUSİNESS", 'Trust, "A"', "é" * 50, None]
PRODUCTS = ["OTHER"] * 6 + ["CV CCSTK", "CV VND LS USD", "cv ccstk", None]
BALANCES = [0, -70, 1, 333, 50_000_000, 200_000_000, 200_000_000, 2**53 + 1]
RATES = ["0.00", "3.00", "3.00", "3.00", "3.09", "4.00", "4.01", "-0.55", "65.50"]
SUPPLIED_IDS = [-1] * 12 + [
    FUNDING_IDS["DP01001"],
    FUNDING_IDS["DP01003"],
    FUNDING_IDS["LN01004"],
    FUNDING_IDS["DP02001"],
    777,
]

# Raw field values that are deliberately malformed or borderline valid.
RAW_FIELD_OVERRIDES = [
    *product(
        ["process_dt"], ["", "2024-02-30", "2024-1-3", " 2024-01-03 ", "03/01/2024"]
    ),
    *product(
        ["balance"], ["1e3", "+5", " 007 ", "9223372036854775808", "12.0", " ", "٣"]
    ),
    *product(["interest_rate"], ["9999.995", "-1.005", ".5", "5.", '"2,5"', "1.00499"]),
    *product(["account_type"], ['""', "x" * 51, "😀" * 50, " padded "]),
    *product(["day_past_due"], ["", "2147483648"]),
    ("vof_cof_rate", "NaN"),
    ("customer_id", ""),
    ("close_date", ","),
]


def _maybe_null(rng: Random, value, null_probability: float = 0.04):
    return None if rng.random() < null_probability else value


def _generate_account_history(
    rng: Random, make_row, account_id: int, tenor: int | None
) -> list[dict]:
    attributes = {
        "customer_id": rng.choice(
            [1, 1, 1, rng.randrange(2, 60), rng.randrange(2, 60), account_id]
        ),
        "account_type": rng.choice(SEGMENTS if make_row is deposit else PRODUCTS),
        "customer_type": rng.choice(SEGMENTS),
        "funding_id": rng.choice(SUPPLIED_IDS),
    }
    start_index = rng.choice([0, 0, 0, rng.randrange(15)])
    close_index = rng.choice([30, 30, rng.randrange(8, 21)])
    rows, rate, balance = [], rng.choice(RATES), rng.choice(BALANCES)
    for day_index, day in enumerate(DAYS):
        if not start_index <= day_index <= close_index + 1 or rng.random() < 0.08:
            continue
        rate = rng.choice([rate] * 5 + [rng.choice(RATES)])
        balance = rng.choice([balance, rng.choice(BALANCES)])
        if day_index == close_index:
            attributes |= {"close_date": day} | rng.choice([{}, {"maturity_date": day}])
        if make_row is loan:
            attributes["day_past_due"] = rng.choice(
                [0] * 9 + [-1, 1, 30, 31, 60, 61, 90, 91]
            )
        measures = (
            _maybe_null(rng, value) for value in (balance, rate, rng.choice(RATES))
        )
        rows.append(make_row(day, account_id, *measures, tenor, **attributes))
    return rows


def _generate_renewals(rng: Random) -> list[dict]:
    """Generate renewal chains in which each deposit opens on its predecessor's maturity date."""
    rows = []
    account_ids = iter(rng.sample(range(1000, 2000), 200))
    for customer_id in (1, 1, 1, 7):
        for open_date, maturity_date in zip(
            DAYS[rng.randrange(3) :], DAYS[rng.randrange(1, 3) :]
        ):
            attributes = {
                "customer_id": customer_id,
                "open_date": open_date,
                "maturity_date": maturity_date,
            }
            account_id = next(account_ids)
            close_date = _maybe_null(rng, maturity_date, 0.1)
            first_seen = min(open_date, maturity_date - timedelta(days=1))
            rows.append(
                deposit(first_seen, account_id, rng.choice(BALANCES), **attributes)
            )
            rows.append(
                deposit(
                    maturity_date, account_id, 0, close_date=close_date, **attributes
                )
            )
    return [row for row in rows if row["process_dt"] in DAYS]


def _generate_snapshots(rng: Random) -> list[dict]:
    rows = _generate_renewals(rng)
    for make_row, tenors in ((deposit, DEPOSIT_TENORS * 3), (loan, LOAN_TENORS * 6)):
        for account_id, tenor in enumerate(tenors):
            rows += _generate_account_history(rng, make_row, account_id, tenor)
    rows += [
        loan(day, 500, funding_id=FUNDING_IDS["LN010010"], day_past_due=5)
        for day in DAYS[10:]
    ]
    rows += [deposit(day, 500, tenor=90, open_date=None) for day in DAYS]
    missing_snapshots = {("ln", DAY_WITHOUT_LOANS), ("dp", DAY_WITHOUT_DEPOSITS)}
    null_overrides = {("ln", DAY_WITHOUT_FTP): {"vof_cof_rate": None}}
    rng.shuffle(rows)
    return [
        row | null_overrides.get((row["book"], row["process_dt"]), {})
        for row in rows
        if (row["book"], row["process_dt"]) not in missing_snapshots
    ]


def _generate_file_lines(rng: Random, make_row) -> list[dict]:
    def make_valid_lines(day: date, account_ids) -> list[str]:
        return [
            to_csv_line(
                make_row(
                    day,
                    account_id,
                    rng.choice(BALANCES),
                    customer_type=rng.choice(SEGMENTS),
                )
            )
            for account_id in account_ids
        ]

    edge_case_lines = [
        to_csv_line(make_row(NEW_DAYS[0], account_id), **{column: raw_value})
        for account_id, (column, raw_value) in enumerate(RAW_FIELD_OVERRIDES, 100)
    ]
    files = [
        [
            *make_valid_lines(NEW_DAYS[0], range(6)),
            *edge_case_lines,
            "",
            "2024-01-03,5",
        ],
        make_valid_lines(NEW_DAYS[0], range(6)),
        [],
        *(make_valid_lines(NEW_DAYS[0], (i, i + 1)) for i in range(5, 11)),
        make_valid_lines(NEW_DAYS[0], (9, 40)),
        make_valid_lines(NEW_DAYS[0], [30]) * 2,
        make_valid_lines(DAY_WITHOUT_LOANS, range(4)),
        make_valid_lines(NEW_DAYS[1], range(3) if make_row is deposit else ()),
    ]
    return [
        dict(
            file_id=10 * file_index,
            line_no=line_no,
            received_at=datetime(2024, 1, 5),
            line_text=text,
        )
        for file_index, lines in enumerate(files)
        for line_no, text in enumerate(["header", *lines], 1)
        if (file_index, line_no) != (0, 4)
    ]


def _generate_corrections(rng: Random, snapshots: list[dict]) -> list[dict]:
    days = [
        DAYS[1],
        date(2023, 12, 3),
        DAY_WITHOUT_LOANS,
        date(2023, 12, 5),
        date(2023, 12, 20),
    ]
    rows = []
    for correction_id in range(150):
        make_row = rng.choice([deposit, loan])
        day = rng.choice(days)
        account_id = rng.choice([0, 1, 2, 3, 900])
        row = make_row(day, account_id, _maybe_null(rng, rng.choice(BALANCES)))
        overrides = {
            "received_at": datetime(2024, 1, rng.randrange(2, 6), rng.randrange(2)),
            "funding_id": rng.choice(
                [None] * 5 + [-1, FUNDING_IDS["DP01003"], FUNDING_IDS["LN01005"], 555]
            ),
            "book": rng.choice([row["book"]] * 12 + ["DP", None]),
            "day_past_due": rng.choice([None, 0, 7]),
            **{
                column: _maybe_null(rng, row[column])
                for column in ("process_dt", "account_id", "customer_id")
            },
        }
        operation = rng.choice(["upsert"] * 9 + ["delete"] * 4 + ["void", None])
        rows += [
            make_correction(correction_id, row, operation, **overrides)
        ] * rng.choice([1, 1, 1, 3])
    unchanged_rows = [row for row in snapshots if row["process_dt"] == DAYS[9]][:5]
    full_loan_snapshot = [
        row for row in snapshots if (row["book"], row["process_dt"]) == ("ln", DAYS[10])
    ]
    rows += [make_correction(200 + i, row) for i, row in enumerate(unchanged_rows)]
    return rows + [
        make_correction(300 + i, row, "delete")
        for i, row in enumerate(full_loan_snapshot)
    ]


def _generate_run_log(rng: Random) -> list[dict]:
    # Synthetic error messages. Start times straddle the daylight saving gap in some time zones.
    errors = [
        None,
        "",
        "ERROR: ERROR: row 12",
        "a | b 7 | CONTEXT: x\n | DETAIL: y",
        "ERROR: 3\n4 | DETAIL: z",
    ]
    rows = []
    for log_id in rng.sample(range(1000), 120):
        month = rng.choice([3, 4])
        hour = rng.randrange(1, 4)
        micros = rng.choice([0, 900_000])
        start = datetime(2023, month, 12, hour, 59, 59, micros)
        duration_seconds = rng.choice([-1.5, 0, 0.2, 0.2, 1, 3700])
        end = _maybe_null(rng, start + timedelta(seconds=duration_seconds), 0.1)
        procedure_name = rng.choice(["daily", "daily", "Daily ", "x"])
        overrides = {"procedure_name": procedure_name, "error_log": rng.choice(errors)}
        succeeded = rng.choice([True, True, False, None])
        rows.append(run(log_id, str(start), end and str(end), succeeded, **overrides))
    return rows


def _generate_indicator_changes(rng: Random) -> list[dict]:
    codes = ["DP01001", "dp01001", "LN ", "LN", "Z" * 30, "Z" * 31, "😀", "ﬁ", None]
    long_names = ["é" * 255, "é" * 256]
    rows = []
    for change_id in range(40):
        row = {
            "change_id": change_id,
            "changed_at": datetime(2023, 3, 12, 2, rng.randrange(3)),
            "funding_code": rng.choice(codes),
            "funding_name": _maybe_null(
                rng, rng.choice([f"Line {change_id}"] * 4 + long_names)
            ),
            "funding_parent_id": rng.choice([None, 1, 2, 3, 404]),
            "funding_level": _maybe_null(rng, 2),
            "sort_order": _maybe_null(rng, change_id),
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_indicator_drafts() -> list[dict]:
    valid_rows = make_indicator_rows(
        *STANDARD_LINES, (777, "é" * 30, "é" * 255, 777, 1, 1)
    )
    overrides = [
        {"funding_name": None, "funding_parent_id": 404},
        {},
        {"funding_code": "x" * 29 + "  "},
        {"funding_code": "DP"},
        {"funding_code": "UNKNOWN"},
        {"funding_id": 1},
        {"funding_id": None},
        {"funding_id": -1, "funding_code": "dp"},
        {"funding_parent_id": 404},
        {"rec_updated_dt": None},
    ]
    (extra_row,) = make_indicator_rows((50, "NEW", "New", -1, 1, 1))
    drafts = [[extra_row | override, *valid_rows] for override in overrides] + [
        valid_rows[:-1]
    ]
    return [
        line | {"draft_id": 10 * draft_index, "line_no": line_no}
        for draft_index, lines in enumerate(drafts)
        for line_no, line in enumerate(lines, 1)
    ]


def write_edge_case_extracts(folder: Path, seed: int = 0) -> None:
    rng = Random(seed)
    snapshots = _generate_snapshots(rng)
    # The dimension lacks an unknown member and contains a cycle, a self-reference and an orphan.
    extra_indicators = [
        (40, " dp01x", " Padded ", 41, 2, 1010100),
        (41, "OB01", "z. Off the books", 42, 2, 5),
        (42, "OB", "Loop", 40, -2, 5),
        (43, "SELF", "Self", 43, 3, 6),
        (44, "LOST", "Lost", 999, 1, 7),
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": datetime(2023, 12, rng.randrange(2, 7)),
            "run_date": rng.choice(
                [None, None, *DAYS[12:], date(2023, 5, 5), date(2031, 1, 1)]
            ),
        }
        for request_id in range(30)
    ]
    tables = {
        "deposit_snapshots": [row for row in snapshots if row["book"] == "dp"],
        "loan_snapshots": [row for row in snapshots if row["book"] == "ln"],
        "deposit_file_lines": _generate_file_lines(rng, deposit),
        "loan_file_lines": _generate_file_lines(rng, loan),
        "snapshot_corrections": _generate_corrections(rng, snapshots),
        "funding_indicators": make_indicator_rows(*STANDARD_LINES, *extra_indicators),
        "indicator_changes": _generate_indicator_changes(rng),
        "staged_deposits": [
            deposit(1, 1),
            deposit(1, None, account_type="x" * 50 + " "),
        ]
        * 3,
        "staged_loans": [
            loan(None, 1, day_past_due=None),
            loan(1, 1, customer_type="é" * 50),
        ],
        "indicator_drafts": _generate_indicator_drafts(),
        "customer_branches": [
            {"customer_id": customer_id, "branch_id": customer_id % 3 or None}
            for customer_id in range(50)
        ],
        "manual_reports": [
            {
                "branch_id": branch_id,
                "process_dt": day,
                "funding_code": code,
                "balance": 0,
            }
            for branch_id, day, code in product(
                (1, 2, 9), DAYS, ("DP", "DP", "dp", "LN01009")
            )
        ],
        "run_log": _generate_run_log(rng),
        "run_requests": requests + requests[:4],
    }
    for name, spec in TABLES.items():
        write_parquet(folder / f"{name}.parquet", tables[name], spec)


def write_empty_extracts(folder: Path) -> None:
    for name, spec in TABLES.items():
        write_parquet(folder / f"{name}.parquet", [], spec)
