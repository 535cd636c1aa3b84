"""Builders for small, synthetic test datasets."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tenorbook import schemas
from tenorbook.operators.dimension import MEMBER_COLUMNS, STANDARD_LINES, UNKNOWN_MEMBER
from tenorbook.sources.frames import create_local_df

OPEN_DATE = date(2023, 1, 1)
FUNDING_IDS = {code: funding_id for funding_id, code, *_ in STANDARD_LINES}

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.RATE: pa.decimal128(6, 2),
}


def december(day: int) -> date:
    return date(2023, 12, day)


def deposit(
    day, account, balance=100, rate="3.00", ftp="5.00", tenor=None, **overrides
) -> dict:
    """Build a deposit row. ``day`` is a date or a day number in December 2023."""
    return {
        "book": "dp",
        "process_dt": december(day) if isinstance(day, int) else day,
        "account_id": account,
        "account_type": "Individual",
        "customer_id": account,
        "customer_type": "Individual",
        "interest_rate": None if rate is None else Decimal(rate),
        "vof_cof_rate": None if ftp is None else Decimal(ftp),
        "balance": balance,
        "open_date": OPEN_DATE,
        "maturity_date": None if tenor is None else OPEN_DATE + timedelta(days=tenor),
        "funding_id": -1,
    } | overrides


def loan(
    day, account, balance=80, rate="12.00", ftp="13.50", tenor=365, **overrides
) -> dict:
    defaults = {"book": "ln", "account_type": "OTHER", "day_past_due": 0}
    return deposit(day, account, balance, rate, ftp, tenor, **defaults | overrides)


def make_correction(
    seq_num: int, row: dict, kind: str | None = "upsert", **overrides
) -> dict:
    """Build a correction record from ``row``. ``received_at`` increases with ``seq_num``."""
    received_at = datetime(2024, 1, 2) + timedelta(minutes=seq_num)
    defaults = dict(
        correction_id=seq_num,
        received_at=received_at,
        change_kind=kind,
        funding_id=None,
    )
    return row | defaults | overrides


def run(
    log_id: int, start: str, end: str | None = None, ok: bool | None = True, **overrides
) -> dict:
    return {
        "log_id": log_id,
        "procedure_name": "daily_summary",
        "start_time": datetime.fromisoformat(start),
        "end_time": end and datetime.fromisoformat(end),
        "is_successful": ok,
        "rec_created_dt": datetime.fromisoformat(start),
    } | overrides


def make_indicator_rows(*lines: tuple) -> list[dict]:
    """Build dimension rows from (id, code, name, parent, level, order) tuples or the standard set."""
    audit_timestamps = dict.fromkeys(
        schemas.INDICATORS.stamped, datetime(2022, 11, 1, 9, 30)
    )
    members = lines or (*STANDARD_LINES, UNKNOWN_MEMBER)
    return [dict(zip(MEMBER_COLUMNS, member)) | audit_timestamps for member in members]


def create_df(
    spark: SparkSession,
    rows: Iterable[dict],
    spec: schemas.TableSchemaSpec = schemas.SNAPSHOTS,
) -> DataFrame:
    return create_local_df(
        spark, ([row.get(name) for name in spec.names] for row in rows), spec.ddl
    )


def write_parquet(
    path: Path, rows: Iterable[dict], spec: schemas.TableSchemaSpec
) -> None:
    """Write rows to one Parquet file. ``vof_rate`` and ``cof_rate`` default to ``vof_cof_rate``."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in spec.columns.items()
    )
    aliased_rows = [
        dict.fromkeys(("vof_rate", "cof_rate"), row.get("vof_cof_rate")) | row
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(pa.Table.from_pylist(aliased_rows, schema), temp_path)
    temp_path.rename(path)


def to_csv_line(row: dict, **raw_fields: str) -> str:
    """Serialize a snapshot row as a CSV line. ``raw_fields`` overrides fields with raw text."""
    excluded_columns = {"book", "funding_id"} | (
        {"day_past_due"} if row["book"] == "dp" else set()
    )

    def format_field(name: str) -> str:
        text = "" if row.get(name) is None else str(row[name])
        return '"' + text.replace('"', '""') + '"' if {",", '"'} & set(text) else text

    columns = (name for name in schemas.SNAPSHOTS.names if name not in excluded_columns)
    return ",".join(raw_fields.get(name, format_field(name)) for name in columns)


def write_landing_file(
    landing_dir: Path,
    book: str,
    file_number: int,
    lines: Iterable[dict | str],
    end="\n",
) -> Path:
    """Write rows or raw lines to a CSV file in the landing directory."""
    csv_lines = (line if isinstance(line, str) else to_csv_line(line) for line in lines)
    path = landing_dir / f"book={book}" / f"accounts-{file_number}.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(text + end for text in ("header", *csv_lines)).encode())
    return path
