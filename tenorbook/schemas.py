"""Schemas, keys and constraints for all tables.

Parquet enforces none of these, so they are declared here and validated by
``operators.quality`` before each write.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from tenorbook.books import DEPOSITS, LOANS, UNCLASSIFIED, Book

RATE = "decimal(6,2)"


@dataclass(frozen=True)
class TableSchemaSpec:
    """A table's columns, SQL types and constraints."""

    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, int] = field(default_factory=dict)
    stamped: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return list(self.columns)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def not_null(self) -> list[str]:
        """Non-nullable columns (key, required and audit timestamp), in schema order."""
        return [
            name
            for name in self.columns
            if name in self.key + self.required + self.stamped
        ]

    def extended(self, **columns: str) -> TableSchemaSpec:
        return replace(self, columns={**self.columns, **columns})


SNAPSHOTS = TableSchemaSpec(
    columns={
        "book": "string",
        "process_dt": "date",
        "account_id": "bigint",
        "account_type": "string",
        "customer_id": "bigint",
        "customer_type": "string",
        "interest_rate": RATE,
        "vof_cof_rate": RATE,
        "balance": "bigint",
        "day_past_due": "int",
        "open_date": "date",
        "maturity_date": "date",
        "close_date": "date",
        "funding_id": "bigint",
    },
    key=("book", "process_dt", "account_id"),
    required=("customer_id", "funding_id"),
    max_length={"account_type": 50, "customer_type": 50},
    defaults={"funding_id": UNCLASSIFIED},
)
"""Unified schema for both books: one row per book, date and account. Input to most operators."""

# Join key. Spark's sort prefix covers only the first column, so the most selective comes first.
SNAPSHOT_KEY = ["account_id", "process_dt", "book"]

STORED_SNAPSHOTS = SNAPSHOTS.extended(day_key="int", file_id="bigint", line_no="bigint")


def _build_book_spec(book: Book) -> TableSchemaSpec:
    excluded_columns = {"book"} if book is LOANS else {"book", "day_past_due"}
    columns = {
        book.ftp_column if name == "vof_cof_rate" else name: sql_type
        for name, sql_type in SNAPSHOTS.columns.items()
        if name not in excluded_columns
    }
    return replace(
        SNAPSHOTS,
        columns=columns,
        key=("process_dt", "account_id"),
        required=(*SNAPSHOTS.required, "day_past_due"),
        defaults={**SNAPSHOTS.defaults, "day_past_due": 0},
    )


BOOK_SNAPSHOTS = {DEPOSITS: _build_book_spec(DEPOSITS), LOANS: _build_book_spec(LOANS)}
"""Source schema of each book, with its own column name for the transfer-pricing rate."""

CORRECTIONS = TableSchemaSpec(
    columns={
        "correction_id": "bigint",
        "received_at": "timestamp_ntz",
        "change_kind": "string",
        **SNAPSHOTS.columns,
    },
    key=("correction_id",),
    required=("received_at",),
)
REJECTED_CORRECTIONS = CORRECTIONS.extended(reason="string")
CORRECTION_LEDGER = CORRECTIONS.extended(original_id="bigint")
"""Highest-precedence correction per key in each merge, with the key's original ``funding_id``."""

_INDICATOR_FIELDS = {
    "funding_code": "string",
    "funding_name": "string",
    "funding_parent_id": "bigint",
    "funding_level": "int",
    "sort_order": "int",
}

INDICATORS = TableSchemaSpec(
    columns={
        "funding_id": "bigint",
        **_INDICATOR_FIELDS,
        "rec_created_dt": "timestamp_ntz",
        "rec_updated_dt": "timestamp_ntz",
    },
    key=("funding_id",),
    required=("funding_code", "funding_name", "funding_level", "sort_order"),
    unique=("funding_code",),
    max_length={"funding_code": 30, "funding_name": 255},
    stamped=("rec_created_dt", "rec_updated_dt"),
)

INDICATOR_DRAFTS = TableSchemaSpec(
    columns={"draft_id": "bigint", "line_no": "bigint", **INDICATORS.columns},
    key=("draft_id", "line_no"),
)
"""Unvalidated versions of the full indicator dimension."""

DIMENSION_VIOLATIONS = TableSchemaSpec(
    columns={
        "draft_id": "bigint",
        "line_no": "bigint",
        "funding_id": "bigint",
        "funding_code": "string",
        "rule": "string",
        "column_name": "string",
        "rec_created_dt": "timestamp_ntz",
    },
    stamped=("rec_created_dt",),
)

INDICATOR_CHANGES = TableSchemaSpec(
    columns={"change_id": "bigint", "changed_at": "timestamp_ntz", **_INDICATOR_FIELDS},
    key=("change_id",),
    required=("changed_at",),
)
REJECTED_CHANGES = INDICATOR_CHANGES.extended(reason="string")

MEASURES = {
    "balance": "bigint",
    "avg_balance_mtd": "decimal(20,2)",
    "acct_cnt": "bigint",
    "interest_rate": "decimal(12,6)",
    "vof_cof_rate": "decimal(12,6)",
    "margin": "decimal(12,6)",
}

SUMMARY = TableSchemaSpec(
    columns={
        "process_dt": "date",
        "funding_id": "bigint",
        "day_key": "int",
        **MEASURES,
        "rec_created_dt": "timestamp_ntz",
    },
    key=("process_dt", "funding_id"),
    required=tuple(MEASURES),
    defaults=dict.fromkeys(MEASURES, 0),
    stamped=("rec_created_dt",),
)
SUMMARY_DATA_COLUMNS = [name for name in SUMMARY.columns if name not in SUMMARY.stamped]

DAILY_AGGREGATES = TableSchemaSpec(
    columns={
        "process_dt": "date",
        "book": "string",
        "funding_id": "bigint",
        "rule_bucket_no": "int",
        "is_business": "boolean",
        "acct_cnt": "bigint",
        "balance": "bigint",
        "rate_sum": "decimal(16,2)",
        "rate_count": "bigint",
        "ftp_sum": "decimal(16,2)",
        "ftp_count": "bigint",
        "version": "string",
    }
)
"""Daily account aggregates by classification, sufficient to derive the summary."""

DAILY_PROFILES = TableSchemaSpec(
    columns={
        "book": "string",
        "process_dt": "date",
        "row_count": "bigint",
        "balance": "bigint",
        "rate_sum": "decimal(16,2)",
        "rate_count": "bigint",
        "null_process_dt": "bigint",
        "null_account_id": "bigint",
        "null_interest_rate": "bigint",
        "null_ftp_rate": "bigint",
        "null_balance": "bigint",
        "null_maturity_date": "bigint",
        "repeated_keys": "bigint",
        "version": "string",
    }
)
"""Profiling metrics per book and date, used by the post-import checks."""

RUN_LOG = TableSchemaSpec(
    columns={
        "log_id": "bigint",
        "procedure_name": "string",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "is_successful": "boolean",
        "error_log": "string",
        "rec_created_dt": "timestamp_ntz",
    },
    key=("log_id",),
    required=("procedure_name", "start_time"),
    max_length={"procedure_name": 50},
    stamped=("rec_created_dt",),
)
STORED_RUN_LOG = RUN_LOG.extended(process_dt="date")

RUN_REQUESTS = TableSchemaSpec(
    columns={
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "run_date": "date",
    },
    key=("request_id",),
    required=("requested_at",),
)

CUSTOMER_BRANCHES = TableSchemaSpec(
    columns={"customer_id": "bigint", "branch_id": "bigint"}, key=("customer_id",)
)

MANUAL_REPORTS = TableSchemaSpec(
    columns={
        "branch_id": "bigint",
        "process_dt": "date",
        "funding_code": "string",
        "balance": "bigint",
        "avg_balance": "bigint",
        "interest_rate": RATE,
        "vof_cof_rate": RATE,
        "margin": RATE,
    },
    key=("branch_id", "process_dt", "funding_code"),
)
"""Manually prepared reports: one row per branch, date and report line."""

ARCHIVED_LINES = TableSchemaSpec(
    columns={
        "file_id": "bigint",
        "line_no": "bigint",
        "received_at": "timestamp_ntz",
        "line_text": "string",
    },
    key=("file_id", "line_no"),
    required=("received_at", "line_text"),
)

REJECTED_LINES = TableSchemaSpec(
    columns={
        "book": "string",
        "file_id": "bigint",
        "line_no": "bigint",
        "line_text": "string",
        "reason": "string",
        "column_name": "string",
        "content": "bigint",
    },
    key=("book", "file_id", "content", "line_no"),
)

FILE_VALIDATION_RESULTS = TableSchemaSpec(
    columns={
        "book": "string",
        "file_id": "bigint",
        "data_lines": "bigint",
        "invalid_lines": "bigint",
        "verdict": "string",
        "rows_added": "bigint",
        "content": "bigint",
    },
    key=("book", "file_id", "content"),
)

FILE_CLAIMS = TableSchemaSpec(
    columns={"book": "string", "file_id": "bigint", "content": "bigint"},
    key=("book", "file_id"),
)
"""Content hash of the first file received for each book and file ID."""

SEEN_FILES = TableSchemaSpec(columns={"listing": "bigint"}, key=("listing",))
"""Fingerprints of processed landing files that don't need to be read again."""

IMPORT_CHECKS = TableSchemaSpec(
    columns={
        "book": "string",
        "row_count": "bigint",
        "day_count": "int",
        "first_date": "date",
        "last_date": "date",
        "missing_days": "int",
        "repeated_keys": "bigint",
        "null_process_dt": "bigint",
        "null_account_id": "bigint",
        "null_interest_rate": "bigint",
        "null_ftp_rate": "bigint",
        "null_balance": "bigint",
        "null_maturity_date": "bigint",
        "control_dt": "date",
        "control_rows": "bigint",
        "control_balance": "bigint",
        "control_rate": "decimal(8,2)",
        "rec_created_dt": "timestamp_ntz",
    },
    stamped=("rec_created_dt",),
)

BACKFILL_PROGRESS = TableSchemaSpec(
    columns={
        "backfill": "string",
        "process_dt": "date",
        "attempt": "int",
        "status": "string",
    },
    key=("backfill", "process_dt", "attempt"),
)
