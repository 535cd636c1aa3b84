"""Ingest snapshot rows into the warehouse from tables or CSV files in a landing folder.

Each stored row records its source file and line, and a file's import result (``verdict``) is
written last. An interrupted import can simply be rerun: it skips files that have a result and
appends only the missing rows from the rest.

A file number is claimed by the first file that uses it. A redelivery with the same content is
skipped. Different content is rejected as ``reused_number``, and all its lines are quarantined.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorbook.books import BOOK_NAMES, Book
from tenorbook.errors import ConstraintError
from tenorbook.functions.dates import in_dates
from tenorbook.operators import csv_lines
from tenorbook.operators.quality import find_orphan_keys, require_valid
from tenorbook.operators.scaling import (
    broadcast_if_small,
    collect_distinct_dates,
    earliest_per_key,
)
from tenorbook.schemas import BOOK_SNAPSHOTS, SNAPSHOT_KEY
from tenorbook.sources.extracts import normalize_snapshots
from tenorbook.sources.folders import Folder
from tenorbook.sources.landing import add_line_numbers, read_lines
from tenorbook.sources.scratch import materialize, scratch_scope
from tenorbook.sources.tables import apply_defaults
from tenorbook.sources.warehouse import Warehouse


def append_snapshots(warehouse: Warehouse, book: Book, df: DataFrame) -> None:
    """Append a book's rows, skipping existing keys so that the load is idempotent.

    The whole batch is rejected if it has a null in a required column, a duplicate key, or a
    ``funding_id`` missing from the dimension. The last check is skipped if the dimension is empty.
    """
    spec = BOOK_SNAPSHOTS[book]
    require_valid(df, spec, f"book {book.name}")
    snapshots = normalize_snapshots(apply_defaults(df, spec), book)
    indicators = warehouse.indicators.read()
    if not indicators.isEmpty():
        if orphan := find_orphan_keys(snapshots, "funding_id", indicators).first():
            raise ConstraintError(
                f"funding_id {orphan.missing_id} is not in the dimension"
            )
    append_new_keys(
        warehouse, snapshots, collect_distinct_dates(snapshots), [book.name]
    )


def append_new_keys(
    warehouse: Warehouse,
    snapshots: DataFrame,
    days: Collection[date],
    books: Collection[str] = BOOK_NAMES,
) -> None:
    """Append the rows with new keys. All rows must belong to ``days`` and ``books``."""
    table = warehouse.snapshots
    table.recover()
    existing = table.read(days).filter(F.col("book").isin(*books))
    existing_days = collect_distinct_dates(existing)
    is_existing_day = in_dates(existing_days).eqNullSafe(True)
    if existing_days:
        table.append(
            snapshots.filter(is_existing_day).join(existing, SNAPSHOT_KEY, "left_anti")
        )
    table.load(snapshots.filter(~is_existing_day))


def read_new_lines(warehouse: Warehouse, landing: str) -> DataFrame:
    """Read raw lines from landing files that are new or modified since their last import."""
    seen_files = warehouse.seen_files
    folder = Folder(warehouse.spark, str(landing))
    return read_lines(folder, seen_files.read() if seen_files.folder.exists() else None)


@contextmanager
def _prepare_import(
    warehouse: Warehouse, lines: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the parsed lines of the files to import and the existing rows for their dates."""
    warehouse.snapshots.recover()
    with scratch_scope():
        parsed = add_line_numbers(csv_lines.parse_lines(lines))
        sources = materialize(csv_lines.fingerprint_files(parsed))
        files = materialize(_claim_file_ids(warehouse, sources))
        file_metadata = files.select("source", "content", "owns_number")
        parsed = parsed.join(broadcast_if_small(file_metadata), "source")
        if not (rejected_files := files.filter("NOT owns_number")).isEmpty():
            _reject_files(warehouse, rejected_files, parsed.filter("NOT owns_number"))

        parsed = parsed.filter("owns_number")
        yield parsed, warehouse.snapshots.read(
            collect_distinct_dates(parsed.filter(csv_lines.is_valid()))
        )
        warehouse.seen_files.append_missing(
            sources.select(F.explode("listings").alias("listing"))
        )


def _claim_file_ids(warehouse: Warehouse, sources: DataFrame) -> DataFrame:
    """Claim file numbers and return one source per unprocessed version, with ``owns_number``."""
    version_key = [*csv_lines.FILE_KEY, "content"]
    warehouse.file_claims.append_missing(
        earliest_per_key(sources, csv_lines.FILE_KEY, ["source"])
    )
    claims = warehouse.file_claims.read().withColumn("owns_number", F.lit(True))
    return (
        earliest_per_key(sources, version_key, ["source"])
        .join(warehouse.file_verdicts.read(), version_key, "left_anti")
        .join(claims, version_key, "left")
        .fillna({"owns_number": False})
    )


def _reject_files(warehouse: Warehouse, files: DataFrame, lines: DataFrame) -> None:
    reason = F.lit(csv_lines.REUSED_FILE_ID)
    zero = F.lit(0)
    data_lines = lines.filter(csv_lines.is_data_line()).drop("column_name")
    warehouse.rejected_lines.append_missing(data_lines.withColumn("reason", reason))
    results = files.withColumns(
        {"verdict": reason, "invalid_lines": zero, "rows_added": zero}
    )
    warehouse.file_verdicts.append_missing(results)


@contextmanager
def importing(warehouse: Warehouse, lines: DataFrame) -> Iterator[list[date]]:
    """Import raw lines and yield the dates that received new rows.

    Files are marked as processed only after the ``with`` block succeeds, so if it fails, the next
    import picks up those dates again.
    """
    with _prepare_import(warehouse, lines) as (parsed, existing):
        deduped = materialize(csv_lines.deduplicate_lines(parsed, existing))
        warehouse.rejected_lines.append_missing(
            csv_lines.rejected_lines(parsed, deduped)
        )
        warehouse.snapshots.append(deduped.filter(~F.col("is_stored")))
        yield collect_distinct_dates(deduped.filter(~F.col("is_taken")))
        warehouse.file_verdicts.append_missing(
            csv_lines.get_lenient_import_results(parsed, deduped)
        )


def import_lines(warehouse: Warehouse, lines: DataFrame) -> list[date]:
    """Load the first valid line for each new key and quarantine the rest with a reason."""
    with importing(warehouse, lines) as days:
        return days


def import_files(warehouse: Warehouse, landing: str) -> list[date]:
    """Import new landing files line by line and return the dates that received new rows."""
    return import_lines(warehouse, read_new_lines(warehouse, landing))


def load_whole_files(warehouse: Warehouse, landing: str) -> None:
    """Load each new file in full, or reject it if it has an invalid line or a duplicate key."""
    with _prepare_import(warehouse, read_new_lines(warehouse, landing)) as (
        parsed,
        existing,
    ):
        results = materialize(csv_lines.get_strict_import_results(parsed, existing))
        accepted = broadcast_if_small(
            results.filter(F.col("verdict") == csv_lines.LOADED)
        )
        df = parsed.filter(csv_lines.is_data_line()).join(
            accepted, csv_lines.FILE_KEY, "left_semi"
        )
        warehouse.rejected_lines.append_missing(parsed.filter(csv_lines.is_invalid()))
        warehouse.snapshots.append(df.join(existing, SNAPSHOT_KEY, "left_anti"))
        warehouse.file_verdicts.append_missing(results)
