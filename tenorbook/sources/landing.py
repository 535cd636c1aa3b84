"""Read and write the books' CSV files in the landing folder.

Each book has a subfolder, and each file has a numeric ID that increases in arrival order::

    book=dp/deposits-17.csv                       a single file; its name's only digits are its ID
    book=ln/file_id=18/first_line=1/part.csv      a very large file, delivered in parts
    book=ln/file_id=18/first_line=1000001/part.csv

A file must be delivered atomically, with all of its parts: write it to a staging location or
under a dot-prefixed name, then move it into place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tenorbook.books import BOOK_NAMES
from tenorbook.errors import ConstraintError
from tenorbook.sources.folders import Folder
from tenorbook.sources.scratch import materialize

LINES_PER_PART = 1_000_000

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_BOOK_PATTERN = r".*/book=([a-z]+)/"
_PART_FILE_PATTERN = r"/file_id=(-?[0-9]+)/first_line=(-?[0-9]+)/[^/]+$"
_WHOLE_FILE_PATTERN = r"/[A-Za-z_.-]*([0-9]+)\.csv(?:\.\w+)?$"


def _extract_path_number(pattern: str, group: int) -> Column:
    return F.regexp_extract("path", pattern, group).try_cast("bigint")


def _extract_file_id() -> Column:
    missing_id_error = F.raise_error(
        F.concat(F.lit("file is not named <name><number>.csv: "), "path")
    )
    return F.coalesce(
        _extract_path_number(_PART_FILE_PATTERN, 1),
        _extract_path_number(_WHOLE_FILE_PATTERN, 1),
        missing_id_error,
    )


def _extract_first_line_no() -> Column:
    return F.coalesce(_extract_path_number(_PART_FILE_PATTERN, 2), F.lit(1))


def _get_book_folders(landing: Folder) -> dict[str, Folder]:
    return {book: landing / f"book={book}" for book in BOOK_NAMES}


def _file_fingerprint() -> Column:
    """Hash a file's path, size and modification time to identify it without reading it."""
    return F.xxhash64(
        *(f"_metadata.file_{attr}" for attr in ("path", "size", "modification_time"))
    )


def _source() -> Column:
    """Return the file path, or the root folder of a multipart file."""
    return F.regexp_replace("path", r"/first_line=[^/]+/[^/]+$", "")


def _union_raw_lines(dfs_by_book: dict[str, DataFrame]) -> DataFrame:
    line = F.col("value")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    book_dfs = (
        text_df.select(
            F.lit(book).alias("book"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            _file_fingerprint().alias("listing"),
            line_without_cr.alias("line_text"),
        )
        for book, text_df in dfs_by_book.items()
    )
    return reduce(DataFrame.unionByName, book_dfs)


def list_new_files(landing: Folder, seen_df: DataFrame | None = None) -> list[Row]:
    """Return the ``book`` and ``path`` of files whose ``listing`` fingerprint isn't in ``seen_df``.

    Reads only file metadata. Only new files are collected to the driver, with all of their parts.
    """
    folders = [
        folder.path for folder in _get_book_folders(landing).values() if folder.exists()
    ]
    if not folders:
        return []
    listing_df = landing.spark.read.load(
        folders, format="binaryFile", recursiveFileLookup=True
    )
    files_df = listing_df.select(
        "path",
        _file_fingerprint().alias("listing"),
        F.regexp_extract("path", _BOOK_PATTERN, 1).alias("book"),
        _extract_file_id().alias("file_id"),
        _extract_first_line_no().alias("first_line"),
    )
    if seen_df is not None:
        flagged_df = files_df.join(
            seen_df.withColumn("is_seen", F.lit(True)), "listing", "left"
        )
        has_new_part = F.bool_or(F.isnull("is_seen")).over(
            Window.partitionBy(_source())
        )
        files_df = flagged_df.withColumn("is_new", has_new_part).filter("is_new")
    new_files = files_df.collect()

    # Reject duplicate IDs among new files, since there is no way to tell which is correct.
    paths_by_key = {}
    for file in new_files:
        first_path = paths_by_key.setdefault(
            (file.book, file.file_id, file.first_line), file.path
        )
        if first_path != file.path:
            raise ConstraintError(f"{first_path} and {file.path} have the same number")
    return new_files


def read_lines(landing: Folder, seen_df: DataFrame | None = None) -> DataFrame:
    """Read raw lines from the files returned by :func:`list_new_files`."""
    files = list_new_files(landing, seen_df)
    reader = landing.spark.read.options(**_TEXT_OPTIONS)
    books = sorted({file.book for file in files}) or BOOK_NAMES[:1]
    return _union_raw_lines(
        {
            book: reader.text([file.path for file in files if file.book == book])
            for book in books
        }
    )


def stream_lines(landing: Folder) -> DataFrame:
    """Stream raw lines from files as they arrive in the landing folder."""
    reader = landing.spark.readStream
    return _union_raw_lines(
        {
            book: reader.options(**_TEXT_OPTIONS).text(folder.create().path)
            for book, folder in _get_book_folders(landing).items()
        }
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``source``, ``file_id`` and ``line_no`` to raw lines, which must still be in scan order.

    Large files are read in parallel. Each task numbers its own split, and cumulative line counts
    give each split's offset, so no file has to be sorted or read by a single task.
    """
    indexed_df = materialize(
        lines_df.withColumn("serial", F.monotonically_increasing_id())
    )
    split_key = ["path", "split"]
    cumulative_lines = F.sum("lines").over(Window.partitionBy("path").orderBy("split"))
    first_line = _extract_first_line_no() + cumulative_lines - F.col("lines")
    offsets_df = (
        indexed_df.groupBy(split_key)
        .agg(F.count("*").alias("lines"), F.min("serial").alias("first_serial"))
        .withColumns(
            {"file_id": _extract_file_id(), "shift": first_line - F.col("first_serial")}
        )
        .select(*split_key, _source().alias("source"), "file_id", "shift")
    )
    return (
        indexed_df.join(materialize(offsets_df), split_key)
        .withColumn("line_no", F.col("serial") + F.col("shift"))
        .drop(*split_key, "serial", "shift")
    )


def restore_files(
    lines_df: DataFrame, landing: Folder, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write archived lines (book, file_id, line_no, line_text) to the landing folder for import.

    Large files are split into parts and written in parallel. A gap in the line numbers also
    starts a new part, so the original numbering is preserved on read.
    """
    line_no = F.col("line_no")
    text = F.col("line_text")
    chunk_window = Window.partitionBy(
        "book", "file_id", F.floor((line_no - 1) / lines_per_part)
    )
    ordered_window = chunk_window.orderBy("line_no")
    is_part_start = ~(line_no - 1).eqNullSafe(F.lag(line_no).over(ordered_window))
    newline_error = F.raise_error(
        F.format_string("archived line %d holds a line break", line_no)
    )
    partition_cols = ["book", "file_id", "first_line"]
    (
        lines_df.withColumn("starts_part", is_part_start)
        .withColumn(
            "first_line",
            F.max(F.when(F.col("starts_part"), line_no)).over(ordered_window),
        )
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(
            *partition_cols,
            F.when(text.contains("\n"), newline_error).otherwise(text).alias("value"),
        )
        .write.partitionBy(*partition_cols)
        .options(lineSep="\r\n", maxRecordsPerFile=0)
        .mode("append")
        .text(landing.path)
    )
