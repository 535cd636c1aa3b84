"""Parse lines from each book's CSV files into typed, keyed snapshot rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorbook.books import BOOKS, LOANS, Book
from tenorbook.functions.choices import first_match
from tenorbook.functions.fields import parse_field
from tenorbook.functions.rules import in_book, per_book
from tenorbook.operators.scaling import earliest_per_key
from tenorbook.schemas import REJECTED_LINES, SNAPSHOTS, SNAPSHOT_KEY
from tenorbook.sources.scratch import materialize

FIELDS = [name for name in SNAPSHOTS.names if name not in ("book", "funding_id")]
FILE_KEY = ["book", "file_id"]
LINE_KEY = [*FILE_KEY, "line_no"]

LOADED = "loaded"
PARTLY_LOADED = "partly_loaded"
INVALID_LINES = "invalid_lines"
DUPLICATE_KEY = "repeated_key"
KEY_EXISTS = "key_exists"
REUSED_FILE_ID = "reused_number"

# Matches a quoted field (with embedded quotes doubled) or an unquoted field.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|(?!")[^,]*+)'


def get_file_fields(book: Book) -> list[str]:
    """Return the field names of a book's CSV files, in order."""
    return [name for name in FIELDS if name != "day_past_due" or book is LOANS]


def is_data_line() -> Column:
    """Match every line except the header, which is the first line of each file."""
    return F.col("line_no") != 1


def is_valid() -> Column:
    return is_data_line() & F.isnull("reason")


def is_invalid() -> Column:
    return is_data_line() & F.isnotnull("reason")


def _split_fields(book: Book) -> Column:
    """Split a line into fields, returning null if the field count is wrong for the book.

    The count is checked first because the CSV parser fails the whole job on a very wide line.
    """
    names = get_file_fields(book)
    is_well_formed = F.col("line_text").rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(names) - 1}}}\z"
    )
    schema = ", ".join(f"{name} string" for name in names)
    return F.when(
        in_book(book) & is_well_formed, F.from_csv("line_text", schema, {"escape": '"'})
    )


def _raw_field(name: str) -> Column:
    books_with_field = (book for book in BOOKS if name in get_file_fields(book))
    return F.coalesce(*(f"{book.name}_fields.{name}" for book in books_with_field))


def _first_validation_error() -> Column:
    def build_error(reason: str, column: Column) -> Column:
        return F.struct(F.lit(reason).alias("reason"), column.alias("column_name"))

    def get_header_name(name: str) -> Column:
        return (
            per_book(lambda book: book.ftp_column)
            if name == "vof_cof_rate"
            else F.lit(name)
        )

    has_wrong_field_count = per_book(lambda book: F.isnull(f"{book.name}_fields"))
    checks = [
        (has_wrong_field_count, build_error("field_count", F.lit(None).cast("string")))
    ]
    for name in FIELDS:
        parse_failed = F.isnotnull(_raw_field(name)) & F.isnull(name)
        checks.append((parse_failed, build_error("bad_value", get_header_name(name))))
    for name in FIELDS:
        if name in SNAPSHOTS.not_null:
            checks.append(
                (F.isnull(name), build_error("missing_value", get_header_name(name)))
            )
    missing_days_past_due = in_book(LOANS) & F.isnull("day_past_due")
    return first_match(
        [
            *checks,
            (
                missing_days_past_due,
                build_error("missing_value", F.lit("day_past_due")),
            ),
        ]
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed columns, setting ``reason`` and ``column_name`` if invalid.

    Only the first error is reported, in this order: wrong field count, invalid value, missing
    value. Row order is preserved and no shuffle is needed.
    """
    typed_cols = {
        name: parse_field(
            _raw_field(name), SNAPSHOTS.columns[name], SNAPSHOTS.max_length.get(name)
        )
        for name in FIELDS
    }
    return (
        lines.withColumns(
            {f"{book.name}_fields": _split_fields(book) for book in BOOKS}
        ).withColumns(typed_cols)
        # The generator blocks predicate pushdown on the reason column, which would otherwise
        # reparse each line once per field.
        .select(
            *lines.columns, *FIELDS, F.inline_outer(F.array(_first_validation_error()))
        )
    )


def invalid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(is_invalid()).select(*LINE_KEY, "reason", "column_name")


def repeated_keys(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Find duplicate keys across valid lines and stored rows, and count their distinct versions."""
    incoming = parsed.filter(is_valid()).select(
        "book", *FIELDS, F.lit(False).alias("is_stored")
    )
    return (
        incoming.unionByName(
            stored.select("book", *FIELDS, F.lit(True).alias("is_stored"))
        )
        .groupBy("book", *FIELDS)
        .agg(F.count("*").alias("copies"), F.max("is_stored").alias("is_stored"))
        .groupBy(*SNAPSHOTS.key)
        .agg(
            F.sum("copies").alias("copies"),
            F.max("is_stored").alias("is_stored"),
            F.count("*").alias("versions"),
        )
        .filter(F.col("copies") > 1)
    )


def fingerprint_files(lines: DataFrame) -> DataFrame:
    """Return one row per ``source`` with its ``content`` hash, ``data_lines`` and ``listings``."""
    return lines.groupBy(*FILE_KEY, "source").agg(
        F.bit_xor(F.xxhash64("line_no", "line_text")).alias("content"),
        F.count_if(is_data_line()).alias("data_lines"),
        F.collect_set("listing").alias("listings"),
    )


def flag_existing_keys(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Flag rows whose key already exists in ``stored``.

    Adds ``is_stored``, ``held_by`` (the file that loaded the key) and ``is_taken`` (the key was
    loaded from another source). A key already loaded by the same file comes from an interrupted
    import. It is not treated as a conflict, so a retry gives the same results as the first attempt.
    """
    existing_keys = stored.select(
        *SNAPSHOT_KEY, F.col("file_id").alias("held_by"), F.lit(True).alias("is_stored")
    )
    has_conflict = F.col("is_stored") & ~F.col("held_by").eqNullSafe(F.col("file_id"))
    joined = df.join(existing_keys, SNAPSHOT_KEY, "left").fillna({"is_stored": False})
    return joined.withColumn("is_taken", has_conflict)


def deduplicate_lines(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first valid line for each key, with the flags from :func:`flag_existing_keys`."""
    valid = parsed.filter(is_valid()).select(*LINE_KEY, *FIELDS)
    return flag_existing_keys(
        earliest_per_key(valid, SNAPSHOT_KEY, ["file_id", "line_no"]), stored
    )


def rejected_lines(parsed: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return every data line that is not loaded, with its text and rejection reason.

    A key conflict is ``DUPLICATE_KEY`` if the key came from an earlier line, and ``KEY_EXISTS`` if
    it came from elsewhere. The join to ``deduplicated`` uses the line's position, which is unique,
    rather than the snapshot key, which may have any number of duplicates.
    """
    has_conflict = F.col("is_taken")
    checks = [
        (has_conflict & F.isnull("held_by"), KEY_EXISTS),
        (has_conflict | has_conflict.isNull(), DUPLICATE_KEY),
    ]
    reason = F.coalesce("reason", first_match(checks))
    return (
        parsed.filter(is_data_line())
        .join(
            deduplicated.select(*LINE_KEY, "is_taken", "held_by"),
            ["line_no", *FILE_KEY],
            "left",
        )
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
        .select(REJECTED_LINES.names)
    )


def _count_lines(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy(*FILE_KEY, "content").agg(
        F.count_if(is_data_line()).alias("data_lines"),
        F.count_if(is_invalid()).alias("invalid_lines"),
    )


def get_lenient_import_results(parsed: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return per-file results of a line-by-line import, including the number of rows added."""
    added_counts = deduplicated.groupBy(FILE_KEY).agg(
        F.count_if(~F.col("is_taken")).alias("rows_added")
    )
    status = F.when(F.col("rows_added") == F.col("data_lines"), LOADED).otherwise(
        PARTLY_LOADED
    )
    files = (
        _count_lines(parsed)
        .join(added_counts, FILE_KEY, "left")
        .fillna({"rows_added": 0})
    )
    return files.withColumn("verdict", status)


def get_strict_import_results(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return per-file results of an all-or-nothing import, as if files were loaded sequentially."""
    key_counts = parsed.filter(is_valid()).groupBy(*SNAPSHOT_KEY, "file_id").count()
    keys = materialize(flag_existing_keys(key_counts, stored))
    key_stats = keys.groupBy(FILE_KEY).agg(
        F.max("count").alias("most_copies"), F.max("is_taken").alias("any_taken")
    )
    file_checks = [
        (F.col("invalid_lines") > 0, INVALID_LINES),
        (F.col("most_copies") > 1, DUPLICATE_KEY),
        (F.col("any_taken"), KEY_EXISTS),
    ]
    files = _count_lines(parsed).join(key_stats, FILE_KEY, "left")
    files = materialize(files.withColumn("fault", first_match(file_checks)))

    incoming_keys = keys.join(files.filter(F.isnull("fault")), FILE_KEY, "left_semi")
    rejected = _find_rejected_files(_find_key_conflicts(incoming_keys)).withColumn(
        "beaten", F.lit(KEY_EXISTS)
    )
    status = F.coalesce("fault", "beaten", F.lit(LOADED))
    return files.join(rejected, FILE_KEY, "left").select(
        *FILE_KEY,
        "content",
        "data_lines",
        "invalid_lines",
        status.alias("verdict"),
        F.when(status == LOADED, F.col("data_lines")).otherwise(0).alias("rows_added"),
    )


def _find_key_conflicts(incoming_keys: DataFrame) -> DataFrame:
    """Return one row per file and key conflict, with ``contest`` identifying the conflict.

    Keys shared only by the same two files are collapsed into a single conflict.
    """
    # The input has at most one row per key and file, so the row count is the file count.
    key_window = Window.partitionBy(SNAPSHOT_KEY)
    file_count = F.count("*").over(key_window)
    conflict_id = F.struct(
        F.min("file_id").over(key_window).alias("first_file"),
        F.max("file_id").over(key_window).alias("last_file"),
        F.when(file_count > 2, F.struct("process_dt", "account_id")).alias("key"),
    )
    annotated = incoming_keys.select(
        *FILE_KEY, conflict_id.alias("contest"), file_count.alias("claimants")
    )
    return annotated.filter(F.col("claimants") > 1).drop("claimants").distinct()


def _find_rejected_files(conflicts: DataFrame) -> DataFrame:
    """Return the files that share a key with an earlier accepted file.

    A file is accepted if it is the earliest in all of its conflicts, and the files it conflicts
    with are rejected. This may unblock files that were only preceded by rejected ones, so the
    process repeats until every file is resolved.
    """
    conflict_key = ["book", "contest"]
    is_earliest = F.col("file_id") == F.min("file_id").over(
        Window.partitionBy(conflict_key)
    )
    pending = materialize(conflicts)
    rejected = pending.select(FILE_KEY).limit(0)
    while not pending.isEmpty():
        by_file = pending.withColumn("leads", is_earliest).groupBy(FILE_KEY)
        file_status = by_file.agg(F.bool_and("leads").alias("wins"))
        accepted = file_status.filter("wins")
        resolved = pending.join(accepted, FILE_KEY, "left_semi")
        newly_rejected = pending.join(resolved, conflict_key, "left_semi").join(
            accepted, FILE_KEY, "left_anti"
        )
        rejected = materialize(
            rejected.unionByName(newly_rejected.select(FILE_KEY).distinct())
        )
        pending = materialize(
            pending.join(accepted, FILE_KEY, "left_anti").join(
                rejected, FILE_KEY, "left_anti"
            )
        )
    return rejected
