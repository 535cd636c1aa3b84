"""Readers for Parquet extracts of the bank's systems, stored as ``<folder>/<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorbook import schemas
from tenorbook.books import BOOKS, DEPOSITS, LOANS, Book
from tenorbook.sources.folders import Folder

SNAPSHOT_TABLES = {DEPOSITS: "deposit_snapshots", LOANS: "loan_snapshots"}
STAGED_TABLES = {DEPOSITS: "staged_deposits", LOANS: "staged_loans"}
LINE_TABLES = {DEPOSITS: "deposit_file_lines", LOANS: "loan_file_lines"}
TABLES = {
    **{SNAPSHOT_TABLES[book]: schemas.BOOK_SNAPSHOTS[book] for book in BOOKS},
    **{STAGED_TABLES[book]: schemas.BOOK_SNAPSHOTS[book] for book in BOOKS},
    **dict.fromkeys(LINE_TABLES.values(), schemas.ARCHIVED_LINES),
    "snapshot_corrections": schemas.CORRECTIONS,
    "funding_indicators": schemas.INDICATORS,
    "indicator_changes": schemas.INDICATOR_CHANGES,
    "indicator_drafts": schemas.INDICATOR_DRAFTS,
    "customer_branches": schemas.CUSTOMER_BRANCHES,
    "manual_reports": schemas.MANUAL_REPORTS,
    "run_log": schemas.RUN_LOG,
    "run_requests": schemas.RUN_REQUESTS,
}


def normalize_snapshots(df: DataFrame, book: Book) -> DataFrame:
    """Map one book's rows to the unified snapshot schema. Supports streaming DataFrames."""
    source_exprs = {"book": f"'{book.name}'", "vof_cof_rate": book.ftp_column}
    if book is DEPOSITS:
        source_exprs["day_past_due"] = "CAST(NULL AS INT)"
    return df.selectExpr(
        *(f"{source_exprs.get(c, c)} AS {c}" for c in schemas.SNAPSHOTS.names)
    )


def union_books(deposits_df: DataFrame, loans_df: DataFrame) -> DataFrame:
    return normalize_snapshots(deposits_df, DEPOSITS).unionByName(
        normalize_snapshots(loans_df, LOANS)
    )


@dataclass(frozen=True)
class ExtractReader:
    """Reads the tables of an extract folder with their declared schemas."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name].ddl).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def book(self, book: Book) -> DataFrame:
        """Read one book's snapshots with their source column names."""
        return self.table(SNAPSHOT_TABLES[book])

    def snapshots(self, *books: Book) -> DataFrame:
        """Read snapshots for the given books (default: both) in the unified schema."""
        book_dfs = (
            normalize_snapshots(self.book(book), book) for book in books or BOOKS
        )
        return reduce(DataFrame.unionByName, book_dfs)

    def file_lines(self, *books: Book) -> DataFrame:
        """Read archived CSV lines for the given books (default: both)."""
        book_dfs = (
            self.table(LINE_TABLES[book]).withColumn("book", F.lit(book.name))
            for book in books or BOOKS
        )
        return reduce(DataFrame.unionByName, book_dfs).drop("received_at")

    def indicators(self) -> DataFrame:
        return self.table("funding_indicators")

    def indicator_changes(self) -> DataFrame:
        return self.table("indicator_changes")

    def corrections(self) -> DataFrame:
        return self.table("snapshot_corrections")

    def run_log(self) -> DataFrame:
        return self.table("run_log")

    def run_requests(self) -> DataFrame:
        return self.table("run_requests")


class ExtractStreamReader(ExtractReader):
    """Reads extract tables as streams, watching each ``<table>.parquet`` folder for new files."""

    def table(self, name: str) -> DataFrame:
        folder = Folder(self.spark, f"{self.folder}/{name}.parquet").create()
        reader = self.spark.readStream.schema(TABLES[name].ddl)
        return reader.option("recursiveFileLookup", "true").parquet(folder.path)
