"""The reporting system's tables, stored under a single root folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tenorbook import schemas
from tenorbook.sources.folders import Folder
from tenorbook.sources.scratch import new_scratch_folder
from tenorbook.sources.tables import (
    DatePartitionedTable,
    AppendOnlyTable,
    VersionedTable,
)


class Warehouse:
    """Catalog of the stored tables. A table that has never been written reads as empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = root = Folder(spark, str(path))
        self.snapshots = DatePartitionedTable(
            root / "snapshots", schemas.STORED_SNAPSHOTS, by_book=True
        )
        self.summary = DatePartitionedTable(root / "summary", schemas.SUMMARY)
        self.day_cells = DatePartitionedTable(
            root / "day_cells", schemas.DAILY_AGGREGATES
        )
        self.day_profiles = DatePartitionedTable(
            root / "day_profiles", schemas.DAILY_PROFILES
        )
        self.correction_ledger = DatePartitionedTable(
            root / "corrections", schemas.CORRECTION_LEDGER
        )
        self.indicators = VersionedTable(root / "indicators", schemas.INDICATORS)
        self.run_log = AppendOnlyTable(root / "run_log", schemas.STORED_RUN_LOG)
        self.backfill_progress = AppendOnlyTable(
            root / "backfill_progress", schemas.BACKFILL_PROGRESS
        )
        self.import_checks = AppendOnlyTable(
            root / "import_checks", schemas.IMPORT_CHECKS
        )
        self.file_verdicts = AppendOnlyTable(
            root / "file_verdicts", schemas.FILE_VALIDATION_RESULTS
        )
        self.file_claims = AppendOnlyTable(root / "file_claims", schemas.FILE_CLAIMS)
        self.seen_files = AppendOnlyTable(root / "seen_files", schemas.SEEN_FILES)
        self.rejected_lines = AppendOnlyTable(
            root / "rejected_lines", schemas.REJECTED_LINES
        )
        self.refused_corrections = AppendOnlyTable(
            root / "refused_corrections", schemas.REJECTED_CORRECTIONS
        )
        self.refused_changes = AppendOnlyTable(
            root / "refused_changes", schemas.REJECTED_CHANGES
        )
        self.dimension_faults = AppendOnlyTable(
            root / "dimension_faults", schemas.DIMENSION_VIOLATIONS
        )
        self.reports = root / "reports"
        self.dashboard = root / "dashboard"
        self.derived = root / "derived"
        self.streams = root / "streams"

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse in scratch storage, for trial runs of jobs."""
        return cls(spark, new_scratch_folder(spark, "warehouse").path)
