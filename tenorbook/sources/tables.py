"""Parquet tables with declared schemas. Each table supports one writer at a time."""

from __future__ import annotations

import io
from collections.abc import Collection, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from datetime import date, datetime

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenorbook.errors import ConstraintError
from tenorbook.functions.dates import DAY_KEY, month_start, in_dates
from tenorbook.schemas import TableSchemaSpec
from tenorbook.sources.folders import Folder
from tenorbook.sources.frames import fits_size_limit, create_local_df
from tenorbook.sources.splits import small_splits
from tenorbook.sources.staging import finish_pending_commit, staged, write_if_absent

SMALL_WRITE_BYTES = 16 * 1024 * 1024
SMALL_WRITE_TASKS = 32

# A write skips the shuffle if every task can sort its rows in memory and it won't create too many
# small files: beyond a few files per day, each extra file must be justified by enough rows.
ROWS_PER_TASK = 4_000_000
FILES_PER_DAY = 3
ROWS_PER_EXTRA_FILE = 50_000

_SCHEMA_FILE = "_schema.ddl"


def apply_defaults(
    df: DataFrame, spec: TableSchemaSpec, now: datetime | None = None
) -> DataFrame:
    """Conform ``df`` to the table schema, filling in missing columns.

    A missing column gets its default, the current timestamp or null. Explicit nulls are preserved
    so that constraint checks can detect them. ``day_key`` is always derived from ``process_dt``.
    """
    input_columns = set(df.columns)
    now_literal = f"'{(now or datetime.now()).isoformat()}'"

    def get_expr(name: str) -> object:
        if name == "day_key":
            return DAY_KEY
        if name in input_columns:
            return name
        return now_literal if name in spec.stamped else spec.defaults.get(name, "NULL")

    columns = spec.columns.items()
    return df.selectExpr(
        *(f"CAST({get_expr(name)} AS {dtype}) AS {name}" for name, dtype in columns)
    )


def _parquet_sql(folder: Folder) -> str:
    return f"parquet.`{folder.path.replace('`', '``')}`"


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table, such as a log or a quarantine table."""

    folder: Folder
    spec: TableSchemaSpec

    def create(self) -> None:
        """Create the table folder and its schema file, or validate the existing schema file."""
        self.folder.create().write_note(_SCHEMA_FILE, self.spec.ddl)
        if (stored_ddl := self.folder.read_note(_SCHEMA_FILE)) != self.spec.ddl:
            raise ConstraintError(
                f"{self.folder.path} holds a table with other columns: {stored_ddl}"
            )

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return create_local_df(self.folder.spark, [], self.spec.ddl)
        return self.folder.spark.read.schema(self.spec.ddl).parquet(self.folder.path)

    def append(self, df: DataFrame) -> None:
        apply_defaults(df, self.spec).write.mode("append").parquet(self.folder.path)

    def append_missing(self, df: DataFrame) -> None:
        """Append only rows whose key is not already in the table, making the write idempotent."""
        if self.folder.exists():
            key_columns = list(self.spec.key)
            df = df.join(self.read().select(key_columns), key_columns, "left_anti")
        self.append(df.hint("rebalance"))


@dataclass(frozen=True)
class VersionedTable:
    """A small table that is overwritten atomically.

    Each write creates a new version folder, and readers use the latest version.
    """

    folder: Folder
    spec: TableSchemaSpec

    def _versions(self) -> list[Folder]:
        return self.folder.glob("version-*")

    def read(self) -> DataFrame:
        if versions := self._versions():
            return AppendOnlyTable(versions[-1], self.spec).read()
        return create_local_df(self.folder.spark, [], self.spec.ddl)

    def live_sql(self) -> str:
        """Return SQL that reads the latest version at query time. A version must exist."""
        version_expr = "regexp_extract(_metadata.file_path, '.*/version-([0-9]+)/')"
        ranked_sql = f"SELECT *, rank() OVER (ORDER BY {version_expr} DESC) AS age"
        source = _parquet_sql(self.folder / "version-*")
        return f"SELECT {', '.join(self.spec.names)} FROM ({ranked_sql} FROM {source}) WHERE age = 1"

    def replace(self, df: DataFrame) -> None:
        latest = max(
            (int(v.name.removeprefix("version-")) for v in self._versions()), default=0
        )
        conformed_df = apply_defaults(df, self.spec).hint("rebalance")
        write_if_absent(conformed_df, self.folder, f"version-{latest + 1:08d}")


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by month and then by the date column named in ``day``.

    A day or month can be read without listing the whole table, and a day can be overwritten without
    rewriting other partitions. ``by_book`` adds a top-level partition per book, each readable as a
    standalone table.
    """

    folder: Folder
    spec: TableSchemaSpec
    by_book: bool = False
    day: str = "process_dt"

    @property
    def _levels(self) -> list[str]:
        return [*(["book"] if self.by_book else []), "month_start", self.day]

    @property
    def _day_columns(self) -> list[str]:
        return [column for column in self._levels if column != "month_start"]

    def create(self) -> None:
        AppendOnlyTable(self.folder, self.spec).create()

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``days``."""
        month_dirs = self._months(days)
        if not month_dirs:
            return create_local_df(self.folder.spark, [], self.spec.ddl)
        reader = self.folder.spark.read.schema(f"{self.spec.ddl}, month_start date")
        df = reader.option("basePath", self.folder.path).parquet(
            *(m.path for m in month_dirs)
        )
        if days is not None:
            df = df.where(in_dates(days, self.day))
        return df.selectExpr(self.spec.names)

    def live_sql(self) -> str:
        """Return SQL that reads the table with a fresh file listing on every run.

        Also writes the schema to the Parquet summary file so that the SQL works on an empty table.
        """
        summary_file = io.BytesIO()
        pq.write_metadata(
            to_arrow_schema(StructType.fromDDL(self.spec.ddl)), summary_file
        )
        self.folder.create().write_note("_common_metadata", summary_file.getvalue())
        columns = (
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in self.spec.columns.items()
        )
        return f"SELECT {', '.join(columns)} FROM {_parquet_sql(self.folder)}"

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.folder.path)

    def load(self, df: DataFrame) -> None:
        """Like :meth:`append`, for bulk input that is cheap to scan twice, such as a file source.

        Skips the shuffle if the input is already roughly clustered by date.
        """
        if fits_size_limit(df, SMALL_WRITE_BYTES):
            self.append(df)
            return
        with small_splits(df.sparkSession):
            writer = self._writer(df, in_place=self._comes_by_day(df))
            writer.mode("append").parquet(self.folder.path)

    def replace_days(self, df: DataFrame, days: Collection[date] = ()) -> None:
        """Overwrite each date partition present in ``df``, which may read from this same table.

        Partitions for ``days`` that have no rows in ``df`` are dropped.
        """
        with self.replacing_days(df, days):
            pass

    @contextmanager
    def replacing_days(
        self,
        df: DataFrame,
        days: Collection[date] = (),
        day_count: int | None = None,
        in_place: bool = False,
    ) -> Iterator[DatePartitionedTable]:
        """Like :meth:`replace_days`, but stage the write and commit only if the block succeeds.

        Yields the staged partitions as a separate table. Passing ``day_count``, the number of dates
        in ``df``, can avoid a shuffle. Set ``in_place`` to skip the shuffle when ``df`` was read
        from date partitions and has not been shuffled since.
        """
        self.recover()
        with staged(
            self.folder, len(self._levels), self._day_folders(days)
        ) as staging_dir:
            with small_splits(df.sparkSession) if in_place else nullcontext():
                self._writer(df, day_count == 1, in_place).parquet(staging_dir.path)
            yield replace(self, folder=staging_dir)

    def recover(self) -> None:
        """Complete any commit interrupted by a crash. Jobs call this before reading."""
        finish_pending_commit(self.folder)

    def _months(self, days: Collection[date] | None) -> list[Folder]:
        month_starts = (
            {"*"} if days is None else {day.replace(day=1).isoformat() for day in days}
        )
        if not month_starts:
            return []
        pattern = "month_start={" + ",".join(sorted(month_starts)) + "}"
        return self.folder.glob(f"book=*/{pattern}" if self.by_book else pattern)

    def _day_folders(self, days: Collection[date]) -> list[Folder]:
        pattern = self.day + "={" + ",".join(day.isoformat() for day in days) + "}"
        return [
            folder
            for month_dir in self._months(days)
            for folder in month_dir.glob(pattern)
        ]

    def _comes_by_day(self, df: DataFrame) -> bool:
        files_df = df.groupBy(
            F.spark_partition_id().alias("task"), *self._day_columns
        ).count()
        num_partitions = F.count_distinct(F.struct(*self._day_columns))
        max_files = (
            num_partitions * FILES_PER_DAY + F.sum("count") / ROWS_PER_EXTRA_FILE
        )
        within_limits = (F.count("*") <= max_files) & (
            F.max("task_rows") <= ROWS_PER_TASK
        )
        stats_df = files_df.withColumn(
            "task_rows", F.sum("count").over(Window.partitionBy("task"))
        )
        return bool(stats_df.agg(within_limits).first()[0])

    def _writer(
        self, df: DataFrame, single_day: bool = False, in_place: bool = False
    ) -> DataFrameWriter:
        conformed_df = apply_defaults(df, self.spec).withColumn(
            "month_start", month_start(self.day)
        )
        if in_place:
            output_df = conformed_df
        elif not fits_size_limit(df, SMALL_WRITE_BYTES):
            # Rebalancing splits a large date partition across multiple tasks and files.
            output_df = conformed_df.hint("rebalance", *self._day_columns)
        elif single_day:
            output_df = conformed_df.coalesce(1)
        else:
            # File creation dominates the cost, so write even tiny date partitions in parallel.
            num_tasks = min(
                self.folder.spark.sparkContext.defaultParallelism, SMALL_WRITE_TASKS
            )
            output_df = conformed_df.repartition(num_tasks, *self._day_columns)
        return output_df.write.partitionBy(*self._levels)
