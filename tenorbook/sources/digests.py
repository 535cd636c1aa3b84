"""Cached daily aggregates (digests) that avoid rescanning unchanged date partitions.

Each digest is tagged with the version of its source partition, a hash of the partition's file
names. Every write creates new files, so imports and corrections invalidate the cache
implicitly.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, nullcontext
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame

from tenorbook.functions.dates import in_dates
from tenorbook.sources.frames import from_arrow
from tenorbook.sources.tables import DatePartitionedTable


class Digests:
    """Loads cached digests for ``days`` (default: all) and recomputes stale or missing ones.

    ``aggregate_fn`` must return a bounded number of rows per day, since ``current`` holds them on
    the driver. ``settings`` describes any other dependencies and is part of the version hash.
    """

    def __init__(
        self,
        source_table: DatePartitionedTable,
        digest_table: DatePartitionedTable,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        days: Collection[date] | None = None,
        settings: str = "",
    ):
        self._table = digest_table
        self._settings = settings
        source_table.recover()
        digest_table.recover()
        with ThreadPoolExecutor(max_workers=1) as pool:
            cache_future = pool.submit(lambda: digest_table.read(days).toArrow())
            accounts_df = source_table.read(days)
            versions = self.versions_of(accounts_df)
            cached = cache_future.result()
        cached_versions = zip(
            cached["process_dt"].to_pylist(), cached["version"].to_pylist()
        )
        is_current = pa.array(
            [versions.get(day) == version for day, version in cached_versions],
            pa.bool_(),
        )
        self.current = cached.filter(is_current).drop_columns("version")

        target_days = versions.keys() if days is None else versions.keys() & days
        self._outdated = {
            day: versions[day] for day in target_days - get_digest_dates(self.current)
        }
        if self._outdated:
            recomputed = aggregate_fn(
                accounts_df.filter(in_dates(self._outdated))
            ).toArrow()
            recomputed = recomputed.select(self.current.column_names).cast(
                self.current.schema
            )
            self.current = pa.concat_tables([self.current, recomputed])

    @property
    def rows(self) -> DataFrame:
        return from_arrow(self._table.folder.spark, self.current)

    def versions_of(self, accounts_df: DataFrame) -> dict[date, str]:
        """Compute a version hash per date partition from the input files of ``accounts_df``."""
        files_by_day = defaultdict(list)
        for path in accounts_df.inputFiles():
            *_, book_dir, _, day_dir, file_name = path.split("/")
            files_by_day[date.fromisoformat(day_dir.partition("=")[2])].append(
                f"{book_dir}/{file_name}"
            )
        return {
            day: hashlib.sha256(
                "\n".join([self._settings, *sorted(files)]).encode()
            ).hexdigest()
            for day, files in files_by_day.items()
        }

    def store(self) -> None:
        """Write the recomputed digests to the digest table."""
        with self.storing(self.current, {}):
            pass

    def storing(
        self, digests: pa.Table, new_versions: Mapping[date, str]
    ) -> AbstractContextManager:
        """Return a context manager that writes ``digests`` for stale and rewritten partitions."""
        if not (versions := {**self._outdated, **new_versions}):
            return nullcontext()
        row_versions = pa.array(
            map(versions.get, digests["process_dt"].to_pylist()), pa.string()
        )
        digests = digests.append_column("version", row_versions).filter(
            row_versions.is_valid()
        )
        digests_df = from_arrow(self._table.folder.spark, digests)
        return self._table.replacing_days(digests_df, day_count=len(versions))


def get_digest_dates(digests: pa.Table) -> set[date]:
    return set(digests["process_dt"].unique().to_pylist())
