"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet, so they survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tenorbook.sources.folders import Folder


class OwnedFolder(Folder):
    """A folder created by this process. The library never deletes any other kind of folder."""

    @classmethod
    def inside(cls, parent: Folder, prefix: str) -> OwnedFolder:
        return cls(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)

    def discard(self) -> None:
        self.file_system.delete(self.hadoop_path, True)


_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tenorbook-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def new_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a uniquely named folder under the scratch root, without creating it."""
    folder = OwnedFolder.inside(get_scratch_root(spark) / "tenorbook", prefix)
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders created inside the block and delete them on exit.

    DataFrames built in the block may read those folders, so they must be consumed before it exits.
    """
    scoped_folders: list[OwnedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.discard()


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, to truncate its lineage and get size statistics.

    If the result must outlive a ``scratch_scope``, pass a ``folder`` allocated before entering it.
    """
    spark = df.sparkSession
    folder = folder or new_scratch_folder(spark, "rows")
    df.write.parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)
