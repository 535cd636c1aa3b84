"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property, lru_cache
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


@lru_cache(maxsize=8)
def _get_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


@lru_cache(maxsize=8)
def _get_file_system(spark: SparkSession, scheme: str, host: str):
    root = _get_path_class(spark)(f"{scheme}://{host}/" if scheme else "/")
    return root.getFileSystem(spark._jsc.hadoopConfiguration())


@dataclass(frozen=True)
class Folder:
    """A path wrapper with file system operations that DataFrame readers and writers lack."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.tail(1)

    def tail(self, levels: int) -> str:
        """Return the last ``levels`` components of the path."""
        return "/".join(self.path.rstrip("/").split("/")[-levels:])

    @cached_property
    def hadoop_path(self):
        return _get_path_class(self.spark)(self.path)

    @property
    def file_system(self):
        return _get_file_system(self.spark, *urlsplit(self.path)[:2])

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def create(self) -> Folder:
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def glob(self, pattern: str) -> list[Folder]:
        """Return the entries matching ``pattern``, sorted by path."""
        statuses = self.file_system.globStatus((self / pattern).hadoop_path) or []
        paths = sorted(status.getPath().toString() for status in statuses)
        return [Folder(self.spark, path) for path in paths]

    def move_to(self, target: Folder) -> None:
        """Rename to ``target``, whose parent must exist."""
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_note(self, name: str, content: str | bytes = "") -> None:
        """Atomically write a small file to the folder, unless it already exists."""
        if (self / name).exists():
            return
        temp_file = self / f"{name}.{uuid.uuid4().hex}"
        with closing(self.file_system.create(temp_file.hadoop_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        temp_file.move_to(self / name)

    def read_note(self, name: str) -> str | None:
        if not (self / name).exists():
            return None
        with closing(self.file_system.open((self / name).hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()
