"""Shared storage I/O for tasks that read or write custom file formats."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tenorbook.sources.folders import Folder


def qualify_folder(spark: SparkSession, path: str) -> Folder:
    """Return the folder with a fully qualified path that resolves identically on every node."""
    folder = Folder(spark, str(path))
    return Folder(
        spark, folder.file_system.makeQualified(folder.hadoop_path).toString()
    )


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create an output folder, raising ``FileExistsError`` if it exists and is not empty."""
    folder = qualify_folder(spark, path)
    if folder.glob("*"):
        raise FileExistsError(f"{folder.path} is not empty")
    return folder.create()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    scheme, _, rest = path.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def open_file(path: str) -> pa.NativeFile:
    filesystem, file_path = _resolve_filesystem(path)
    return filesystem.open_input_file(file_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a hidden temp file and rename on success, so failed tasks publish no partial output."""
    filesystem, file_path = _resolve_filesystem(path)
    temp_path = f"{file_path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, file_path)
