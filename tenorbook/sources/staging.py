"""Crash-safe folder replacement using staged commits.

Spark's overwrite mode deletes existing files before moving the new ones in, so a crash between
the two steps loses data. This module writes new folders to a staging location and then renames
them into place. Replaced folders are never deleted: they are backed up under ``_replaced`` by
timestamp, as an audit trail of what each correction or rerun changed.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame

from tenorbook.sources.folders import Folder
from tenorbook.sources.scratch import OwnedFolder

_VISIBLE_GLOB = "[^_.]*"
_COMMIT_MARKER = "_DECIDED"


@contextmanager
def staged(
    root: Folder, depth: int, folders_to_drop: Collection[Folder] = ()
) -> Iterator[Folder]:
    """Yield a staging folder whose subfolders replace those of ``root`` on exit.

    Folders are replaced ``depth`` levels down. Those in ``folders_to_drop`` are removed even if no
    replacement is staged. If the block raises, ``root`` is unchanged. If the job crashes during
    the commit, :func:`finish_pending_commit` completes it.
    """
    finish_pending_commit(root)
    commit_dir = OwnedFolder.inside(
        root / "_pending", f"{datetime.now():%Y%m%dT%H%M%S}"
    )
    try:
        yield commit_dir / "new"
    except Exception:
        commit_dir.discard()
        raise
    rel_paths = (folder.tail(depth) for folder in folders_to_drop)
    dropped = [
        rel_path
        for rel_path in rel_paths
        if not (commit_dir / "new" / rel_path).exists()
    ]
    commit_dir.write_note(
        _COMMIT_MARKER, json.dumps({"depth": depth, "dropped": dropped})
    )
    finish_pending_commit(root)
    backup = OwnedFolder(root.spark, (root / "_replaced" / commit_dir.name).path)
    if not (backup / "old").exists():
        backup.discard()


def finish_pending_commit(root: Folder) -> None:
    """Complete any commit that was fully staged but not fully applied. Idempotent."""
    for commit_dir in root.glob("_pending/*"):
        if marker_json := commit_dir.read_note(_COMMIT_MARKER):
            manifest = json.loads(marker_json)
            for rel_path in manifest["dropped"]:
                _move_to_backup(root, commit_dir, rel_path)
            _promote_staged_folders(
                root, commit_dir, commit_dir / "new", level=1, depth=manifest["depth"]
            )
            commit_dir.move_to((root / "_replaced").create() / commit_dir.name)


def list_backups_before(root: Folder, cutoff: date) -> list[Folder]:
    """List the table backups under ``root`` created before ``cutoff``. No job reads them."""
    return [
        backup
        for backup in root.glob("*/_replaced/*")
        if backup.name < f"{cutoff:%Y%m%d}"
    ]


def _move_to_backup(root: Folder, commit_dir: Folder, rel_path: str) -> None:
    if (root / rel_path).exists():
        (commit_dir / "old" / rel_path.rpartition("/")[0]).create()
        (root / rel_path).move_to(commit_dir / "old" / rel_path)


def _promote_staged_folders(
    root: Folder, commit_dir: Folder, staging_dir: Folder, level: int, depth: int
) -> None:
    for folder in staging_dir.glob(_VISIBLE_GLOB):
        rel_path = folder.tail(level)
        if level < depth and (root / rel_path).exists():
            _promote_staged_folders(root, commit_dir, folder, level + 1, depth)
        else:
            _move_to_backup(root, commit_dir, rel_path)
            folder.move_to(root / rel_path)


def write_if_absent(df: DataFrame, parent: Folder, name: str) -> OwnedFolder | None:
    """Atomically write a new Parquet folder and return it, or return None if it already exists."""
    if (parent / name).exists():
        return None
    staging_dir = OwnedFolder.inside(parent, "_draft")
    try:
        df.write.parquet(staging_dir.path)
    except Exception:
        staging_dir.discard()
        raise
    staging_dir.move_to(parent / name)
    return OwnedFolder(parent.spark, (parent / name).path)
