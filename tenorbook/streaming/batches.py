"""Shared streaming utilities: ``foreachBatch`` query setup and idempotent sinks."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenorbook.schemas import TableSchemaSpec
from tenorbook.sources.folders import Folder
from tenorbook.sources.scratch import OwnedFolder, scratch_scope
from tenorbook.sources.staging import write_if_absent
from tenorbook.sources.tables import AppendOnlyTable, apply_defaults


def start_foreach_batch(
    stream_df: DataFrame,
    folder: Folder,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its checkpoint under ``folder``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is None, the query processes
    all available input and stops.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (folder / "checkpoint").path)
        .trigger(**trigger)
        .foreachBatch(process_in_scratch_scope)
        .start()
    )


@dataclass(frozen=True)
class BatchTable:
    """An exactly-once sink that writes each micro-batch to its own partition.

    Batch IDs come from the stream's checkpoint, so keep or reset the table and checkpoint together.
    """

    folder: Folder
    spec: TableSchemaSpec

    def append(self, df: DataFrame, batch_id: int) -> None:
        write_if_absent(apply_defaults(df, self.spec), self.folder, f"batch={batch_id}")

    def read(self) -> DataFrame:
        return (
            AppendOnlyTable(self.folder, self.spec.extended(batch="bigint"))
            .read()
            .drop("batch")
        )


@dataclass(frozen=True)
class BatchStateStore:
    """Persists state between micro-batches.

    Each batch writes to its own folder, so a replayed batch can still read the previous state.
    A running job deletes the folders it wrote once they are no longer needed for replay.
    """

    folder: Folder
    _written: deque[OwnedFolder] = field(default_factory=deque, init=False)

    def received(self, batch_id: int, template_df: DataFrame) -> DataFrame:
        """Read the previous batch's state using the schema of ``template_df``."""
        if batch_id == 0:
            return template_df.limit(0)
        state_dir = self.folder / f"after-{batch_id - 1}"
        return self.folder.spark.read.schema(template_df.schema).parquet(state_dir.path)

    def hand_on(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Save ``df`` as the state for the next batch and return the stored copy."""
        if state_dir := write_if_absent(df, self.folder, f"after-{batch_id}"):
            self._written.append(state_dir)
        while len(self._written) > 2:
            self._written.popleft().discard()
        return self.received(batch_id + 1, df)
