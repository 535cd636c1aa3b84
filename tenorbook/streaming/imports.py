"""Streaming import of both books' CSV files from the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenorbook.plans.imports import import_lines
from tenorbook.sources.folders import Folder
from tenorbook.sources.landing import stream_lines
from tenorbook.sources.warehouse import Warehouse
from tenorbook.streaming.batches import start_foreach_batch


def start_import(
    warehouse: Warehouse, landing: str, every: str | None = None
) -> StreamingQuery:
    """Run the line-by-line import on each batch of new files.

    Keys are deduplicated against the stored snapshots, so the stream needs no per-key state or
    watermark and processes lines normally even if they arrive months late.
    """

    def import_batch(batch_df: DataFrame, _batch_id: int) -> None:
        import_lines(warehouse, batch_df)

    lines_df = stream_lines(Folder(warehouse.spark, str(landing)))
    return start_foreach_batch(
        lines_df, warehouse.streams / "import", import_batch, every
    )
