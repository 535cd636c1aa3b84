"""Partition a corpus into small shards that support multiple passes in one query.

Deduplication computes corpus-wide occurrence counts and then applies them to the text. The text is
shuffled once, by document id, and Spark reuses that shuffle for every pass. Each shard
pre-aggregates its counts, so even a passage that appears in a third of the corpus sends only one
record per shard. A skewed id with more text than fits in a shard is salted across all shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenorbook.llm.arrays import mark_run_starts
from tenorbook.llm.crowded_ids import SALT_COLUMN, salt_skewed_ids
from tenorbook.llm.exchange import FAN_OUT, MESSAGE_SCHEMA, ShuffleChannel, ShuffleRoute
from tenorbook.llm.tasks import MB, Columns, arrow_schema, to_arrow_table, map_groups

# Hash bits used for bucketing within each counting task: a few hundred buckets per input hash.
CELL_BITS = 28


@dataclass(frozen=True)
class ShardConfig:
    """Partitioning settings. They affect memory use and speed, but never results."""

    shard_bytes: int = 6 * MB
    fan_out: int = FAN_OUT


@dataclass(frozen=True)
class Shard:
    """A batch of documents, sorted by id, salt and text so positions are stable across passes."""

    number: int
    rows: pa.RecordBatch

    @classmethod
    def of(cls, table: pa.Table) -> Shard:
        sorted_table = table.sort_by(
            [(name, "ascending") for name in ("doc_id", SALT_COLUMN, "text")]
        )
        return cls(
            table["_shard"][0].as_py(), sorted_table.combine_chunks().to_batches()[0]
        )

    @property
    def texts(self) -> pa.Array:
        return self.rows["text"]


class ShardedCorpus:
    """Applies functions to each shard of ``docs``, which must have ``doc_id`` and ``text``."""

    def __init__(self, docs: DataFrame, layout: ShardConfig):
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self._docs, total_bytes = salt_skewed_ids(docs, layout.shard_bytes)
        self.route = ShuffleRoute(
            max(math.ceil(total_bytes / layout.shard_bytes), parallelism),
            layout.fan_out,
        )

    def _groups(self) -> GroupedData:
        shard_id = F.pmod(F.xxhash64("doc_id", SALT_COLUMN), F.lit(self.route.targets))
        return self._docs.withColumn("_shard", shard_id).groupBy("_shard")

    def visit(
        self, func: Callable[[Shard], Columns], schema: StructType | str
    ) -> DataFrame:
        return map_groups(self._groups(), lambda table: func(Shard.of(table)), schema)

    def visit_with(
        self,
        messages: GroupedData,
        func: Callable[[Shard, pa.Table], Columns],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each shard with the messages addressed to it and apply ``func``."""
        output_schema = arrow_schema(schema)

        def process_shard(table, shard_messages):
            return to_arrow_table(func(Shard.of(table), shard_messages), output_schema)

        return self._groups().cogroup(messages).applyInArrow(process_shard, schema)

    def visit_with_counts(
        self,
        steps: Sequence[Callable[..., np.ndarray]],
        func: Callable[..., Columns],
        schema: StructType | str,
    ) -> DataFrame:
        """Count each step's hashes across the corpus, then apply ``func`` to each shard.

        Each step, and finally ``func``, receives a shard and the :class:`HashCounts` of all
        previous steps.
        """
        route = self.route
        requests = ShuffleChannel(route, 3)
        responses = ShuffleChannel(route, 3)

        def request_counts(
            step: int, shard: Shard, *previous_counts: HashCounts
        ) -> Columns:
            hashes = steps[step](shard, *previous_counts)
            buckets, counts = np.unique(_cells(hashes, route), return_counts=True)
            shard_ids = np.full(len(buckets), shard.number)
            return requests.send(
                shard.number, buckets >> CELL_BITS, shard_ids, buckets, counts
            )

        def aggregate_counts(step: int, messages: pa.Table) -> Columns:
            shard_ids, buckets, counts = requests.receive(messages)
            order = np.argsort(buckets)
            group_ids = np.cumsum(mark_run_starts(buckets[order]))
            totals = np.bincount(group_ids, counts[order]).astype(np.int64)[group_ids]
            duplicates = order[totals > 1]
            sender = messages["hub"][0].as_py()
            step_ids = np.full(len(duplicates), step)
            return responses.send(
                sender,
                shard_ids[duplicates],
                step_ids,
                buckets[duplicates],
                totals[totals > 1],
            )

        def apply_with_counts(
            visitor: Callable, n_completed: int, shard: Shard, messages: pa.Table
        ) -> Columns:
            step_ids, *columns = responses.receive(messages)
            counts = (
                HashCounts(route, *(column[step_ids == n] for column in columns))
                for n in range(n_completed)
            )
            return visitor(shard, *counts)

        def run_pass(visitor: Callable, output_schema: StructType | str) -> DataFrame:
            if not step_responses:
                return self.visit(visitor, output_schema)
            grouped_responses = responses.deliver(
                reduce(DataFrame.union, step_responses)
            )
            return self.visit_with(
                grouped_responses,
                partial(apply_with_counts, visitor, len(step_responses)),
                output_schema,
            )

        step_responses = []
        for step in range(len(steps)):
            grouped_requests = requests.deliver(
                run_pass(partial(request_counts, step), MESSAGE_SCHEMA)
            )
            step_responses.append(
                map_groups(
                    grouped_requests, partial(aggregate_counts, step), MESSAGE_SCHEMA
                )
            )
        return run_pass(func, schema)


class HashCounts:
    """Corpus-wide occurrence counts for a shard's hashes.

    Hashes that collide in a bucket are counted together, so a count may be an overestimate but
    never an underestimate. All shards get the same count for a hash, and a count of 1 guarantees
    that the hash is unique.
    """

    def __init__(self, route: ShuffleRoute, buckets: np.ndarray, totals: np.ndarray):
        order = np.argsort(buckets)
        self._route = route
        self._cells = np.append(buckets[order], np.iinfo(np.int64).max)
        self._totals = np.append(totals[order], 1)
        self.highest = self._totals.max()

    def of(self, hashes: np.ndarray) -> np.ndarray:
        buckets = _cells(hashes, self._route)
        indices = np.searchsorted(self._cells, buckets)
        return np.where(self._cells[indices] == buckets, self._totals[indices], 1)


def _cells(hashes: np.ndarray, route: ShuffleRoute) -> np.ndarray:
    return (hashes % (route.targets << CELL_BITS)).view(np.int64)
