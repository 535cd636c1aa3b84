"""Shuffle billions of small records in compressed batches instead of one Spark row per record."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tenorbook.llm.arrays import mark_run_starts
from tenorbook.llm.tasks import Columns, map_groups

FAN_OUT = 1024
MESSAGE_SCHEMA = "hub long, lane long, parcel binary"


def compress_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Delta-encode and compress equal-length 64-bit columns. Best for constant or sorted data."""
    deltas = np.diff(np.stack([column.view(np.int64) for column in columns]), prepend=0)
    byte_planes = deltas.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return zstandard.compress(byte_planes.tobytes(), 1)


def decompress_columns(payload: bytes, column_count: int) -> np.ndarray:
    """Decode a ``compress_columns`` payload into an int64 matrix with one row per input column."""
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        column_count, 8, -1
    )
    deltas = np.empty((column_count, byte_planes.shape[2], 8), np.uint8)
    for byte in range(8):
        deltas[:, :, byte] = byte_planes[:, byte]
    return np.cumsum(deltas.view(np.int64)[:, :, 0], axis=1)


@dataclass(frozen=True)
class ShuffleRoute:
    """A multi-hop shuffle plan from N numbered senders to N numbered targets.

    With a million senders each writing to every target, a message would hold just one record. Each
    task therefore writes to at most ``fan_out`` buckets (the ``hub`` column). With more targets
    than that, each bucket covers a range of targets, and relay tasks merge the messages from a
    small group of senders (the ``lane`` column) and repartition them into narrower ranges.
    """

    targets: int
    fan_out: int = FAN_OUT

    @property
    def strides(self) -> list[int]:
        """The number of targets per bucket at each hop. The last hop has one target per bucket."""
        hop_count = 1
        while self.fan_out**hop_count < self.targets:
            hop_count += 1
        branching_factor = math.ceil(self.targets ** (1 / hop_count))
        return [branching_factor**hop for hop in reversed(range(hop_count))]

    def address(
        self,
        sender: int,
        targets: np.ndarray,
        serialize: Callable[[np.ndarray], bytes],
        hop: int = 0,
    ) -> Columns:
        """Build one message per target bucket, calling ``serialize`` with its record indices."""
        stride = self.strides[hop]
        buckets = targets // stride
        order = np.argsort(buckets, kind="stable")
        bucket_starts = np.flatnonzero(mark_run_starts(buckets[order]))
        return {
            "hub": buckets[order[bucket_starts]],
            "lane": np.full(len(bucket_starts), sender % stride),
            "parcel": [
                serialize(indices) for indices in np.split(order, bucket_starts)[1:]
            ],
        }

    def deliver(
        self, messages: DataFrame, relay: Callable[[int, pa.Table], Columns]
    ) -> GroupedData:
        """Group messages by target, using ``relay(hop, messages)`` to repartition between hops."""
        for hop in range(1, len(self.strides)):
            messages = map_groups(
                messages.groupBy("hub", "lane"), partial(relay, hop), MESSAGE_SCHEMA
            )
        return messages.groupBy("hub")


@dataclass(frozen=True)
class ShuffleChannel:
    """Shuffles records with ``width`` 64-bit fields over a ``ShuffleRoute``."""

    route: ShuffleRoute
    width: int

    def send(
        self, sender: int, targets: np.ndarray, *fields: np.ndarray, hop: int = 0
    ) -> Columns:
        def serialize(indices: np.ndarray) -> bytes:
            return compress_columns([column[indices] for column in (targets, *fields)])

        return self.route.address(sender, targets, serialize, hop)

    def deliver(self, messages: DataFrame) -> GroupedData:
        return self.route.deliver(messages, self._relay)

    def receive(self, messages: pa.Table) -> np.ndarray:
        """Decode ``messages`` into one array per field. Record order is not guaranteed."""
        return self._open(messages)[1:]

    def _open(self, messages: pa.Table) -> np.ndarray:
        batches = [
            decompress_columns(payload, self.width + 1)
            for payload in messages["parcel"].to_pylist()
        ]
        return np.concatenate(
            [np.empty((self.width + 1, 0), np.int64), *batches], axis=1
        )

    def _relay(self, hop: int, messages: pa.Table) -> Columns:
        return self.send(messages["lane"][0].as_py(), *self._open(messages), hop=hop)
