"""Store token ids in raw binary shards, with a minimal perfect hash index on document id.

A store directory contains:

* ``shard-N.bin``: raw little-endian token ids (16-bit if the vocabulary fits, otherwise 32-bit),
  in ascending document id order across all shards. A trainer can memory-map these files.
* ``index-N.npz``: a perfect hash of the document ids in hash partition N and, in slot order, each
  document's fingerprint, shard, offset, length and global token offset.
* ``documents``: a Parquet catalog of document ids and their locations, used for listing.
* ``manifest.json``: written last; a store without it is incomplete.
"""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorbook.llm import files
from tenorbook.llm.arrays import (
    RankBitVector,
    to_binary_array,
    lengths_to_offsets,
    merge_spans,
    mix64,
    mark_run_starts,
)
from tenorbook.llm.crowded_ids import SALT_COLUMN, salt_skewed_ids
from tenorbook.llm.perfect_hash import PerfectHash
from tenorbook.llm.tasks import (
    MB,
    Columns,
    split_into_blocks,
    to_column_dict,
    select_documents,
    map_groups,
    map_partitions,
)
from tenorbook.llm.tokens import Vocabulary
from tenorbook.operators.scaling import broadcast_if_small

SHARD_BYTES = 32 * MB
KEYS_PER_INDEX = 500_000
MANIFEST_FILE = "manifest.json"

_LOCATION_FIELDS = ("shard", "offset", "n_tokens", "start")
_CATALOG_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
_TOKENS_PER_READ = 2_000_000


def write_token_store(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    shard_bytes: int = SHARD_BYTES,
    keys_per_index: int = KEYS_PER_INDEX,
) -> TokenStore:
    """Tokenize ``docs`` into a new store at ``path``, with about ``shard_bytes`` of text per shard.

    Null or empty text is encoded as just the end-of-document token. Rows with the same id are all
    written, sorted by text, and the index points to the first. Fails if the directory is not empty.
    """
    spark = docs.sparkSession
    folder = files.create_output_folder(spark, path)
    parallelism = spark.sparkContext.defaultParallelism
    dtype = "<u2" if vocabulary.highest_id < 1 << 16 else "<u4"

    docs, total_bytes = salt_skewed_ids(select_documents(docs), shard_bytes)
    sharded_df = docs.repartitionByRange(
        max(math.ceil(total_bytes / shard_bytes), parallelism), "doc_id", SALT_COLUMN
    )
    sorted_df = sharded_df.sortWithinPartitions("doc_id", SALT_COLUMN, "text")
    write_shard = partial(_write_shard, vocabulary, folder.path, dtype)
    map_partitions(sorted_df, write_shard, _CATALOG_SCHEMA).write.parquet(
        (folder / "documents").path
    )

    catalog = spark.read.schema(_CATALOG_SCHEMA).parquet((folder / "documents").path)
    sizes = catalog.groupBy("shard").agg(
        F.sum("n_tokens").alias("ids"), F.count("*").alias("rows")
    )
    sizes = sizes.toArrow().sort_by("shard")
    shard_offsets = lengths_to_offsets(sizes["ids"])
    n_rows = int(lengths_to_offsets(sizes["rows"])[-1])
    n_parts = max(math.ceil(n_rows / keys_per_index), parallelism)
    store = TokenStore(
        folder.path, dtype, vocabulary.end_id, n_rows, int(shard_offsets[-1]), n_parts
    )

    offsets_df = spark.createDataFrame(
        pa.table({"shard": sizes["shard"], "origin": shard_offsets[:-1]})
    )
    locations_df = catalog.join(broadcast_if_small(offsets_df), "shard")
    location = F.struct(
        "shard", "offset", "n_tokens", F.expr("origin + offset").alias("start")
    )
    first_locations_df = locations_df.groupBy("doc_id").agg(
        F.min(location).alias("place")
    )
    store.write_index(first_locations_df.select("doc_id", "place.*"))

    manifest = {name: value for name, value in asdict(store).items() if name != "path"}
    folder.write_note(MANIFEST_FILE, json.dumps(manifest))
    return store


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id:07d}.bin"


def _write_shard(
    vocabulary: Vocabulary, folder: str, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    shard_id = TaskContext.get().partitionId()
    tokens_written = 0
    blocks = split_into_blocks(batches)
    if (first_block := next(blocks, None)) is None:
        return
    with files.create_file(_shard_path(folder, shard_id)) as stream:
        for block in chain([first_block], blocks):
            token_ids, bounds = vocabulary.encode(block["text"])
            stream.write(token_ids.astype(dtype))
            yield {
                "doc_id": block["doc_id"],
                "shard": np.full(len(block), shard_id),
                "offset": tokens_written + bounds[:-1],
                "n_tokens": np.diff(bounds),
            }
            tokens_written += len(token_ids)


@dataclass(frozen=True)
class _Index:
    """One index file. Fingerprints are a bijective hash of the id, so there are no false positives."""

    perfect: PerfectHash
    fingerprints: np.ndarray
    places: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, locations: np.ndarray) -> _Index:
        perfect_hash = PerfectHash.build(keys)
        order = np.argsort(perfect_hash.slots(keys))
        return cls(perfect_hash, mix64(keys)[order], locations[order])

    @classmethod
    def load(cls, path: str) -> _Index:
        with files.open_file(path) as stream:
            arrays = np.load(io.BytesIO(stream.read()))
        perfect_hash = PerfectHash(arrays["level_sizes"], RankBitVector(arrays["bits"]))
        return cls(perfect_hash, arrays["fingerprints"], arrays["places"])

    def save(self, path: str) -> None:
        buffer = io.BytesIO()
        np.savez(
            buffer,
            level_sizes=self.perfect.level_sizes,
            bits=self.perfect.bits.words,
            fingerprints=self.fingerprints,
            places=self.places,
        )
        with files.create_file(path) as stream:
            stream.write(buffer.getbuffer())

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys that are present in the index and their locations."""
        slots = self.perfect.slots(keys)
        keys, slots = keys[slots >= 0], slots[slots >= 0]
        is_match = self.fingerprints[slots] == mix64(keys)
        return keys[is_match], self.places[slots[is_match]]


@dataclass(frozen=True)
class TokenStore:
    """A handle to a persisted token store."""

    path: str
    dtype: str
    end_id: int
    n_documents: int
    n_tokens: int
    index_parts: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        folder = files.qualify_folder(spark, path)
        if (manifest := folder.read_note(MANIFEST_FILE)) is None:
            raise FileNotFoundError(f"{folder.path} holds no complete token store")
        return cls(folder.path, **json.loads(manifest))

    def doc_ids(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(_CATALOG_SCHEMA)
            .parquet(f"{self.path}/documents")
            .select("doc_id")
        )

    def read(self, keys: DataFrame) -> DataFrame:
        """Fetch the document for each distinct ``keys.doc_id`` using the index.

        Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``
        (little-endian 32-bit). Null and unknown document ids are omitted.
        """
        distinct_keys = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
        keys_by_part = self._with_part(distinct_keys).groupBy("part")
        locations_df = map_groups(
            keys_by_part, self._find, f"{_CATALOG_SCHEMA}, start long"
        )
        sorted_df = locations_df.repartition(
            self._readers, "shard"
        ).sortWithinPartitions("start")
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_partitions(sorted_df, self._read_places, schema)

    def reader(self, cached_parts: int = 16) -> TokenReader:
        return TokenReader(self, cached_parts)

    def write_index(self, locations_df: DataFrame) -> None:
        """Write one file per index partition, including empty partitions."""

        def write_partition(table: pa.Table) -> Columns:
            part, table = table["part"][0].as_py(), table.drop_null()
            locations = np.column_stack(
                [table[name].to_numpy() for name in _LOCATION_FIELDS]
            )
            _Index.build(table["doc_id"].to_numpy(), locations).save(
                self.index_path(part)
            )
            return {"part": [part]}

        all_parts_df = locations_df.sparkSession.range(self.index_parts).toDF("part")
        index_df = self._with_part(locations_df).unionByName(
            all_parts_df, allowMissingColumns=True
        )
        map_groups(index_df.groupBy("part"), write_partition, "part long").count()

    def index_path(self, part: int) -> str:
        return f"{self.path}/index-{part:07d}.npz"

    def parts_of(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys) % self.index_parts).view(np.int64)

    def read_ids(
        self, shard_id: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Read token ids at ascending offsets in a shard, coalescing adjacent reads."""
        itemsize = np.dtype(self.dtype).itemsize
        with files.open_file(_shard_path(self.path, shard_id)) as stream:
            spans = zip(
                *merge_spans(offsets * itemsize, (offsets + lengths) * itemsize)
            )
            content = b"".join(
                stream.read_at(end - start, start) for start, end in spans
            )
        if len(content) != lengths.sum() * itemsize:
            raise OSError(
                f"{_shard_path(self.path, shard_id)} is shorter than its index says"
            )
        return np.frombuffer(content, self.dtype)

    @property
    def _readers(self) -> int:
        """Number of read tasks, based on token count because location rows are tiny by comparison."""
        return max(self.index_parts, math.ceil(self.n_tokens / (4 * _TOKENS_PER_READ)))

    def _with_part(self, df: DataFrame) -> DataFrame:
        def add_part_column(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield to_column_dict(batch) | {
                    "part": self.parts_of(batch["doc_id"].to_numpy())
                }

        schema = ", ".join(f"{name} long" for name in [*df.columns, "part"])
        return map_partitions(df, add_part_column, schema)

    def _find(self, keys: pa.Table) -> Columns:
        index = _Index.load(self.index_path(keys["part"][0].as_py()))
        matched_ids, locations = index.find(keys["doc_id"].to_numpy())
        return {"doc_id": matched_ids, **dict(zip(_LOCATION_FIELDS, locations.T))}

    def _read_places(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            chunk_ids = lengths_to_offsets(batch["n_tokens"])[:-1] // _TOKENS_PER_READ
            starts = np.flatnonzero(
                mark_run_starts(batch["shard"].to_numpy(), chunk_ids)
            )
            for start, count in zip(starts, np.diff(starts, append=len(batch))):
                rows = batch.slice(start, count)
                lengths = rows["n_tokens"].to_numpy()
                token_ids = self.read_ids(
                    rows["shard"][0].as_py(), rows["offset"].to_numpy(), lengths
                )
                packed_ids = to_binary_array(
                    token_ids.astype("<u4"), 4 * lengths_to_offsets(lengths)
                )
                yield to_column_dict(rows) | {"ids": packed_ids}


class TokenReader:
    """Random access by document id for data loaders: one index lookup and one read per document."""

    def __init__(self, store: TokenStore, cached_parts: int):
        self._store = store
        self._index = lru_cache(cached_parts)(
            lambda part: _Index.load(store.index_path(part))
        )

    def __getitem__(self, doc_id: int) -> np.ndarray:
        keys = np.array([doc_id], np.int64)
        _, locations = self._index(int(self._store.parts_of(keys)[0])).find(keys)
        if not len(locations):
            raise KeyError(doc_id)
        shard_ids, offsets, lengths, _ = locations.T
        return self._store.read_ids(shard_ids[0], offsets, lengths)
