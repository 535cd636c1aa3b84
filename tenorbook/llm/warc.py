"""Read and write WARC archives with Spark, deduplicating identical payloads."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorbook.llm import files
from tenorbook.llm.groups import with_group_aggregates
from tenorbook.llm.tasks import BLOCK_BYTES, MB, Columns, map_partitions
from tenorbook.llm.warc_format import Record, encode_record, format_digest, read_records
from tenorbook.sources.scratch import materialize

ARCHIVE_BYTES = 256 * MB
PAGE_ID_HEADER = "WARC-Page-ID"
# The WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    path: str,
    fetched_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> int:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the count.

    Among pages with identical HTML, the one with the lowest id is written as a response and the
    rest as revisits of it; rows tied for the lowest id are all responses. Null HTML is treated as
    empty, a null URL is omitted, and control characters and spaces in a URL are percent-encoded.
    Extra columns and rows with a null id are ignored. Fails if the output folder is not empty.
    """
    folder = files.create_output_folder(pages.sparkSession, path)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    df = pages.filter(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    df = with_group_aggregates(df, "content", "page_id", original=(F.min, "page_id"))
    df = df.withColumn("digest", F.unhex(F.sha1("payload")))

    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(_write_archives, folder.path, date, archive_bytes)
    # Sort deterministically so that a retried task writes identical files.
    sorted_df = df.sortWithinPartitions("page_id", "content", "url")
    n_records = (
        map_partitions(sorted_df, write_fn, "records long")
        .agg(F.sum("records"))
        .first()[0]
    )
    folder.write_note("_SUCCESS")
    return n_records or 0


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files under ``path``. Each task streams its files.

    Returns ``archive``, ``offset``, ``record_type``, ``record_id``, ``refers_to_record``, ``url``,
    ``page_id``, ``payload_digest`` (without the algorithm prefix), ``headers``, ``payload``
    (without HTTP headers) and ``error``. Corrupt records and digest mismatches are reported in
    ``error`` and don't fail the read. An empty folder or file yields no records.
    """
    reader = spark.read.format("binaryFile")
    reader = reader.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    schema = "archive string, offset long, headers map<string,string>, payload binary, error string"
    records = map_partitions(
        reader.load(str(path)).select("path"), _read_archives, schema
    )
    headers = F.col("headers")
    return records.select(
        "archive",
        "offset",
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("refers_to_record"),
        headers["warc-target-uri"].alias("url"),
        headers[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "headers",
        "payload",
        "error",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each revisit record to its original response, without shuffling payloads.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (both for the full payload),
    ``record_type``, ``refers_to`` (the response's page id, for revisits) and ``error``. If a
    revisit's response is missing, ``payload_bytes`` and ``refers_to`` are null.
    """
    captures = records.filter(
        "record_type IN ('response', 'revisit') OR error IS NOT NULL"
    )
    captures = captures.selectExpr(
        "page_id",
        "payload_digest",
        "record_type",
        "error",
        "offset",
        "CAST(octet_length(payload) AS long) AS stored_bytes",
        "coalesce(refers_to_record, record_id, concat(archive, '@', offset)) AS response",
    )
    is_response = F.col("record_type") == "response"
    resolved = with_group_aggregates(
        materialize(captures),
        "response",
        "offset",
        payload_bytes=(F.max, F.when(is_response, F.col("stored_bytes"))),
        original=(F.min, F.when(is_response, F.col("page_id"))),
    )
    refers_to = F.when(~is_response, F.col("original")).alias("refers_to")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to, "error"
    )


def _record_id(page_id: int, content_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{content_hash.hex()}').urn}>"


def _encode_page(page: dict, date: str) -> bytes:
    is_response = page["page_id"] == page["original"]
    url = page["url"] and re.sub(
        r"[\x00-\x20\x7F]", lambda match: quote(match[0]), page["url"]
    )
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    )
    headers = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        PAGE_ID_HEADER: page["page_id"],
        "WARC-Payload-Digest": format_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_response:
        return encode_record(headers, http_headers.encode() + page["payload"])
    headers["WARC-Profile"] = REVISIT_PROFILE
    headers["WARC-Refers-To"] = _record_id(page["original"], page["content"])
    return encode_record(headers, http_headers.encode())


def _write_archives(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    chunks = (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    members = (
        _encode_page(page, date) for chunk in chunks for page in chunk.to_pylist()
    )
    for file_index, first_member in enumerate(members):
        size = count = 0
        with files.create_file(
            f"{folder}/pages-{partition_id:06d}-{file_index:04d}.warc.gz"
        ) as stream:
            for member in chain([first_member], members):
                size, count = size + stream.write(member), count + 1
                if size >= archive_bytes:
                    break
        yield {"records": [count]}


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with files.open_file(path) as stream:
            for records in _batch_records(read_records(stream)):
                yield {
                    "archive": [path] * len(records),
                    "offset": [record.offset for record in records],
                    "headers": [list(record.headers.items()) for record in records],
                    "payload": [record.payload for record in records],
                    "error": [record.error for record in records],
                }


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record.payload or b"") + 1024
        if batch_bytes >= BLOCK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
