"""Encode and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

GZIP_WBITS = zlib.MAX_WBITS | 16
GZIP_MAGIC = b"\x1f\x8b\x08"
HEADER_TERMINATOR = b"\r\n\r\n"
READ_BYTES = 1 << 20
STEP_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 24


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one well-formed record."""


@dataclass
class Record:
    """A WARC record at byte ``offset`` in its archive. Header names are lowercased."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def format_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member.

    Adds headers for the block's length and digest, and omits headers with null values.
    """
    digest = format_digest(hashlib.sha1(block).digest())
    headers = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header + HEADER_TERMINATOR + block + HEADER_TERMINATOR, wbits=GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, keeping only one in memory at a time.

    A corrupt member yields a record with ``error`` set, and reading resumes at the next valid one.
    """
    source = _CompressedBuffer(stream)
    resyncing = False
    while source.peek():
        record = Record(source.position)
        try:
            block = _parse_record(_GzipMemberReader(source), record)
        except (CorruptRecordError, zlib.error) as exc:
            if not resyncing:
                yield Record(record.offset, record.headers, error=str(exc))
            source.skip_to(GZIP_MAGIC, record.offset + 1)
            resyncing = True
        else:
            resyncing = False
            yield _verify_record(record, block)


class _CompressedBuffer:
    """A sliding read buffer over the compressed stream."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._window = b""
        self._origin = 0
        self.position = 0

    def peek(self) -> bytes:
        """Return up to ``STEP_BYTES`` bytes without advancing, or empty bytes at EOF."""
        if not 0 <= self.position - self._origin <= len(self._window) - len(GZIP_MAGIC):
            self._stream.seek(self.position)
            self._window, self._origin = self._stream.read(READ_BYTES), self.position
        start = self.position - self._origin
        return self._window[start : start + STEP_BYTES]

    def skip_to(self, marker: bytes, start: int) -> None:
        """Seek to the first ``marker`` at or after ``start``, or to EOF if there is none."""
        self.position = start
        while len(chunk := self.peek()) >= len(marker) and marker not in chunk:
            self.position += len(chunk) - len(marker) + 1
        self.position += chunk.find(marker) if marker in chunk else len(chunk)


class _GzipMemberReader:
    """Decompresses a single gzip member incrementally, on demand."""

    def __init__(self, source: _CompressedBuffer):
        self._source = source
        self._inflater = zlib.decompressobj(GZIP_WBITS)
        self.content = bytearray()

    def inflate(self) -> bool:
        """Decompress a bounded chunk into ``content``. Return False if the member is exhausted."""
        inflater = self._inflater
        if inflater.eof:
            return False
        chunk = self._source.peek()
        decompressed = inflater.decompress(chunk, READ_BYTES)
        if not (chunk or decompressed or inflater.eof):
            raise CorruptRecordError("the archive ends inside a record")
        self.content += decompressed
        unconsumed = inflater.unused_data if inflater.eof else inflater.unconsumed_tail
        self._source.position += len(chunk) - len(unconsumed)
        return True


def _parse_record(member: _GzipMemberReader, record: Record) -> bytes:
    """Parse the headers into ``record`` and return the content block of Content-Length bytes."""
    while (header_end := member.content.find(HEADER_TERMINATOR)) < 0:
        if len(member.content) > MAX_HEADER_BYTES or not member.inflate():
            raise CorruptRecordError("the headers don't end")
    header = member.content[:header_end].decode(errors="replace")
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    if not version.startswith("WARC/"):
        raise CorruptRecordError("not a WARC record")
    for name, _, value in (line.partition(":") for line in lines):
        record.headers[name.strip().lower()] = value.strip(" \t")

    if not re.fullmatch(
        "[0-9]{1,18}", length := record.headers.get("content-length", "")
    ):
        raise CorruptRecordError("no valid Content-Length")
    start = header_end + len(HEADER_TERMINATOR)
    end = start + int(length)
    while len(member.content) <= end + len(HEADER_TERMINATOR) and member.inflate():
        pass
    if member.content[end:] != HEADER_TERMINATOR:
        raise CorruptRecordError("the record doesn't end where Content-Length says")
    return bytes(member.content[start:end])


def _verify_record(record: Record, block: bytes) -> Record:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    record.payload = block.partition(HEADER_TERMINATOR)[2] if is_http else block
    # Revisit and truncated records lack the full payload, so its digest can't be verified.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    if not _digest_matches(headers.get("warc-block-digest"), block):
        record.error = "the block digest doesn't match"
    elif has_full_payload and not _digest_matches(
        headers.get("warc-payload-digest"), record.payload
    ):
        record.error = "the payload digest doesn't match"
    return record


def _digest_matches(expected: str | None, content: bytes) -> bool:
    """Check ``content`` against a base32 or hex digest. Return True if no digest is given."""
    if expected is None:
        return True
    label, _, value = expected.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    encodings = (base64.b32encode(digest).decode().rstrip("="), digest.hex().upper())
    return value.upper().rstrip("=") in encodings
