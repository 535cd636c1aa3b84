"""WARC read and write tests. All pages are synthetic; some archives are deliberately corrupted."""

from __future__ import annotations

import gzip
import hashlib
import io
from random import Random

import pytest

from tenorbook.llm import warc_format
from tenorbook.llm.warc import read_warc, resolve_revisits, write_warc
from tenorbook.llm.warc_format import encode_record, read_records
from tenorbook.sources.frames import create_local_df
from tests.compare import assert_same_rows, collect_by_key
from tests.llm import plain
from tests.llm.corpora import add_clashing_columns_and_null_id

PAGES_SCHEMA = "page_id long, url string, html string"


def make_resource_record(content: bytes, **headers: str) -> bytes:
    return encode_record({"WARC-Type": "resource", **headers}, content)


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    warc_like_body = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n日本\x00"
    bodies = [
        None,
        "",
        warc_like_body,
        "<p>copy</p>",
        Random(9).randbytes(2_000_000).hex(),
    ]
    pages = [
        (50 - n, f"http://example.com/{n}", body) for n, body in enumerate(bodies * 2)
    ]
    pages += [
        (1, None, "<p>copy</p>"),
        (1, None, "<p>copy</p>"),
        (2, "a b\r\nWARC-Type: x", "é"),
    ]
    path = tmp_path / "web archives"
    pages_df = add_clashing_columns_and_null_id(
        create_local_df(spark, pages, PAGES_SCHEMA), "page_id"
    )
    assert write_warc(pages_df, path, archive_bytes=1000) == len(pages)

    records_df = read_warc(spark, path)
    assert_same_rows(resolve_revisits(records_df), plain.build_expected_captures(pages))
    responses_df = records_df.filter("record_type = 'response'").select(
        "page_id", "url", "payload"
    )
    responses_by_id = collect_by_key(
        responses_df.distinct(), "page_id", "url", "payload"
    )
    assert (
        responses_by_id[43][1] == warc_like_body.encode()
        and responses_by_id[41][1] == bodies[-1].encode()
    )
    assert (responses_by_id[1][0], responses_by_id[2][0]) == (
        None,
        "a%20b%0D%0AWARC-Type:%20x",
    )
    assert records_df.filter(
        "record_type = 'revisit' AND length(payload) > 0"
    ).isEmpty()

    archives = list(path.glob("*.warc.gz"))
    assert len(archives) > 2
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archives
    )


@pytest.mark.parametrize("step", [5, 64, 1 << 14])
def test_parses_records_across_read_buffer_boundaries(monkeypatch, step):
    monkeypatch.setattr(warc_format, "STEP_BYTES", step)
    monkeypatch.setattr(warc_format, "READ_BYTES", 3 * step + 1)
    payloads = [b"", b"\r\n\r\n", b"z" * 100_000, Random(1).randbytes(3000)]
    members = [make_resource_record(payload) for payload in payloads]
    records = list(read_records(io.BytesIO(b"".join(members))))
    offsets = [sum(map(len, members[:count])) for count in range(4)]
    assert [(record.offset, record.payload) for record in records] == list(
        zip(offsets, payloads)
    )
    assert not any(record.error for record in records)


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (
            replace_in_gzip_member(make_resource_record(b"hello"), b"hello", b"jello"),
            "block digest",
        ),
        (
            make_resource_record(b"hello", **{"WARC-Payload-Digest": "sha1:AAAA"}),
            "payload digest",
        ),
        (
            replace_in_gzip_member(
                make_resource_record(b"hello"), b"Length: 5", b"Length: 4"
            ),
            "Content-Length says",
        ),
        (
            replace_in_gzip_member(
                make_resource_record(b"hello"), b"Length: 5", b"Length: 99"
            ),
            "Content-Length says",
        ),
        (
            replace_in_gzip_member(
                make_resource_record(b"hello"), b"Length: 5", b"Length: -5"
            ),
            "no valid Content-Length",
        ),
        (gzip.compress(b"plain text\r\n\r\n"), "not a WARC record"),
        (make_resource_record(b"hello")[:-6] + bytes(6), "incorrect data check"),
        (b"stray \x1f\x8b\x08 bytes", "incorrect header check"),
    ],
    ids=range(8),
)
def test_reports_corrupt_record_and_continues_reading(damaged, complaint):
    first, middle, last = read_records(
        io.BytesIO(make_resource_record(b"a") + damaged + make_resource_record(b"b"))
    )
    assert (first.payload, first.error, last.payload, last.error) == (
        b"a",
        None,
        b"b",
        None,
    )
    assert complaint in middle.error


def test_reports_truncated_archive():
    _, truncated = read_records(
        io.BytesIO(make_resource_record(b"a") + make_resource_record(b"hello")[:-20])
    )
    assert truncated.error == "the archive ends inside a record"


def test_supports_folded_headers_and_sha256_digests():
    digest = f"SHA-256:{hashlib.sha256(b'a').hexdigest()}"
    member = make_resource_record(
        b"a", **{"warc-payload-digest": digest, "Note": "one\r\n\ttwo"}
    )
    (record,) = read_records(io.BytesIO(member))
    assert (record.error, record.headers["note"]) == (None, "one two")


def test_orphaned_revisit_has_null_size(spark, tmp_path):
    headers = {
        "WARC-Type": "revisit",
        "WARC-Page-ID": 4,
        "WARC-Refers-To": "<urn:uuid:gone>",
    }
    (tmp_path / "a.warc.gz").write_bytes(
        encode_record(headers, b"") + make_resource_record(b"other")
    )
    (tmp_path / "empty.warc.gz").touch()
    actual = resolve_revisits(read_warc(spark, tmp_path)).collect()
    assert actual == [(4, None, None, "revisit", None, None)]


def test_empty_input_writes_no_records_and_output_is_not_overwritten(spark, tmp_path):
    pages_df = create_local_df(spark, [], PAGES_SCHEMA)
    assert write_warc(pages_df, tmp_path) == 0
    assert resolve_revisits(read_warc(spark, tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(pages_df, tmp_path)
