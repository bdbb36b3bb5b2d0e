"""Tests for lossless WARC round trips and recovery from deliberately corrupted archives."""

import gzip
import hashlib
import io
import random

import pytest

from tests.llm.support import generate_text
from tests.support.compare import assert_same_rows, collect_dicts
from tuneloom.llm.warc import (
    ArchiveSettings,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tuneloom.llm.warc_records import decode_records
from tuneloom.workspace import materialize, create_small_dataframe

LARGE, SMALL = "é" * 500, "e" * 999
# Each page is followed by its expected record type and `refers_to` value after a round trip.
PAGES = [
    *((page_id, "http://a.example/", LARGE, "revisit", 90) for page_id in range(60)),
    (None, None, LARGE, "revisit", 90),
    *[(90, "http://a.example/é b\r\nWARC-Type: x", LARGE, "response", None)] * 2,
    *((page_id, None, SMALL, "response", None) for page_id in (91, 92)),
    (93, "", None, "response", None),
    (94, "", "", "response", None),
    (95, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0", "response", None),
    (None, "u", generate_text("long", 200_000), "response", None),
]


def make_pages_df(spark, rows):
    records = [
        dict(zip(("page_id", "url", "html", "payload", "content"), row)) for row in rows
    ]
    schema = "page_id bigint, url string, html string, payload string, content bigint"
    return create_small_dataframe(spark, records, schema)


def make_gzip_member(block, length=None, digest=""):
    length = len(block) if length is None else length
    header = f"WARC/1.0\r\nwarc-type:\r\n resource\r\n{digest}Content-Length: {length}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n")


def test_pages_round_trip_losslessly(spark, tmp_path):
    output_dir = str(tmp_path / "web archives")
    manifest = collect_dicts(
        write_archives(
            make_pages_df(spark, PAGES), output_dir, ArchiveSettings(file_bytes=2000)
        )
    )
    assert sum(file["records"] for file in manifest) == len(PAGES) > len(manifest) > 8
    for path in (tmp_path / "web archives").iterdir():
        assert gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")

    records_df = resolve_revisits(
        materialize(read_archives(spark, output_dir)), "payload"
    )
    expected = [
        (page_id, payload, hashlib.sha1(payload).hexdigest(), record_type, refers_to)
        for page_id, _, html, record_type, refers_to in PAGES
        for payload in [(html or "").encode()]
    ]
    columns = ["page_id", "payload", "payload_digest", "record_type", "refers_to"]
    assert_same_rows(records_df.select(columns), expected)
    assert (
        records_df.filter("page_id = 90")
        .first()
        .url.endswith("/%C3%A9%20b%0D%0AWARC-Type:%20x")
    )
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, PAGES), output_dir)


def test_empty_input_round_trips(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path / "none")).count() == 0
    assert resolve_revisits(read_archives(spark, str(tmp_path / "none"))).count() == 0


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (make_gzip_member(b"body", length=3), "does not frame"),
        (make_gzip_member(b"body", length=10**12), "does not frame"),
        (make_gzip_member(b"\0" * 10**7, length=1), "does not frame"),
        (make_gzip_member(b"body", length="many"), "Content-Length"),
        (
            make_gzip_member(b"body", digest=f"WARC-Block-Digest: sha1:{'A' * 32}\r\n"),
            "block digest does",
        ),
        (
            make_gzip_member(
                b"body", digest=f"WARC-Payload-Digest: md5:{'0' * 32}\r\n"
            ),
            "payload digest does",
        ),
        (
            make_gzip_member(b"body", digest="WARC-Block-Digest: sha1:?\r\n"),
            "unreadable",
        ),
        (make_gzip_member(b"body")[:-8] + b"\0" * 8, "incorrect data check"),
        (make_gzip_member(random.Random(0).randbytes(9000))[:4000], "ends inside"),
        (gzip.compress(b"not a record"), "no WARC header"),
        (b"junk \x1f\x8b\x08 more junk", "incorrect header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_is_reported_once_and_decoding_resumes(damaged, error):
    digest = f"WARC-Payload-Digest: SHA-256:{hashlib.sha256(b'last').hexdigest()}\r\n"
    first_member = make_gzip_member(b"first")
    records = list(
        decode_records(
            io.BytesIO(
                first_member + damaged + make_gzip_member(b"last", digest=digest)
            )
        )
    )
    assert [record.get("payload") for record in records] == [b"first", None, b"last"]
    assert [record["offset"] for record in records] == [
        0,
        len(first_member),
        len(first_member + damaged),
    ]
    assert error in records[1]["error"]
