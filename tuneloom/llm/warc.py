"""Write pages to WARC web archive files and read them back.

Reads and writes are streamed, and each file is handled by a single task. File size is bounded, so
the number of tasks scales with the size of the crawl.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, count
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    length,
    lit,
    md5,
    regexp_replace,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tuneloom.llm.tasks import slice_by_text_bytes
from tuneloom.llm.warc_records import decode_records, encode_record, format_sha1_digest
from tuneloom.llm.words import text_or_empty
from tuneloom.sources import files
from tuneloom.sources.landing import list_landed_files, get_executor_file_system
from tuneloom.workspace import materialize

# The standard WARC profile for a revisit record whose payload digest matches an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_BATCH_BYTES = 4 << 20
_RECORD_BYTES = 1 << 10
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing WARC files.

    `captured_at` is the WARC-Date of every record. Payloads smaller than `min_revisit_bytes` are
    not deduplicated, because a revisit record would save too little.
    """

    captured_at: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 1000
    file_bytes: int = 256 << 20
    compression_level: int = 3


def write_archives(
    pages_df: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return its files.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    `page_id` is stored as a response, and the others as revisit records that refer to it.

    A null `html` becomes an empty payload, and a null `url` becomes "about:blank". A null `page_id`
    sorts lowest, and rows that tie for the largest `page_id` are all stored as responses.
    """
    spark = pages_df.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.find_first_data_file(spark, folder):
        raise FileExistsError(f"{folder} already holds files.")
    files.make_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _encode_page(page, settings)
            for batch in batches
            for chunk in slice_by_text_bytes(batch["payload"])
            for page in batch[chunk].to_pylist()
        )
        for file_index, first_member in zip(count(), members):
            file_name = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
            )
            file_stats = _write_warc_file(
                folder, file_name, chain([first_member], members), settings.file_bytes
            )
            yield pa.RecordBatch.from_pylist([file_stats])

    # Sort so that task retries are idempotent: every attempt writes the same bytes and file names.
    records_df = _assign_record_ids_and_revisits(
        pages_df, settings
    ).sortWithinPartitions("page_id", "record_id")
    return materialize(
        records_df.mapInArrow(
            write_partition, "path string, records bigint, bytes bigint"
        )
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the `.warc.gz` files under a folder and verify their digests.

    Columns: `path`, `offset`, `headers` (keyed by lowercase name), `payload`, `payload_digest`
    (hex), `error`, and the header-derived `record_type`, `record_id`, `refers_to_record`, `url` and
    `page_id`. A corrupt record or byte range produces a row with an `error` and no payload, and
    subsequent records are still read.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            file_system, fs_path = get_executor_file_system(path)
            with file_system.open_input_file(fs_path) as file:
                yield from _to_record_batches(
                    {"path": path, **record} for record in decode_records(file)
                )

    paths_df = list_landed_files(spark, folder, "*.warc.gz").select("path")
    headers = col("headers")
    return paths_df.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    ).withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "refers_to_record": headers["warc-refers-to"],
            "url": headers["warc-target-uri"],
            "page_id": headers["page-id"].try_cast("bigint"),
        }
    )


def resolve_revisits(records_df: DataFrame, *inherited_cols: str) -> DataFrame:
    """Return the valid responses and revisits, joining each revisit to its original response.

    A revisit gets that response's `page_id` as `refers_to`, along with its `inherited_cols`, such
    as `payload`. These are null if no valid response matches the referenced record ID and payload
    digest. `records_df` is scanned three times, so materialize it first.
    """
    valid_df = records_df.where(col("error").isNull())
    responses_df = valid_df.where("record_type = 'response'")
    join_keys = ["refers_to_record", "payload_digest"]
    originals_df = responses_df.select(
        "record_id", "payload_digest", "page_id", *inherited_cols
    )
    originals_df = materialize(
        originals_df.toDF(*join_keys, "refers_to", *inherited_cols).dropDuplicates(
            join_keys
        )
    )
    revisits_df = valid_df.where("record_type = 'revisit'").drop(*inherited_cols)
    return responses_df.unionByName(
        revisits_df.join(originals_df, join_keys, "left"), allowMissingColumns=True
    )


def _assign_record_ids_and_revisits(
    pages_df: DataFrame, settings: ArchiveSettings
) -> DataFrame:
    """Add each page's `record_id` and, for revisits, the original response's ID as `cites`."""
    # Deduplicate on SHA-256, because files with colliding SHA-1 digests exist in the wild.
    hashed_df = pages_df.select(
        col("page_id").cast("bigint"),
        coalesce("url", lit("about:blank")).cast("binary").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    responses_df = (
        hashed_df.where(length("payload") >= settings.min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("response"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    is_revisit = expr(
        "response IS NOT NULL AND page_id IS DISTINCT FROM response.page_id"
    )
    return hashed_df.join(materialize(responses_df), "content", "left").select(
        "page_id",
        "url",
        when(~is_revisit, col("payload")).alias("payload"),
        length("payload").alias("payload_bytes"),
        unhex(sha1("payload")).alias("sha1"),
        _record_id("page_id", "url").alias("record_id"),
        when(is_revisit, _record_id("response.page_id", "response.url")).alias("cites"),
    )


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Build a name-based UUID from the page ID, URL and content hash."""
    hex_digest = md5(concat_ws(" ", page_id_col, F.hex(url_col), F.hex("content")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _encode_page(page: Mapping[str, Any], settings: ArchiveSettings) -> bytes:
    headers = {
        "WARC-Type": "revisit" if page["cites"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": settings.captured_at,
        "WARC-Target-URI": quote(page["url"], _URL_SAFE_CHARS),
        "WARC-Payload-Digest": format_sha1_digest(page["sha1"]),
        "WARC-Refers-To": page["cites"],
        "WARC-Profile": page["cites"] and _REVISIT_PROFILE,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEADER_TEMPLATE % page["payload_bytes"] + (page["payload"] or b"")
    return encode_record(headers, block, settings.compression_level)


def _write_warc_file(
    folder: str, file_name: str, members: Iterable[bytes], target_bytes: int
) -> dict[str, Any]:
    """Write gzip members to a temporary file until it reaches `target_bytes`, then rename it."""
    file_system, root = get_executor_file_system(folder)
    temp_path = f"{root}/.{file_name}.attempt-{TaskContext.get().taskAttemptId()}"
    record_count = bytes_written = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for member in members:
            record_count, bytes_written = record_count + 1, bytes_written + file.write(
                member
            )
            if bytes_written >= target_bytes:
                break
    file_system.move(temp_path, f"{root}/{file_name}")
    return {
        "path": f"{folder}/{file_name}",
        "records": record_count,
        "bytes": bytes_written,
    }


def _to_record_batches(records: Iterable[dict[str, Any]]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += _RECORD_BYTES + len(record.get("payload", b""))
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
