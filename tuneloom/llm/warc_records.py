"""Encode and decode WARC records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_CHUNK_BYTES = 1 << 16
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(Exception):
    """Raised when a gzip member does not contain exactly one complete, valid record."""


def format_sha1_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def encode_record(
    headers: Mapping[str, Any], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a gzip member, omitting null headers and adding its digest and length."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    headers = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header_lines = [
        f"{key}: {value}" for key, value in headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(["WARC/1.1", *header_lines]).encode()
    return zlib.compress(
        header_bytes + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        compression_level,
        _GZIP_WINDOW,
    )


def decode_records(file: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield an archive's records in order, keeping only one in memory at a time.

    Each record has its file `offset`, and either `headers`, `payload` and `payload_digest`, or an
    `error`. After an error, decoding resumes at the next gzip member that contains a record.
    """
    pending, is_resyncing = b"", False
    while pending or (pending := file.read(_READ_CHUNK_BYTES)):
        offset = file.tell() - len(pending)
        reader = _GzipMemberReader(file, pending)
        try:
            headers, block = reader.read_record()
        except (CorruptRecordError, zlib.error) as error:
            if not is_resyncing or reader.began:
                yield {"offset": offset, "error": str(error)}
            pending, is_resyncing = _find_next_member(file, offset + 1), True
        else:
            pending, is_resyncing = reader.unused, False
            yield {
                "offset": offset,
                "headers": headers,
                **_extract_verified_payload(headers, block),
            }


class _GzipMemberReader:
    """Reader for one gzip member that decompresses only as far as the record's framing requires."""

    def __init__(self, file: BinaryIO, pending: bytes) -> None:
        self._file, self._pending = file, pending
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)
        self._data = bytearray()

    @property
    def began(self) -> bool:
        return self._data.startswith(b"WARC/")

    @property
    def unused(self) -> bytes:
        return self._inflater.unused_data

    def read_record(self) -> tuple[dict[str, str], bytes]:
        search_start = 0
        while (header_size := self._data.find(_HEADER_TERMINATOR, search_start)) < 0:
            search_start = max(len(self._data) - len(_HEADER_TERMINATOR), 0)
            if self._inflater.eof or not b"WARC/".startswith(self._data[:5]):
                raise CorruptRecordError("no WARC header")
            self._inflate()
        headers = _parse_headers(self._data[:header_size].decode(errors="replace"))
        content_length = headers.get("content-length", "")
        if not self.began or not content_length.isdecimal() or len(content_length) > 19:
            raise CorruptRecordError("no WARC header with a Content-Length")

        start = header_size + len(_HEADER_TERMINATOR)
        end = start + int(content_length)
        while not self._inflater.eof and len(self._data) <= end + len(
            _HEADER_TERMINATOR
        ):
            self._inflate()
        if self._data[end:] != _HEADER_TERMINATOR:
            raise CorruptRecordError("the Content-Length does not frame the member")
        return headers, bytes(self._data[start:end])

    def _inflate(self) -> None:
        compressed = self._pending or self._file.read(_READ_CHUNK_BYTES)
        decompressed = self._inflater.decompress(compressed, _READ_CHUNK_BYTES)
        if not compressed and not decompressed:
            raise CorruptRecordError("the file ends inside a member")
        self._data += decompressed
        self._pending = self._inflater.unconsumed_tail


def _find_next_member(file: BinaryIO, offset: int) -> bytes:
    """Scan from `offset` for gzip magic bytes and return the buffer from there, or b"" if none."""
    file.seek(offset)
    buffer = b""
    while chunk := file.read(_READ_CHUNK_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_index := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[magic_index:]
    return b""


def _parse_headers(header_text: str) -> dict[str, str]:
    """Parse headers, lowercasing names and unfolding lines that start with whitespace."""
    unfolded = header_text.replace("\r\n ", " ").replace("\r\n\t", " ")
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _extract_verified_payload(
    headers: Mapping[str, str], block: bytes
) -> dict[str, Any]:
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_HEADER_TERMINATOR)[2] if is_http else block
    # A revisit's payload digest describes another record's payload, so it cannot be verified here.
    payload_to_verify = None if headers.get("warc-type") == "revisit" else payload
    try:
        _verify_digest(headers, "block", block)
        digest = _verify_digest(headers, "payload", payload_to_verify)
    except CorruptRecordError as error:
        return {"error": str(error)}
    return {"payload": payload, "payload_digest": digest}


def _verify_digest(
    headers: Mapping[str, str], digest_type: str, content: bytes | None
) -> str | None:
    """Verify a hex or Base32 digest header against `content`, if given, and return it as hex."""
    if (header_value := headers.get(f"warc-{digest_type}-digest")) is None:
        return None
    algorithm, _, encoded = header_value.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        raise CorruptRecordError(f"the {digest_type} digest is of an unknown kind")
    actual = hashlib.new(algorithm, content or b"").digest()
    try:
        if len(encoded := encoded.rstrip("=")) == 2 * len(actual):
            expected = bytes.fromhex(encoded)
        else:
            expected = base64.b32decode(
                encoded + "=" * (-len(encoded) % 8), casefold=True
            )
    except ValueError as error:
        raise CorruptRecordError(f"the {digest_type} digest is unreadable") from error
    if content is not None and expected != actual:
        raise CorruptRecordError(f"the {digest_type} digest does not match")
    return expected.hex()
