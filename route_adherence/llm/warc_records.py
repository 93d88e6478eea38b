"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = 31
READ_BYTES = 16_384


class WarcError(ValueError):
    """Raised when an archive is truncated, corrupt or inconsistent with its headers."""


class Record(NamedTuple):
    """A WARC record with its byte offset and length in the archive. Header names are lowercase."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(headers: dict[str, str], block: bytes) -> bytes:
    """Serialize a record as its own gzip member, so that readers can seek directly to it."""
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in headers.items()],
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE, 1, GZIP_WBITS
    )


def parse_headers(data: bytes, start: int = 0) -> tuple[dict[str, str], int]:
    """Return the headers and body offset of the WARC or HTTP message at ``start``."""
    end = data.find(BLANK_LINE, start)
    if end < 0:
        raise WarcError("a header does not end")
    unfolded = (
        data[start:end]
        .decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, end + len(
        BLANK_LINE
    )


def iter_records(archive: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive. If gzipped, offset and length refer to the gzip member."""
    if not archive.startswith(GZIP_MAGIC):
        yield from _iter_plain_records(archive)
        return
    offset = 0
    while offset < len(archive):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        parts = []
        end = offset
        while not decompressor.eof:
            chunk = archive[end : end + READ_BYTES]
            if not chunk:
                raise WarcError(f"the gzip member at byte {offset} is cut short")
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise WarcError(
                    f"the gzip member at byte {offset} is damaged"
                ) from error
            end += len(chunk) - len(decompressor.unused_data)
        for record in _iter_plain_records(b"".join(parts)):
            yield record._replace(offset=offset, length=end - offset)
        offset = end


def _iter_plain_records(data: bytes) -> Iterator[Record]:
    offset = 0
    while offset < len(data):
        if not data.startswith(b"WARC/", offset):
            raise WarcError(f"no record starts at byte {offset}")
        headers, start = parse_headers(data, offset)
        content_length = headers.get("content-length", "")
        if not content_length.isdecimal() or not data.startswith(
            BLANK_LINE, start + int(content_length)
        ):
            raise WarcError(f"the record at byte {offset} is not as long as it says")
        end = start + int(content_length)
        yield Record(offset, end + len(BLANK_LINE) - offset, headers, data[start:end])
        offset = end + len(BLANK_LINE)
