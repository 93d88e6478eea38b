"""Write web pages to WARC archives with payload deduplication, and read archives back.

I/O goes through Spark's built-in writer and reader, so any storage Spark supports will work, and failed or
retried tasks leave no partial or duplicate archives. Reading loads a whole archive into a task's memory.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    substring,
    translate,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from route_adherence.llm.batches import limit_batch_size
from route_adherence.llm.frames import join_summary
from route_adherence.llm.warc_records import (
    GZIP_WBITS,
    Record,
    WarcError,
    payload_digest,
    serialize_record,
    iter_records,
    parse_headers,
)
from route_adherence.sources import files

RECORDS_PER_ARCHIVE = 10_000
RECORDS_PER_BATCH = 256

# The WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Placeholders for a missing URL or date, since every capture requires both.
UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

CAPTURE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column,
    *,
    min_revisit_bytes: int = 0,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one record per row to ``*.warc.gz`` files in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    ``response`` and the rest as ``revisit`` records that refer to it. Rows with a null id are always responses,
    and duplicate rows produce duplicate records.

    Args:
        pages: Rows with ``page_id``, ``url`` and ``html``. Null html becomes an empty payload, and a null or
            empty URL becomes ``UNKNOWN_URL``. Spaces and control characters in a URL are percent-encoded.
        output_dir: Destination directory. Must not already exist.
        captured_at: Capture time in UTC, as a timestamp without time zone. Null becomes ``UNKNOWN_DATE``.
        min_revisit_bytes: Payloads smaller than this are not deduplicated.
        records_per_archive: Maximum number of records per file.
    """
    html = coalesce(col("html").cast("string"), lit(""))
    timestamp_str = substring(captured_at.cast("timestamp_ntz").cast("string"), 1, 19)
    rows = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        coalesce(
            concat(translate(timestamp_str, " ", "T"), lit("Z")), lit(UNKNOWN_DATE)
        ).alias("date"),
        html.alias("text"),
        # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
        unhex(sha2(html, 256)).alias("content"),
    )
    candidates = rows.where(octet_length("text") >= min_revisit_bytes)
    originals = candidates.groupBy("content").agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    joined = join_summary(
        rows, originals.where("copies > 1").drop("copies"), "content", "left"
    ).drop("content")
    members = joined.mapInArrow(_members, "value binary").select(
        col("value").cast("string")
    )
    members.write.option("maxRecordsPerFile", records_per_archive).text(
        output_dir, compression="none", lineSep="\0"
    )

    spark = pages.sparkSession
    for name in files.list_names(spark, output_dir):
        if name.endswith(".txt"):
            file_system, part_path = files.resolve(
                spark, files.join_path(output_dir, name)
            )
            _, archive_path = files.resolve(
                spark,
                files.join_path(output_dir, name.removesuffix(".txt") + ".warc.gz"),
            )
            if not file_system.rename(part_path, archive_path):
                raise OSError(
                    f"{name} in {output_dir} could not be given its final name"
                )


def read_archive_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the ``path`` and ``content`` of each ``*.warc`` and ``*.warc.gz`` file in a directory."""
    return spark.read.load(
        archive_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).select("path", "content")


def read_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read responses and revisits as the ``CAPTURE_SCHEMA`` columns plus ``payload``, which is null for revisits."""
    schema = CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = iter_captures(batches)
        while chunk := list(islice(captures, RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return read_archive_files(spark, archive_dir).mapInArrow(
        parse_batches, from_arrow_schema(schema)
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``write_archives``. Return null for any other id."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def iter_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield captures from ``read_archive_files`` batches inside a task, skipping other record types such as requests.

    Raises a WarcError with the file path if an archive is corrupt or a payload does not match its declared SHA-1.
    """
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                for record in iter_records(content.as_py()):
                    if record.headers.get("warc-type") in ("response", "revisit"):
                        yield _parse_capture(path, record)
            except WarcError as error:
                raise WarcError(f"{path}: {error}") from error


def _parse_capture(path: str, record: Record) -> dict:
    headers = record.headers
    http_headers, body_offset = (
        parse_headers(record.block) if record.block.startswith(b"HTTP/") else ({}, 0)
    )
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if headers["warc-type"] == "revisit":
        content_length = http_headers.get("content-length", "")
        payload = None
        size = int(content_length) if content_length.isdecimal() else None
    else:
        payload = record.block[body_offset:]
        expected = digest
        size = len(payload)
        digest = payload_digest(payload)
        # With a transfer encoding, the declared digest may be that of the decoded payload.
        can_verify = (
            algorithm == "sha1"
            and len(expected) == len(digest)
            and "transfer-encoding" not in http_headers
        )
        if can_verify and expected.upper() != digest:
            raise WarcError(
                f"the payload at byte {record.offset} does not match its digest"
            )
    return {
        "url": headers.get("warc-target-uri", UNKNOWN_URL),
        "captured_at": headers.get("warc-date", UNKNOWN_DATE),
        "record_id": headers.get("warc-record-id", ""),
        "record_type": headers["warc-type"],
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": digest or None,
        "payload_bytes": size,
        "archive": path,
        "offset": record.offset,
        "length": record.length,
        "payload": payload,
    }


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's gzip member minus its trailing zero byte, which the text writer restores as the line separator.

    That byte is the most significant byte of the uncompressed size. It can be nonzero for records of 16 MB or
    more, in which case an empty member is appended to supply the zero.
    """
    padding = zlib.compress(b"", 1, GZIP_WBITS)
    for batch in limit_batch_size(batches):
        members = (_serialize_page(**page) for page in batch.to_pylist())
        yield pa.record_batch(
            {
                "value": [
                    (member + padding if member[-1] else member)[:-1]
                    for member in members
                ]
            }
        )


def _serialize_page(
    page_id: int | None, url: str | None, date: str, text: str, original: int | None
) -> bytes:
    payload = text.encode()
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:page:{'unknown' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or UNKNOWN_URL
        ),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is None or original in (None, page_id):
        return serialize_record(headers, http_head.encode() + payload)
    revisit = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{original}>",
    }
    return serialize_record(headers | revisit, http_head.encode())
