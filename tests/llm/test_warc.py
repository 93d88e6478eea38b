"""Tests that pages round-trip through WARC archives and the merged index matches a full sort. Pages are synthetic."""

import base64
import gzip
import hashlib
import random
from datetime import datetime, timedelta
from itertools import groupby
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col

from route_adherence.llm.capture_index import build_capture_index, merge_sorted, url_key
from route_adherence.llm.queries import warc_captures
from route_adherence.llm.warc import parse_page_id, read_archives, write_archives
from route_adherence.llm.warc_records import WarcError, serialize_record, iter_records
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import bag, make_df

NOON = datetime(2026, 3, 8, 0, 30)


def write_archive(spark, rows, output_dir, **options):
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "page_id long, url string, html string, at timestamp_ntz")
    )
    write_archives(pages_df, str(output_dir), col("at"), **options)
    return str(output_dir)


def test_edge_case_pages_round_trip(spark, either_scale, tmp_path):
    warc_like_html = "a\r\n\r\nWARC/1.1\r\n\x00é😀"
    large_html = "x" * (17 << 20)
    rows = [
        *[(1, "http://a.example/", warc_like_html, NOON)] * 2,
        (3, "http://a.example/b c\r\nWARC-Type: x", warc_like_html, NOON),
        (None, "http://a.example/", warc_like_html, NOON),
        (4, None, None, None),
        (-5, "", "", NOON),
        (6, "http://é.example/", large_html, NOON),
    ]
    records_df = read_archives(spark, write_archive(spark, rows, tmp_path / "out"))
    page_id = parse_page_id("record_id")
    original_page_id = parse_page_id("refers_to")
    actual = records_df.select(
        page_id, "url", "captured_at", original_page_id, "payload_bytes", "payload"
    )
    captured_at = "2026-03-08T00:30:00Z"
    size = len(warc_like_html.encode())
    assert bag(actual) == bag(
        [
            *[(1, "http://a.example/", captured_at, 3, size, None)] * 2,
            (
                3,
                "http://a.example/b%20c%0D%0AWARC-Type:%20x",
                captured_at,
                None,
                size,
                warc_like_html.encode(),
            ),
            (
                None,
                "http://a.example/",
                captured_at,
                None,
                size,
                warc_like_html.encode(),
            ),
            (4, "about:blank", "1970-01-01T00:00:00Z", None, 0, b""),
            (-5, "about:blank", captured_at, 4, 0, None),
            (
                6,
                "http://é.example/",
                captured_at,
                None,
                len(large_html),
                large_html.encode(),
            ),
        ]
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [
        (n, "http://a.example/", html, NOON)
        for n, html in enumerate(["ab", "ab", "éa", "éa"])
    ]
    records_df = read_archives(
        spark, write_archive(spark, rows, tmp_path / "out", min_revisit_bytes=3)
    )
    assert bag(
        records_df.filter("record_type = 'revisit'").select(parse_page_id("record_id"))
    ) == bag([(2,)])


def test_capture_index_tracks_history_across_ranges_with_valid_offsets(spark, tmp_path):
    rng = random.Random(0)
    urls = [
        "http://www.hot.example/",
        "https://HOT.example",
        *[f"http://s{n}.example/" for n in range(3)],
    ]
    rows = [
        (
            n,
            rng.choice(urls),
            rng.choice("ab"),
            NOON + timedelta(hours=rng.randrange(50)),
        )
        for n in range(600)
    ]
    archive_dir = write_archive(spark, rows, tmp_path / "out", records_per_archive=40)
    index = sorted(build_capture_index(spark, archive_dir, range_captures=25).collect())

    expected = []
    for _, history in groupby(
        sorted(rows, key=lambda r: (url_key(r[1]), r[3], f"{r[0]}>")),
        lambda r: url_key(r[1]),
    ):
        previous_html = None
        for capture_no, (page_id, _, html, _) in enumerate(history, 1):
            expected.append(
                (
                    len(expected) + 1,
                    f"<urn:page:{page_id}>",
                    capture_no,
                    html != previous_html,
                )
            )
            previous_html = html
    assert [
        (row.position, row.record_id, row.capture_no, row.changed) for row in index
    ] == expected
    for row in index:
        gzip_member = Path(urlsplit(row.archive).path).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert f"WARC-Record-ID: {row.record_id}".encode() in gzip.decompress(
            gzip_member
        )
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"WARC/1.1")
            for path in Path(archive_dir).glob("*.warc.gz")
        )
        == 600
    )


def test_warc_captures_match_sample_pages(spark, sample_dir):
    payloads = {
        page["page_id"]: page["html"].encode() for page in table(sample_dir, "pages")
    }
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert bag(row[:5] for row in warc_captures(spark, sample_dir).collect()) == bag(
        expected
    )


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert (
        build_capture_index(spark, write_archive(spark, [], tmp_path / "out")).count()
        == 0
    )


def test_reads_uncompressed_archives_and_rejects_digest_mismatch(spark, tmp_path):
    records = [
        serialize_record({"WARC-Type": record_type}, b"HTTP/1.1 200 OK\r\n\r\nbody")
        for record_type in ("request", "response")
    ]
    (tmp_path / "plain.warc").write_bytes(gzip.decompress(b"".join(records)))
    assert bag(read_archives(spark, str(tmp_path)).select("payload")) == bag(
        [(b"body",)]
    )
    # The digest deliberately does not match the payload.
    invalid_headers = {
        "WARC-Type": "response",
        "WARC-Payload-Digest": "sha1:" + "A" * 32,
    }
    (tmp_path / "forged.warc.gz").write_bytes(
        serialize_record(invalid_headers, b"body")
    )
    with pytest.raises(Exception, match="forged.warc.gz: the payload at byte 0"):
        read_archives(spark, str(tmp_path)).collect()


def test_rejects_corrupt_archives():
    valid_record = serialize_record({"WARC-Type": "response"}, b"body")
    # Deliberately corrupted for the test.
    for corrupt_data in (
        valid_record[:-3],
        valid_record + b"junk",
        gzip.decompress(valid_record)[:-6],
        b"not an archive",
    ):
        with pytest.raises(WarcError):
            list(iter_records(corrupt_data))


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merges_any_number_of_sorted_runs(count):
    rng = random.Random(count)
    runs = [sorted(rng.choices(range(20), k=rng.randrange(12))) for _ in range(count)]
    assert list(merge_sorted(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        (
            "https://user@www2.Shop.Example:443/A/?b=2&a=1#top",
            "example,shop)/a?a=1&b=2",
        ),
        ("http://shop.example:8080", "example,shop:8080)/"),
        ("about:Blank", "about:blank"),
        ("http://[broken", "http://[broken"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key
