"""Build a globally sorted index of the captures in WARC archives with an external merge sort.

Each task sorts the captures from its archives into *runs*. The runs are range-partitioned using bounds sampled
from the sort keys, so that the ranges are roughly equal in size. One task per range then merges its run segments
with a loser tree. The sort key ends with the capture's archive offset, so even a single URL can span ranges.
State that crosses range boundaries is carried forward through a summary with one row per range.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from typing import TypeVar
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lag,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from route_adherence.llm.batches import lengths_to_splits, to_lists
from route_adherence.llm.frames import join_summary
from route_adherence.llm.warc import CAPTURE_SCHEMA, read_archive_files, iter_captures
from route_adherence.sizing import shuffle_partitions
from route_adherence.sources.scratch import materialize, materialize_with_metrics

RUN_CAPTURES = 20_000
RANGE_CAPTURES = 200_000
SAMPLES_PER_RANGE = 20

# Captures are sorted by these fields. The last two are tie-breakers that guarantee a total order.
_SORT_KEY = ("url_key", "timestamp", "record_id", "archive", "offset")
_ENTRY_TYPE = pa.struct(
    [("url_key", pa.string()), ("timestamp", pa.string()), *CAPTURE_SCHEMA]
)
_RUN_SCHEMA = pa.schema({"run": pa.list_(_ENTRY_TYPE)})
_MERGED_SCHEMA = pa.schema(
    [
        *_ENTRY_TYPE,
        ("range", pa.int64()),
        ("position", pa.int64()),
        ("capture_no", pa.int64()),
        ("previous", pa.string()),
    ]
)

Item = TypeVar("Item")


def url_key(url: str) -> str:
    """Canonicalize a URL to SURT form: ``https://www.A.org/x?b=2&a=1#c`` becomes ``org,a)/x?a=1&b=2``.

    The scheme, credentials, default port and trailing slash are removed. Input without a host is only lowercased.
    """
    lowered = url.lower()
    try:
        parts = urlsplit(lowered)
        host, port = parts.hostname, parts.port
    except ValueError:
        return lowered
    if not host:
        return lowered
    reversed_host = ",".join(
        reversed(re.sub(r"^www\d*\.", "", host).rstrip(".").split("."))
    )
    port_suffix = (
        ""
        if port in (None, {"http": 80, "https": 443}.get(parts.scheme))
        else f":{port}"
    )
    query = "&".join(sorted(filter(None, parts.query.split("&"))))
    return f"{reversed_host}{port_suffix}){parts.path.rstrip('/') or '/'}{'?' if query else ''}{query}"


def merge_sorted(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with a loser tree, using one comparison per level per item. Ties go to the earlier run."""
    iterators = [iter(run) for run in runs]
    num_runs = len(iterators)

    def next_entry(run_idx: int) -> tuple:
        for item in iterators[run_idx]:
            return False, item, run_idx
        return True, None, run_idx

    # Node n has children 2n and 2n + 1, and run r is leaf num_runs + r. Each internal node stores its loser.
    winners = [None] * num_runs + [next_entry(run_idx) for run_idx in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run_idx = winners[1] if num_runs else (True, None, 0)
    while not exhausted:
        yield item
        winner = next_entry(run_idx)
        node = (num_runs + run_idx) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, item, run_idx = winner


def build_capture_index(
    spark: SparkSession, directory: str, *, range_captures: int = RANGE_CAPTURES
) -> DataFrame:
    """Index the archives in a directory, with one row per response or revisit. Empty if there are no archives.

    Each row has the ``CAPTURE_SCHEMA`` columns plus ``url_key``, ``timestamp`` (digits only, year first),
    ``position`` (1-based, global), ``capture_no`` (1-based, per URL) and ``changed`` (whether the payload differs
    from the URL's previous capture; true for the first capture). Ties are broken by record id.
    """
    runs = read_archive_files(spark, directory).mapInArrow(
        _build_sorted_runs, from_arrow_schema(_RUN_SCHEMA)
    )
    runs, metrics = materialize_with_metrics(
        runs, captures=coalesce(F.sum(size("run")), lit(0))
    )
    num_ranges = max(
        shuffle_partitions(spark), math.ceil(metrics["captures"] / range_captures)
    )
    splitters = spark.sparkContext.broadcast(
        _sample_range_bounds(runs, metrics["captures"], num_ranges)
    )
    segments = runs.mapInArrow(
        partial(_partition_runs, splitters),
        from_arrow_schema(_RUN_SCHEMA).add("range", "long"),
    )
    return _apply_range_offsets(
        materialize(
            segments.groupBy("range").applyInArrow(
                _merge_range, from_arrow_schema(_MERGED_SCHEMA)
            )
        )
    )


def _build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_entry(capture: dict) -> dict:
        keys = {
            "url_key": url_key(capture["url"]),
            "timestamp": re.sub(r"\D", "", capture["captured_at"]),
        }
        return keys | {name: capture[name] for name in CAPTURE_SCHEMA.names}

    entries = map(build_entry, iter_captures(batches))
    while run := sorted(
        islice(entries, RUN_CAPTURES),
        key=lambda entry: [entry[name] for name in _SORT_KEY],
    ):
        yield pa.RecordBatch.from_pylist([{"run": run}], _RUN_SCHEMA)


def _sample_range_bounds(
    runs: DataFrame, num_captures: int, num_ranges: int
) -> list[tuple]:
    """Return range partition bounds. As in Spark's own sort, a few keys per range are collected to the driver."""
    stride = max(1, num_captures // (num_ranges * SAMPLES_PER_RANGE))
    keys = runs.select(inline("run")).select(*_SORT_KEY)
    sample = sorted(
        map(tuple, keys.where(pmod(xxhash64(*_SORT_KEY), lit(stride)) == 0).collect())
    )
    step = max(1, len(sample) // num_ranges)
    return sample[step::step]


def _extract_sort_keys(entries: pa.StructArray) -> list[tuple]:
    return list(zip(*[entries.field(name).to_pylist() for name in _SORT_KEY]))


def _partition_runs(
    splitters: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in batch["run"]:
            segments = groupby(
                _extract_sort_keys(run.values),
                key=partial(bisect_right, splitters.value),
            )
            lengths = {range_id: len(list(segment)) for range_id, segment in segments}
            yield pa.record_batch(
                {
                    "run": to_lists(run.values, lengths_to_splits([*lengths.values()])),
                    "range": [*lengths],
                }
            )


def _merge_range(pieces: pa.Table) -> pa.Table:
    """Merge the run segments of one range, assigning positions and capture numbers local to that range."""
    runs = pieces["run"].combine_chunks()
    entries = runs.flatten()
    splits = lengths_to_splits(runs.value_lengths().to_numpy()).tolist()
    keys = _extract_sort_keys(entries)
    digests = entries.field("payload_digest").to_pylist()
    merged = merge_sorted(
        [
            zip(keys[start:stop], range(start, stop))
            for start, stop in zip(splits, splits[1:])
        ]
    )
    order, capture_numbers, prev_digests = [], [], []
    for _, url_captures in groupby(merged, key=lambda item: item[0][0]):
        indices = [idx for _, idx in url_captures]
        order += indices
        capture_numbers += range(1, len(indices) + 1)
        prev_digests += [None, *[digests[idx] for idx in indices[:-1]]]
    extra_cols = [
        pa.repeat(pieces["range"][0], len(order)),
        pa.array(range(1, len(order) + 1)),
        capture_numbers,
        prev_digests,
    ]
    return pa.table([*entries.take(order).flatten(), *extra_cols], _MERGED_SCHEMA)


def _apply_range_offsets(merged: DataFrame) -> DataFrame:
    """Convert range-local positions to global ones and carry each URL's capture history across range boundaries."""
    last_entry = F.max(struct("position", "url_key", "capture_no", "payload_digest"))
    range_window = Window.orderBy("range")
    running_count = F.sum("last.capture_no").over(
        Window.partitionBy("last.url_key").orderBy("range")
    )
    range_ends = (
        merged.groupBy("range")
        .agg(last_entry.alias("last"))
        .withColumn("captures", running_count)
    )
    range_offsets = range_ends.select(
        "range",
        (F.sum("last.position").over(range_window) - col("last.position")).alias(
            "earlier"
        ),
        lag(struct("last.url_key", "captures", "last.payload_digest"))
        .over(range_window)
        .alias("open"),
    )
    continues_url = col("url_key").eqNullSafe(col("open.url_key"))
    capture_no = col("capture_no") + when(
        continues_url, col("open.captures")
    ).otherwise(0)
    prev_digest = when(col("capture_no") == 1, col("open.payload_digest")).otherwise(
        col("previous")
    )
    return join_summary(merged, range_offsets, "range").select(
        (col("position") + col("earlier")).alias("position"),
        *_ENTRY_TYPE.names,
        capture_no.alias("capture_no"),
        ((capture_no == 1) | ~prev_digest.eqNullSafe(col("payload_digest"))).alias(
            "changed"
        ),
    )
