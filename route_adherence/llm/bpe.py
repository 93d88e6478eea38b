"""Distributed BPE encoding with a tree merge, and decoding.

A long text is recursively bisected into short leaves, ignoring word boundaries, and the leaves are encoded in
parallel. Adjacent nodes are then merged bottom-up. Tokens near a split may be wrong, so a window around it is
re-encoded, and doubled until it exactly matches a span of tokens on each side. A token sequence is a valid BPE
encoding if every adjacent pair of tokens is, so the three parts can be spliced at the matching spans.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col

from route_adherence.llm.batches import (
    limit_batch_size,
    from_lists,
    lengths_to_splits,
    to_lists,
)
from route_adherence.llm.frames import select_texts
from route_adherence.llm.tokenizer import Codec, broadcast_definition
from route_adherence.sizing import shuffle_partitions

LEAF_CHARS = 32_768

# Number of tokens on each side of a split in the initial window. The middle half on each side must match.
INITIAL_WINDOW_RADIUS = 128

Batches = Iterator[pa.RecordBatch]


class _Node(NamedTuple):
    """The standalone encoding of ``text[start:end]``, with token offsets relative to the full text."""

    start: int
    end: int
    ids: np.ndarray
    starts: np.ndarray

    def between(self, start: int, end: int) -> _Node:
        start_idx, end_idx = np.searchsorted(self.starts, [start, end])
        return _Node(
            start, end, self.ids[start_idx:end_idx], self.starts[start_idx:end_idx]
        )


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    leaf_chars: int = LEAF_CHARS,
    decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching the ``tokenizers`` encoding of the full text.

    Null text is treated as empty and produces no tokens. Duplicate rows and rows with a null id are preserved.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        tokenizer_file: Path to a BPE tokenizer JSON file on the submitting machine.
        leaf_chars: Texts are bisected down to this length. Does not affect the result.
        decoded: Whether to add a ``decoded`` text column, which avoids a second pass through ``decode``.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    definition = broadcast_definition(docs.sparkSession, tokenizer_file)
    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    leaf_schema = "doc_id long, tree binary, start long, text string"
    texts = select_texts(docs)
    is_leaf = F.length("text") <= leaf_chars
    num_partitions = shuffle_partitions(docs.sparkSession)
    merged = (
        texts.filter(~is_leaf)
        .mapInArrow(partial(_split_into_leaves, leaf_chars), leaf_schema)
        .repartition(num_partitions, "tree", "start")
        .mapInArrow(
            partial(_encode_leaves, definition),
            f"{leaf_schema}, ids array<int>, steps array<int>",
        )
        .repartition(num_partitions, "tree")
        .sortWithinPartitions("tree", "start")
        .mapInArrow(partial(_merge_leaves, definition, decoded), schema)
    )
    return (
        texts.filter(is_leaf)
        .mapInArrow(partial(_encode_single_leaves, definition, decoded), schema)
        .union(merged)
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``, preserving special tokens.

    Null and unknown token ids are skipped, and a null array decodes to an empty string.
    """
    definition = broadcast_definition(encoded.sparkSession, tokenizer_file)

    def decode_batches(batches: Batches) -> Batches:
        codec = Codec.of(definition)
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": codec.decode(*from_lists(batch["ids"])),
                }
            )

    token_ids = encoded.select(
        col("doc_id").cast("long"), array_compact("ids").alias("ids")
    )
    return token_ids.mapInArrow(decode_batches, "doc_id long, text string")


def _build_result_batch(
    codec: Codec, doc_ids: pa.Array, ids: np.ndarray, splits: np.ndarray, decoded: bool
) -> pa.RecordBatch:
    result = pa.record_batch({"doc_id": doc_ids, "ids": to_lists(ids, splits)})
    return (
        result.append_column("decoded", codec.decode(ids, splits))
        if decoded
        else result
    )


def _encode_single_leaves(
    definition: Broadcast, decoded: bool, batches: Batches
) -> Batches:
    codec = Codec.of(definition)
    for batch in limit_batch_size(batches):
        tokens = codec.encode(batch["text"])
        yield _build_result_batch(
            codec, batch["doc_id"], tokens.ids, tokens.splits, decoded
        )


def _split_into_leaves(leaf_chars: int, batches: Batches) -> Batches:
    digest_counts: Counter[bytes] = Counter()
    for batch in batches:
        for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = value.as_py()
            # The tree id distinguishes duplicate rows and is stable if a task retry changes the row order.
            digest = hashlib.sha256(f"{doc_id} {text}".encode()).digest()
            digest_counts[digest] += 1
            tree_id = (
                digest
                + f"{TaskContext.get().partitionId()} {digest_counts[digest]}".encode()
            )
            starts = _bisect_text(text, 0, len(text), leaf_chars)
            leaves = [
                text[start:end] for start, end in zip(starts, [*starts[1:], len(text)])
            ]
            doc_ids = pa.array([doc_id] * len(starts), pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "tree": [tree_id] * len(starts),
                    "start": starts,
                    "text": leaves,
                }
            )


def _bisect_text(text: str, start: int, end: int, leaf_chars: int) -> list[int]:
    middle = _skip_combining_marks(text, (start + end) // 2, end)
    if end - start <= leaf_chars or middle == end:
        return [start]
    return _bisect_text(text, start, middle, leaf_chars) + _bisect_text(
        text, middle, end, leaf_chars
    )


def _skip_combining_marks(text: str, offset: int, limit: int) -> int:
    """Move ``offset`` towards ``limit`` past combining marks, as normalization can reorder runs of any length."""
    step = 1 if limit > offset else -1
    while offset != limit and unicodedata.category(text[offset]).startswith("M"):
        offset += step
    return offset


def _encode_leaves(definition: Broadcast, batches: Batches) -> Batches:
    codec = Codec.of(definition, spans=True)
    for batch in limit_batch_size(batches):
        ids, splits, spans = codec.encode(batch["text"])
        # Delta-encode the token offsets, since deltas compress far better than absolute offsets.
        deltas = np.concatenate(
            [
                np.diff(part, prepend=np.int32(0))
                for part in np.split(spans[:, 0], splits[1:-1])
            ]
        )
        yield batch.append_column("ids", to_lists(ids, splits)).append_column(
            "steps", to_lists(deltas, splits)
        )


def _merge_leaves(definition: Broadcast, decoded: bool, batches: Batches) -> Batches:
    codec = Codec.of(definition)
    rows = (row for batch in batches for row in zip(*batch.columns))
    for (doc_id, _), leaves in groupby(
        rows, key=lambda row: (row[0].as_py(), row[1].as_py())
    ):
        chunks, nodes = [], []
        for _, _, offset, chunk, ids, deltas in leaves:
            chunks.append(chunk.as_py())
            starts = np.cumsum(deltas.values.to_numpy())
            nodes.append(
                _make_node(
                    offset.as_py(), len(chunks[-1]), ids.values.to_numpy(), starts
                )
            )
        ids = _merge_nodes(codec, "".join(chunks), nodes).ids
        yield _build_result_batch(
            codec,
            pa.array([doc_id], pa.int64()),
            ids,
            lengths_to_splits([len(ids)]),
            decoded,
        )


def _make_node(start: int, length: int, ids: np.ndarray, starts: np.ndarray) -> _Node:
    return _Node(
        start,
        start + length,
        ids,
        np.maximum.accumulate(starts.astype(np.int64)) + start,
    )


def _merge_nodes(codec: Codec, text: str, nodes: list[_Node]) -> _Node:
    if len(nodes) == 1:
        return nodes[0]
    mid = len(nodes) // 2
    return _merge_adjacent(
        codec,
        text,
        _merge_nodes(codec, text, nodes[:mid]),
        _merge_nodes(codec, text, nodes[mid:]),
    )


def _merge_adjacent(codec: Codec, text: str, left: _Node, right: _Node) -> _Node:
    """Merge two adjacent nodes by re-encoding their boundary. A side fully covered by the window needs no match."""
    radius = INITIAL_WINDOW_RADIUS
    while True:
        start = (
            _skip_combining_marks(text, int(left.starts[-radius]), left.start)
            if radius < len(left.ids)
            else left.start
        )
        end = (
            _skip_combining_marks(text, int(right.starts[radius]), right.end)
            if radius < len(right.ids)
            else right.end
        )
        tokens = codec.encode_once(text[start:end])
        window = _make_node(start, end - start, tokens.ids, tokens.spans[:, 0])
        inner, outer = radius // 4, radius * 3 // 4
        splice_start = (
            start
            if start == left.start
            else _find_splice_point(
                left, window, left.starts[-outer], left.starts[-inner]
            )
        )
        splice_end = (
            end
            if end == right.end
            else _find_splice_point(
                right, window, right.starts[inner], right.starts[outer]
            )
        )
        if splice_start is not None and splice_end is not None:
            parts = [
                left.between(left.start, splice_start),
                window.between(splice_start, splice_end),
                right.between(splice_end, right.end),
            ]
            ids = np.concatenate([p.ids for p in parts])
            starts = np.concatenate([p.starts for p in parts])
            return _Node(left.start, right.end, ids, starts)
        radius *= 2


def _find_splice_point(node: _Node, window: _Node, start: int, end: int) -> int | None:
    """Return ``start`` if the token ids and offsets of both nodes match in ``[start, end)``, otherwise None."""
    original = node.between(start, end)
    reencoded = window.between(start, end)
    matches = (
        start < end
        and np.array_equal(original.ids, reencoded.ids)
        and np.array_equal(original.starts, reencoded.starts)
    )
    return int(start) if matches else None
