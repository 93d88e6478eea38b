"""Word shingle sets of documents, stored as sorted 64-bit hashes, and a Jaccard similarity check."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from route_adherence.llm.batches import (
    limit_batch_size,
    hash_strings,
    mix64,
    split_words,
    lengths_to_splits,
    to_lists,
)

Sizes = TypeVar("Sizes", Column, np.ndarray, int)


def build_shingle_sets(
    docs: DataFrame, width: int, keep: int | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, shingle set ``size``, 128-bit ``fingerprint`` and ``keep`` smallest ``values``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words
    has one shingle, and a text without words has none.
    """
    schema = "doc_id long, size long, fingerprint binary, values array<long>"
    return docs.mapInArrow(partial(_hash_shingle_sets, width, keep), schema)


def is_similar(
    overlap: Sizes, size_a: Sizes, size_b: Sizes, threshold: Fraction
) -> Sizes:
    """Check whether two sets sharing ``overlap`` values reach the Jaccard threshold, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size_a + size_b - overlap) * threshold.numerator
    )


def _hash_shingle_sets(
    width: int, keep: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_size(batches):
        vocabulary, codes, splits = split_words(pc.ascii_lower(batch["text"]))
        word_hashes = hash_strings(vocabulary)[codes]
        shingles = _hash_shingles(word_hashes, width)
        sets = []
        for start, stop in zip(splits.tolist(), splits[1:].tolist()):
            if stop - start < width:
                sets.append(
                    _hash_shingles(word_hashes[start:stop], max(stop - start, 1))
                )
            else:
                sorted_hashes = np.sort(shingles[start : stop - width + 1])
                sets.append(
                    sorted_hashes[
                        np.concatenate(
                            [[True], sorted_hashes[1:] != sorted_hashes[:-1]]
                        )
                    ]
                )
        truncated = [values[:keep] for values in sets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": [len(values) for values in sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(values.tobytes()) for values in sets
                ],
                "values": to_lists(
                    np.concatenate(truncated),
                    lengths_to_splits([len(values) for values in truncated]),
                ),
            }
        )


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` word hashes."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + word_hashes[offset : offset + count])
    return hashes.view(np.int64)
