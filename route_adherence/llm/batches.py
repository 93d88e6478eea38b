"""Executor-side helpers for Arrow batches: limiting batch size, flattening lists and tokenising text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are many times larger than the input text, so batches are limited by bytes rather than rows.
BATCH_BYTES = 2 << 20

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. The tokens of text ``i`` are ``vocabulary[codes[splits[i]:splits[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    splits: np.ndarray


def limit_batch_size(batches: Iterable[Rows]) -> Iterator[Rows]:
    """Slice string arrays, or batches with a ``text`` column, to about ``BATCH_BYTES`` without splitting rows.

    Workers are reused across tasks, and allocators retain freed memory. Until the last slice is processed, Arrow
    therefore shares NumPy's allocator instead of growing a second pool. Unused memory is then released to the OS.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        for batch in batches:
            texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
            byte_offsets = lengths_to_splits(
                pc.binary_length(texts).fill_null(0).to_numpy()
            )[:-1]
            starts = np.flatnonzero(
                np.diff(byte_offsets // BATCH_BYTES, prepend=-1)
            ).tolist()
            for start, stop in zip(starts, [*starts[1:], len(texts)]):
                yield batch.slice(start, stop - start)
    finally:
        pa.set_memory_pool(default_pool)
        default_pool.release_unused()
        system_pool.release_unused()


def lengths_to_splits(lengths: Iterable[int]) -> np.ndarray:
    """Convert list lengths to splits, the offsets of the lists in a flattened array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(splits: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened array."""
    return np.repeat(np.arange(len(splits) - 1), np.diff(splits))


def gather(splits: np.ndarray, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened element positions of the lists at ``indices``, and their new splits."""
    lengths = splits[indices + 1] - splits[indices]
    new_splits = lengths_to_splits(lengths)
    return (
        np.repeat(splits[indices] - new_splits[:-1], lengths)
        + np.arange(new_splits[-1]),
        new_splits,
    )


def to_lists(values: np.ndarray | pa.Array, splits: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and splits."""
    return pa.ListArray.from_arrays(pa.array(splits, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of numeric lists into values and splits. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_splits(
        lengths
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenise texts on ASCII whitespace. Null texts produce no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    splits = lengths_to_splits(is_non_empty)[
        lengths_to_splits(pc.list_value_length(token_lists).to_numpy())
    ]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), splits)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit permutation in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
