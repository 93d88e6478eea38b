"""Document-level feature hashing of words, stems, word shapes and repetition."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from route_adherence.llm.batches import hash_strings, parent_indices, mix64, split_words

BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS

# Inflections and compounds share a prefix, so prefix stems generalize to unseen words.
# Numbers and codes have no stems.
STEM_LENGTHS = (4, 6)

# A word shape collapses each run of capitals, other letters or digits to one symbol: "Hello42!" becomes "Aa0!".
_SHAPE_RUNS = ((r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0"))


class SparseFeatures(NamedTuple):
    """A CSR matrix with a row per text; the entries of row ``i`` lie between ``splits[i]`` and ``splits[i + 1]``."""

    buckets: np.ndarray
    values: np.ndarray
    splits: np.ndarray


def featurize(texts: pa.Array) -> SparseFeatures:
    """Compute hashed features for each text. A text that is null or has no words yields an empty row.

    Each word increments the buckets for its normalized form (lowercased, outer punctuation stripped), that form's
    stems, and its shape combined with whether it repeats the previous word. A bucket's value is sqrt(count / word
    count), which normalizes for text length while preserving the signal of a few informative words in a long text.
    """
    vocabulary, codes, splits = split_words(texts)
    shapes = vocabulary
    for pattern, symbol in _SHAPE_RUNS:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    row_indices = parent_indices(splits)
    is_repeat = (np.diff(codes, prepend=-1) == 0) & (
        np.diff(row_indices, prepend=-1) == 0
    )
    terms = pc.utf8_lower(pc.ascii_trim(vocabulary, string.punctuation))
    shape_hashes = mix64(hash_strings(shapes)[:, None] + np.arange(2, dtype=np.uint64))[
        codes, is_repeat.view(np.int8)
    ]

    keys = [
        _pack_row_buckets(row_indices, hash_strings(terms)[codes]),
        _pack_row_buckets(row_indices, shape_hashes),
    ]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(terms, 0, length)
        is_stem = pc.and_(
            pc.utf8_is_alpha(stems), pc.equal(pc.utf8_length(stems), length)
        )
        has_stem = is_stem.to_numpy(zero_copy_only=False)[codes]
        keys.append(
            _pack_row_buckets(
                row_indices[has_stem], mix64(hash_strings(stems))[codes[has_stem]]
            )
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    key_rows = keys >> BUCKET_BITS
    values = np.sqrt(counts / np.diff(splits)[key_rows]).astype(np.float32)
    buckets = (keys & (BUCKETS - 1)).astype(np.int32)
    return SparseFeatures(
        buckets, values, np.searchsorted(key_rows, np.arange(len(splits)))
    )


def _pack_row_buckets(row_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack each row index and hash bucket into one integer key that sorts by row first."""
    return (row_indices << BUCKET_BITS) | (hashes.view(np.int64) & (BUCKETS - 1))
