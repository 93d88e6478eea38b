"""Bit-sliced arithmetic (Rinfret, O'Neil and O'Neil, 2001).

A column of non-negative integers is stored as *slices*: slice j is a bitmap of bit j of every row's value, packed
64 rows per word. Each bitwise operation then performs one step of a sum or comparison for all rows at once.
"""

from __future__ import annotations

import numpy as np


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of an array of zeros and ones into 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    padded = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    padded[..., : packed.shape[-1]] = packed
    return padded.view("<u8")


def bitmap_to_rows(bitmap: np.ndarray) -> np.ndarray:
    """Return the row indices set in a bitmap, in ascending order."""
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )


def to_slices(columns: np.ndarray) -> np.ndarray:
    """Convert unsigned values of shape (attribute, row) to bitmaps of shape (attribute, slice, word), LSB first."""
    bit_width = max(int(columns.max(initial=0)).bit_length(), 1)
    return np.stack(
        [
            to_bitmaps((columns >> np.uint64(bit)).astype(np.uint8) & 1)
            for bit in range(bit_width)
        ],
        axis=1,
    )


def weighted_sum(slices: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each row's weighted sum of attributes as bit slices, and a constant bias to subtract from the sums.

    Weights are encoded with the digits -1, 0 and 1, using as few non-zero digits as possible. Each non-zero digit
    adds its attribute's slices, shifted to the digit's position. For -1 the slices are complemented, which adds the
    maximum value for that bit width minus the attribute, so sums are never negative.
    """
    _, bit_width, num_words = slices.shape
    attributes, positions, is_negative = _to_signed_digits(weights)
    bias = sum(
        ((1 << bit_width) - 1) << position
        for position in positions[is_negative].tolist()
    )
    xor_masks = np.where(is_negative, ~np.uint64(0), np.uint64(0))[:, None]
    sum_slices = []
    carries = np.empty((0, num_words), np.uint64)
    while len(sum_slices) < positions.max(initial=0) + bit_width or len(carries):
        level = len(sum_slices)
        terms = slice(*np.searchsorted(positions, [level - bit_width + 1, level + 1]))
        addends = slices[attributes[terms], level - positions[terms]] ^ xor_masks[terms]
        sum_slice, carries = _add_level(np.concatenate([addends, carries]))
        sum_slices.append(sum_slice)
    return np.stack(sum_slices), bias


def top_rows(slices: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` candidate rows with the highest values, breaking ties by lowest row index.

    Scanning from the most significant slice, ``selected`` holds the confirmed top-k rows and ``tied`` the undecided.
    """
    selected = np.zeros_like(candidates)
    tied = candidates
    for bitmap in slices[::-1]:
        higher = tied & bitmap
        if np.bitwise_count(selected | higher).sum() > k:
            tied = higher
        else:
            selected, tied = selected | higher, tied ^ higher
    selected_rows = bitmap_to_rows(selected)
    return np.concatenate(
        [selected_rows, bitmap_to_rows(tied)[: k - len(selected_rows)]]
    )


def values_at(slices: np.ndarray, rows: np.ndarray) -> list[int]:
    """Decode the values of a few rows as Python integers, which are exact for any number of slices."""
    bits = (slices[:, rows // 64] >> (rows % 64).astype(np.uint64)).astype(np.uint8) & 1
    return [
        int.from_bytes(row.tobytes(), "little")
        for row in np.packbits(bits.T, axis=1, bitorder="little")
    ]


def _to_signed_digits(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return attribute, position and sign of each non-zero digit in the weights' non-adjacent forms, by position."""
    magnitude = np.abs(weights).astype(np.uint64)
    half = magnitude >> np.uint64(1)
    positions = np.arange(
        int(magnitude.max(initial=0)).bit_length() + 1, dtype=np.uint64
    )[:, None]
    plus = ((magnitude + half) >> positions) & np.uint64(1)
    minus = (half >> positions) & np.uint64(1)
    position, attribute = np.nonzero(plus != minus)
    return (
        attribute,
        position,
        (minus[position, attribute] == 1) != (weights[attribute] < 0),
    )


def _add_level(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add equal-weight bitmaps with a full-adder tree, returning the sum bitmap and the carries into the next level."""
    carries = [bitmaps[:0]]
    while len(bitmaps) > 2:
        third = len(bitmaps) // 3
        a = bitmaps[:third]
        b = bitmaps[third : 2 * third]
        c = bitmaps[2 * third : 3 * third]
        partial_sum = a ^ b
        carries.append((a & b) | (partial_sum & c))
        c ^= partial_sum
        bitmaps = bitmaps[2 * third :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps, axis=0), np.concatenate(carries)
