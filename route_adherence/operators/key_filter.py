"""A Bloom filter that excludes non-matching rows from a join's shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from route_adherence.sources.scratch import materialize

# Each key sets a few bits in one 64-bit word. This density gives a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4

# Caps the broadcast size. Additional keys raise the false positive rate but never cause false negatives.
MAX_WORDS = 1 << 20


class KeyFilter:
    """Bloom filter on column ``key`` of a cheap-to-scan DataFrame. Probe rows must have the same key type."""

    def __init__(self, keys: DataFrame, key: str) -> None:
        num_words = min(keys.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        key_hash = xxhash64(key)
        offsets = [
            shiftright(key_hash, 6 * bit).bitwiseAND(63).cast("int")
            for bit in range(BITS_PER_KEY)
        ]
        bits = [
            call_function("shiftleft", lit(1).cast("long"), offset)
            for offset in offsets
        ]
        self._key = key
        self._mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
        self._word = (shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words).alias(
            "_word"
        )
        self._words = materialize(
            keys.groupBy(self._word).agg(bit_or(self._mask).alias("_bits"))
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus a few false positives."""
        return self._with_bits(rows).filter(self._may_match()).select(*rows.columns)

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the complement of ``candidates``, including rows with a null key, without a shuffle."""
        return self._with_bits(rows).filter(~self._may_match()).select(*rows.columns)

    def _with_bits(self, rows: DataFrame) -> DataFrame:
        return rows.select("*", self._word).join(
            broadcast(self._words), "_word", "left"
        )

    def _may_match(self) -> Column:
        return col(self._key).isNotNull() & col("_bits").bitwiseAND(
            self._mask
        ).eqNullSafe(self._mask)
