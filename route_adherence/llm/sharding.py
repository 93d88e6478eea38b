"""Sharding by Maglev consistent hashing (Eisenbud et al., "Maglev", NSDI 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. Shards take the next free slot in
their permutation in round-robin order. With unit weights their slot counts differ by at most one, and few slots are
reassigned when a shard is added or removed. A row's key is hashed to a slot, which the broadcast table maps to a shard.

The table depends only on the parameters. Rows are assigned with Spark SQL functions, without a shuffle.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, posexplode, split, xxhash64

TABLE_SIZE = 65_537

# Caps the size of the broadcast table. Allows 100 slots per shard for 20,000 shards.
MAX_TABLE_SIZE = 1 << 21


def build_lookup_table(
    shards: Iterable[int] | Mapping[int, int], size: int = TABLE_SIZE
) -> list[int]:
    """Build the slot-to-shard lookup table.

    Args:
        shards: Shard ids, or a mapping from shard id to weight (slots assigned per round).
        size: A prime, ideally at least 100 times the number of shards. Keep it fixed when shards change.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be a prime of at most {MAX_TABLE_SIZE}")
    if not weights or min(weights.values()) < 1 or sum(weights.values()) > size:
        raise ValueError(
            "there must be shards, each with a positive weight, and a slot for every claim of a turn"
        )

    permutations = {shard: _slot_permutation(shard, size) for shard in weights}
    schedule = [shard for shard in sorted(weights) for _ in range(weights[shard])]
    slot_to_shard: dict[int, int] = {}
    for step in range(size):
        shard = schedule[step % len(schedule)]
        slot_to_shard[
            next(slot for slot in permutations[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def place(
    df: DataFrame, table: list[int], key: Column | str = "doc_id", *, seed: int = 0
) -> DataFrame:
    """Assign each row a ``slot`` and ``shard``, replacing any existing columns with those names.

    Rows with equal keys, including null, go to the same shard regardless of input order or partitioning.
    """
    shard_ids = split(lit(",".join(map(str, table))), ",").cast("array<int>")
    slots = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(shard_ids).alias("slot", "shard")
    )
    hashed = df.withColumn(
        "slot", pmod(xxhash64(lit(seed), key), lit(len(table))).cast("int")
    ).drop("shard")
    return hashed.join(broadcast(slots), hashed["slot"] == slots["slot"], "left").drop(
        slots["slot"]
    )


def write_shards(df: DataFrame, output_dir: str) -> DataFrame:
    """Write sharded rows to a new directory as Parquet partitioned by ``shard``, and read them back.

    Adaptive query execution splits a large or hot shard across several tasks and files.
    """
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. The size is prime, so any stride visits each slot once."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:16]) % size
    stride = int.from_bytes(digest[16:]) % (size - 1) + 1
    return ((offset + step * stride) % size for step in range(size))
