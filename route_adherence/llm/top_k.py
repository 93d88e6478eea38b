"""Exact top-k integer inner product search over a bit-sliced index.

Vectors are quantised and hash-partitioned into blocks, each stored as bitmaps. For each query, a block sums its
bit slices with bitmap arithmetic and selects its top rows from the most significant slice down; only those rows'
scores are read. Every query batch is cogrouped with every block, and the per-block results are merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from route_adherence.llm.bit_slices import (
    to_bitmaps,
    to_slices,
    top_rows,
    values_at,
    weighted_sum,
)
from route_adherence.llm.vectors import rank_top_matches, to_matrix, clean_vectors
from route_adherence.sizing import shuffle_partitions
from route_adherence.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Target total number of vector components per block.
BLOCK_COMPONENTS = 1 << 21

# Each block is replicated per query batch, so batches are as large as possible while keeping all tasks busy.
MIN_BATCH_QUERIES, MAX_BATCH_QUERIES = 128, 16_384
TILES_PER_TASK = 4

# Quantised components are clipped to this magnitude, so inner products fit 38 decimal digits at any practical width.
MAX_LEVEL = 2**53

_SCORE_TYPE = pa.decimal128(38, 0)


@dataclass(frozen=True)
class BitSlicedIndex:
    """Quantised vectors materialized as bitmaps, reusable across searches.

    Attributes:
        blocks: One row per ``block``, with its ascending ``ids``, the minimum of each dimension as ``floors``,
            and the bit ``slices`` of the values after subtracting those minimums.
        block_count: Exclusive upper bound on block ids.
        width: Dimension of the longest vector. Shorter vectors are zero-padded.
        scale: A component x is stored as floor(scale * x), clipped to ``[-MAX_LEVEL, MAX_LEVEL]``.
    """

    blocks: DataFrame
    block_count: int
    width: int
    scale: float

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

        Queries are cleaned and quantised like the vectors, and never match the vector with their own id. Ties go to
        the smaller id, and a query gets all candidates if there are at most ``k``. A score that overflows a
        long is ranked exactly but returned as null. The result is empty if there are no queries or no vectors.
        """
        if k < 1:
            raise ValueError("k must be positive")
        queries, query_count = materialize_with_count(clean_vectors(queries))
        task_count = shuffle_partitions(queries.sparkSession) * TILES_PER_TASK
        batch_size = min(
            max(query_count * self.block_count // task_count, MIN_BATCH_QUERIES),
            MAX_BATCH_QUERIES,
        )
        batch_count = max(1, math.ceil(query_count / batch_size))
        query_side = queries.withColumn("batch", _hash_bucket(batch_count)).withColumn(
            "block", _explode_buckets(self.block_count)
        )
        index_side = self.blocks.withColumn("batch", _explode_buckets(batch_count))
        # Tiles are CPU-heavy for their size, so repartition explicitly to prevent size-based coalescing.
        task_count = min(batch_count * self.block_count, task_count)
        tiles = [
            side.repartition(task_count, "block", "batch").groupBy("block", "batch")
            for side in (query_side, index_side)
        ]
        width, scale = self.width, self.scale
        schema = "query_id long, vec_id long, score decimal(38, 0)"
        matches = (
            tiles[0]
            .cogroup(tiles[1])
            .applyInArrow(lambda a, b: _search_block(a, b, k, width, scale), schema)
        )
        return rank_top_matches(matches, k).withColumn(
            "score", col("score").try_cast("long")
        )


def build_index(
    vectors: DataFrame, scale: float, *, block_components: int = BLOCK_COMPONENTS
) -> BitSlicedIndex:
    """Index the ``vec_id`` and ``embedding`` rows that pass ``clean_vectors``, including zero and empty vectors."""
    max_width = greatest(F.max(size("embedding")), lit(1))
    valid_vectors, metrics = materialize_with_metrics(
        clean_vectors(vectors), count=F.count("*"), width=max_width
    )
    width = metrics["width"]
    block_count = max(1, math.ceil(metrics["count"] * width / block_components))
    by_block = valid_vectors.withColumn("block", _hash_bucket(block_count)).groupBy(
        "block"
    )
    schema = "block int, ids array<long>, floors array<long>, slices binary"
    blocks = by_block.applyInArrow(
        lambda block: _slice_block(block, width, scale), schema
    )
    return BitSlicedIndex(materialize(blocks), block_count, width, scale)


def _hash_bucket(count: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(count)).cast("int")


def _explode_buckets(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _quantise(vectors: pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    return np.clip(
        np.floor(to_matrix(vectors, width) * scale), -MAX_LEVEL, MAX_LEVEL
    ).astype(np.int64)


def _slice_block(rows: pa.Table, width: int, scale: float) -> pa.Table:
    rows = rows.sort_by("vec_id")
    quantised = _quantise(rows["embedding"], width, scale)
    minimums = quantised.min(axis=0)
    slices = to_slices(np.ascontiguousarray((quantised - minimums).T, np.uint64))
    ids = rows["vec_id"].to_numpy()
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [ids],
            "floors": [minimums],
            "slices": [slices.tobytes()],
        }
    )


def _search_block(
    queries: pa.Table, blocks: pa.Table, k: int, width: int, scale: float
) -> pa.Table:
    query_ids, match_ids, scores = [], [], []
    for id_list, minimum_list, packed_slices in zip(
        blocks["ids"], blocks["floors"], blocks["slices"]
    ):
        ids, minimums = id_list.values.to_numpy(), minimum_list.as_py()
        slices = np.frombuffer(packed_slices.as_py(), "<u8").reshape(
            width, -1, math.ceil(len(ids) / 64)
        )
        for query_id, weights in zip(
            queries["vec_id"].to_pylist(), _quantise(queries["embedding"], width, scale)
        ):
            score_slices, bias = weighted_sum(slices, weights)
            rows = top_rows(score_slices, to_bitmaps(ids != query_id), k)
            score_offset = (
                sum(
                    weight * minimum
                    for weight, minimum in zip(weights.tolist(), minimums)
                )
                - bias
            )
            query_ids += [query_id] * len(rows)
            match_ids += ids[rows].tolist()
            scores += [value + score_offset for value in values_at(score_slices, rows)]
    columns = {"query_id": query_ids, "vec_id": match_ids, "score": scores}
    return pa.table(
        columns,
        pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": _SCORE_TYPE}),
    )
