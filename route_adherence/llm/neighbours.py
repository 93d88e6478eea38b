"""Approximate maximum inner product search using shifted Hilbert curves.

Indexed vectors and queries are range-partitioned by their keys on several curves, which gives each a rank per
curve. A query is compared with the vectors in a window of ranks around its own. The top candidates from each
window are merged across curves and ranked by their exact scores.

The window size is calibrated from the data: exact neighbours are computed by brute force for a bounded sample of
the queries, and the smallest window that reaches the target recall is used. Vectors near a low-dimensional
manifold get narrow windows. Unstructured vectors require scanning a fixed fraction of the table.
"""

from __future__ import annotations

import logging
import math
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    exists,
    expr,
    hypot,
    lit,
    size,
    sort_array,
    xxhash64,
)

from route_adherence.llm.frames import join_summary
from route_adherence.llm.hilbert import HilbertCurves
from route_adherence.llm.vectors import rank_top_matches, to_matrix, clean_vectors
from route_adherence.operators.ordering import OrderedGroups
from route_adherence.sizing import shuffle_partitions
from route_adherence.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# A task scores this many queries at a time against its block.
QUERIES_PER_PRODUCT = 64
ROWS_PER_KEY_BATCH = 1024

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_EMPTY_MATCHES = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
).empty_table()


@dataclass(frozen=True)
class CurveSearchConfig:
    """Configuration for the Hilbert curve search.

    Attributes:
        curves: Number of curves. The vectors are shuffled once per curve.
        axes: Number of dimensions in each curve's projection.
        recall: Target fraction of the probe queries' true neighbours that the windows must contain.
        probes: Maximum number of queries searched by brute force to calibrate the window size.
        window: Number of ranks searched on each side of a query. Set it to skip calibration.
        sample: Maximum number of vectors sampled to scale the curves' axes. All vectors are still indexed.
        block: Maximum number of vectors, and of queries, that a task holds at a time.
        seed: Random seed for the curves and the samples.
    """

    curves: int = 16
    axes: int = 12
    recall: float = 0.97
    probes: int = 256
    window: int | None = None
    sample: int = 4096
    block: int = 8192
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the approximate top ``k`` matches of each query.

    Both inputs have ``vec_id`` and ``embedding``, and a query never matches the vector with its own id. The score
    is the inner product in double precision, summed in component order; shorter vectors are zero-padded.
    Ties go to the smaller id, and a query gets all candidates if there are at most ``k``. Zero vectors and
    those dropped by ``clean_vectors`` are excluded, and an empty input gives an empty result.
    """
    if k < 1 or not 0 < config.recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    (vectors, vector_stats), (queries, query_stats) = _prepare_vectors(
        vectors
    ), _prepare_vectors(queries)
    if not vector_stats["rows"] or not query_stats["rows"]:
        return rank_top_matches(
            vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA), k
        )
    width = vector_stats["width"]
    sample = to_matrix(_sample(vectors, config.sample, config.seed)["embedding"], width)
    curves = HilbertCurves.fit(
        sample, vector_stats["radius"], config.curves, config.axes, config.seed
    )
    vectors, queries = _rank_along_curves(vectors, queries, curves, width)
    window = max(
        k + 1, config.window or _calibrate_window(vectors, queries, k, width, config)
    )

    def block_id_expr(rank: str) -> str:
        return (
            f"least(greatest({rank}, 0), {vector_stats['rows'] - 1}) DIV {config.block}"
        )

    # Batch the queries too, to handle skew: any number of them may map to the same position on a curve.
    tile_keys = ["curve", "block", "batch"]
    tiled_queries = queries.selectExpr(
        "vec_id", "embedding", "inline(places)"
    ).selectExpr(
        "*",
        f"turn DIV {config.block} AS batch",
        f"explode(sequence({block_id_expr(f'rank - {window}')}, {block_id_expr(f'rank + {window - 1}')})) AS block",
    )
    ranked_vectors = vectors.selectExpr("vec_id", "embedding", "inline(places)").drop(
        "turn"
    )
    tiled_vectors = join_summary(
        ranked_vectors.withColumn("block", expr(block_id_expr("rank"))),
        tiled_queries.select(*tile_keys).distinct(),
        tile_keys[:2],
    )
    tiles = tiled_queries.groupBy(*tile_keys).cogroup(tiled_vectors.groupBy(*tile_keys))
    return rank_top_matches(
        tiles.applyInArrow(
            lambda a, b: _search_windows(a, b, k, width, window), _MATCH_SCHEMA
        ),
        k,
    )


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, dict]:
    valid_df = clean_vectors(
        df.filter(exists(col("embedding").cast("array<double>"), lambda x: x != 0))
    )
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    return materialize_with_metrics(
        valid_df, rows=count("*"), width=F.max(size("embedding")), radius=F.max(norm)
    )


def _sample(df: DataFrame, max_rows: int, seed: int) -> pa.Table:
    return (
        df.select("vec_id", "embedding")
        .orderBy(xxhash64(lit(seed), "vec_id"))
        .limit(max_rows)
        .toArrow()
    )


def _rank_along_curves(
    vectors: DataFrame, queries: DataFrame, curves: HilbertCurves, width: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``places`` to both inputs: per ``curve``, the number of preceding vectors (``rank``) and queries (``turn``).

    On equal keys, queries sort first so that they are adjacent to the smallest ids, which win ties.
    """
    schema = "curve int, key binary, stored int, vec_id long"
    keys_df = vectors.mapInArrow(
        partial(_compute_curve_keys, curves, width, False), schema
    )
    keys_df = keys_df.union(
        queries.mapInArrow(partial(_compute_curve_keys, curves, width, True), schema)
    )
    num_partitions = shuffle_partitions(keys_df.sparkSession)
    ordered = OrderedGroups(
        keys_df, ["curve"], ["key", "stored", "vec_id"], slices=num_partitions
    )
    running_counts = (
        ordered.running_sum("through", "stored").position("position").rows()
    )
    rank_struct = expr(
        "struct(curve, through - stored AS rank, position - 1 - (through - stored) AS turn)"
    )
    ranks_df = materialize(
        running_counts.groupBy("stored", "vec_id").agg(
            sort_array(collect_list(rank_struct)).alias("places")
        )
    )
    return tuple(
        materialize(
            df.join(
                ranks_df.filter(col("stored") == stored_flag).drop("stored"), "vec_id"
            )
        )
        for df, stored_flag in ((vectors, 1), (queries, 0))
    )


def _compute_curve_keys(
    curves: HilbertCurves,
    width: int,
    are_queries: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for offset in range(0, len(input_batch), ROWS_PER_KEY_BATCH):
            batch = input_batch.slice(offset, ROWS_PER_KEY_BATCH)
            keys = curves.keys(
                to_matrix(batch["embedding"], width), are_queries=are_queries
            )
            num_curves, num_rows, key_size = keys.shape
            packed = pa.Array.from_buffers(
                pa.binary(key_size),
                num_curves * num_rows,
                [None, pa.py_buffer(keys.tobytes())],
            )
            yield pa.record_batch(
                {
                    "curve": np.repeat(np.arange(num_curves, dtype=np.int32), num_rows),
                    "key": packed.cast(pa.binary()),
                    "stored": np.full(num_curves * num_rows, not are_queries, np.int32),
                    "vec_id": np.tile(batch["vec_id"].to_numpy(), num_curves),
                }
            )


def _calibrate_window(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    width: int,
    config: CurveSearchConfig,
) -> int:
    """Return the smallest window that reaches the target recall on the probe queries, across all curves combined."""
    probes = _sample(queries, config.probes, config.seed)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        probe_ids = probes["vec_id"].to_numpy()
        probe_matrix = to_matrix(probes["embedding"], width)
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            matrix = to_matrix(batch["embedding"], width)
            yield from _select_top_k(
                probe_ids, probe_matrix, ids, matrix, probe_ids[:, None] != ids, k
            ).to_batches()

    # At most probes * k rows, so they are safe to broadcast and collect.
    ground_truth = rank_top_matches(
        vectors.select("vec_id", "embedding").mapInArrow(
            brute_force_search, _MATCH_SCHEMA
        ),
        k,
    )
    neighbour_ranks = vectors.join(broadcast(ground_truth), "vec_id").selectExpr(
        "query_id AS vec_id", "places.rank AS theirs"
    )
    distance_expr = "array_min(zip_with(places.rank, theirs, (own, other) -> greatest(own - other, other - own + 1)))"
    distances = sorted(
        row[0]
        for row in queries.join(broadcast(neighbour_ranks), "vec_id")
        .selectExpr(distance_expr)
        .collect()
    )
    window = (
        distances[math.ceil(config.recall * len(distances)) - 1] if distances else 1
    )
    log.info(
        "%d ranks each way hold %d of the probes' %d neighbours.",
        window,
        bisect(distances, window),
        len(distances),
    )
    return window


def _search_windows(
    queries: pa.Table, block: pa.Table, k: int, width: int, window: int
) -> pa.Table:
    """Return each query's top ``k`` matches from the part of its window that overlaps the block."""
    queries = queries.sort_by("rank")
    block = block.sort_by("rank")
    ids = block["vec_id"].to_numpy()
    ranks = block["rank"].to_numpy()
    matrix = to_matrix(block["embedding"], width)
    matches = [_EMPTY_MATCHES]
    for offset in range(0, len(queries), QUERIES_PER_PRODUCT):
        batch = queries.slice(offset, QUERIES_PER_PRODUCT)
        query_ids = batch["vec_id"].to_numpy()
        query_ranks = batch["rank"].to_numpy()[:, None]
        candidates = slice(
            *np.searchsorted(
                ranks, [query_ranks.min() - window, query_ranks.max() + window]
            )
        )
        in_window = (ranks[candidates] >= query_ranks - window) & (
            ranks[candidates] < query_ranks + window
        )
        valid_mask = in_window & (query_ids[:, None] != ids[candidates])
        matches.append(
            _select_top_k(
                query_ids,
                to_matrix(batch["embedding"], width),
                ids[candidates],
                matrix[candidates],
                valid_mask,
                k,
            )
        )
    return pa.concat_tables(matches)


def _select_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vector_ids: np.ndarray,
    vectors: np.ndarray,
    valid_mask: np.ndarray,
    k: int,
) -> pa.Table:
    """Return the top ``k`` vectors for each query among the pairs allowed by ``valid_mask``.

    Rounding in a matrix product varies with position, so it is only used to shortlist candidates. These are
    rescored with a fixed summation order, which gives a pair the same score in every task.
    """
    if not valid_mask.any():
        return _EMPTY_MATCHES
    approx_scores = np.where(valid_mask, queries @ vectors.T, -np.inf)
    kth = max(len(vector_ids) - k, 0)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    rows, columns = np.nonzero(valid_mask & ~(approx_scores < cutoff[:, None]))
    scores = np.zeros(len(rows))
    for query_axis, vector_axis in zip(queries.T, vectors.T):
        scores += query_axis[rows] * vector_axis[columns]
    order = np.lexsort((vector_ids[columns], -scores, rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return pa.table(
        {
            "query_id": query_ids[rows[order]],
            "vec_id": vector_ids[columns[order]],
            "score": scores[order],
        }
    )
