"""Shared vector search helpers: input cleaning, dense matrix conversion and top-k merging."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dense_rank, desc, forall, lit
from pyspark.sql.types import ArrayType, FloatType

from route_adherence.llm.batches import from_lists


def clean_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a vector of only finite components.

    Valid rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_float32 = df.schema["embedding"].dataType in (
        ArrayType(FloatType()),
        ArrayType(FloatType(), False),
    )
    embedding = (
        col("embedding") if is_float32 else col("embedding").cast("array<double>")
    )
    is_finite = forall(
        "embedding",
        lambda component: coalesce(F.abs(component) < float("inf"), lit(False)),
    )
    typed_df = df.select(col("vec_id").cast("long"), embedding.alias("embedding"))
    valid_df = typed_df.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, truncated or zero-padded to ``width``."""
    values, splits = from_lists(vectors)
    lengths = np.diff(splits)
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def rank_top_matches(matches: DataFrame, k: int) -> DataFrame:
    """Rank each query's top ``k`` distinct matches by score, breaking ties by the smaller ``vec_id``.

    For k up to 1,000, Spark applies the limit in every task before the shuffle.
    """
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )
