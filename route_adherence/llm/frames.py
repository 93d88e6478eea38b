"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct

from route_adherence.llm.batches import BATCH_BYTES
from route_adherence.operators.components import components
from route_adherence.operators.joins import lookup
from route_adherence.sizing import target_rows_per_task
from route_adherence.sources import files
from route_adherence.sources.scratch import materialize, materialize_with_count

# This many longs take about 64 MB as a broadcast hash table.
MAX_BROADCAST_IDS = 2_000_000

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table at ``<directory>/<name>.parquet``."""
    return spark.read.parquet(files.join_path(directory, f"{name}.parquet"))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default batches hold tens of megabytes of text, stored twice off-heap and again in the Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, BATCH_BYTES)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a cheap-to-rescan ``df`` to ``summary``, materialized first so its actual size picks the join strategy."""
    return lookup(df, materialize(summary), on, how, stored=True)


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Semi- or anti-join a wide DataFrame to a single column of long ids. Both must be cheap to rescan.

    Shuffling text costs far more than broadcasting ids, so the ids are counted and broadcast if there are at
    most ``MAX_BROADCAST_IDS``, unless the session disables broadcast joins. Larger lists use a shuffle join.
    """
    packed = df.select(*ids.columns, struct("*").alias("row"))
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if broadcast_enabled and ids.count() <= MAX_BROADCAST_IDS:
        return packed.join(broadcast(ids), ids.columns, how).select("row.*")
    return join_summary(packed, ids.distinct(), ids.columns, how).select("row.*")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (long columns ``a`` and ``b``) with the minimum id of its ``component``.

    A graph too small to be worth distributing (up to ``minTaskRows`` edges) is solved with union-find in
    a single task. Larger graphs use distributed contraction.
    """
    edges, num_edges = materialize_with_count(edges.select("a", "b").filter("a != b"))
    if num_edges <= target_rows_per_task(edges.sparkSession, 0):
        return materialize(
            edges.coalesce(1).mapInArrow(_union_find, "node long, component long")
        )
    labels = components(
        edges.selectExpr("explode(array(a, b)) AS node", "least(a, b) AS link")
    )
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("least"))
    return materialize(
        join_summary(labels, min_nodes, "component").selectExpr(
            "node", "least AS component"
        )
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    nodes = list(parents)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "component": pa.array(map(find_root, nodes), pa.int64()),
        }
    )
