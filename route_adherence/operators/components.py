"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node points to its minimum-hash neighbour, follows decreasing hashes for up
to two more hops, and takes the label of the node it reaches. Nodes with the same label are merged
and self-loops are dropped. The graph shrinks by a constant factor per iteration regardless of its
topology, so even a long path needs only a logarithmic number of progressively cheaper iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from route_adherence.operators.joins import lookup
from route_adherence.sources.scratch import materialize, materialize_with_count


def components(memberships: DataFrame) -> DataFrame:
    """Label each node with its ``component``, identified by a representative node.

    Expects materialized ``node`` and ``link`` rows; nodes that share a link are connected. Each node
    gets an edge only to the link's minimum node, so the edge count is linear in the size of the link.
    """
    min_nodes = memberships.groupBy("link").agg(F.min("node").alias("b"))
    edges, edge_count = _edges(
        lookup(memberships, min_nodes, "link", stored=True).withColumnRenamed(
            "node", "a"
        )
    )
    mappings = [memberships.selectExpr("node", "node AS merged").distinct()]
    while edge_count:
        mappings.append(materialize(_contract_edges(edges, seed=len(mappings))))
        edges, edge_count = _edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
        )

    # Compose the mappings in reverse so that each join is bounded by the size of its own iteration.
    labels = next_mapping = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "merged", labels, no_larger_than=next_mapping)
        next_mapping = mapping
    return materialize(labels.selectExpr("node", "merged AS component"))


def _edges(pairs: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_count(
        pairs.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("name")
        )

    neighbours = edges.toDF("node", "other").union(edges.select("b", "a"))
    # Take the first hop even towards a higher hash, so all leaves merge into their hub in one iteration.
    first_hop = materialize(
        neighbours.groupBy("node").agg(F.min(sort_key("other"))["name"].alias("merged"))
    )
    next_hop = first_hop.select(
        "node", least(sort_key("node"), sort_key("merged"))["name"].alias("merged")
    )
    return _relabel_nodes(
        _relabel_nodes(first_hop, "merged", next_hop), "merged", next_hop
    )


def _relabel_nodes(
    df: DataFrame,
    column: str,
    labels: DataFrame,
    no_larger_than: DataFrame | None = None,
) -> DataFrame:
    """Replace the nodes in ``column`` with their merged labels, leaving unmapped nodes unchanged."""
    mapping = labels.selectExpr(f"node AS {column}", "merged AS _new")
    joined = lookup(df, mapping, column, "left", no_larger_than=no_larger_than)
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")
