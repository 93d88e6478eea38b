"""Find owner pairs that share at least two items, without a full self-join on item.

Two owners and two shared items form a 4-cycle in the bipartite graph. Each cycle is found once, by
enumerating wedges (two-edge paths) from its highest-degree node (Chiba and Nishizeki, 1985). A wedge
never passes through a node of higher degree than its start, so a very popular item or a very large
owner is only ever a starting node, and its cost is linear in its degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from route_adherence.operators.joins import lookup
from route_adherence.sizing import shuffle_partitions
from route_adherence.sources.scratch import materialize

# Approximate block size for self-joining the owners of a frequent item pair.
OWNERS_PER_BLOCK = 500


def find_overlapping_owners(edges: DataFrame) -> DataFrame:
    """Return all pairs ``owner_a < owner_b`` with ``shared`` >= 2, given distinct ``owner`` and ``item`` rows.

    ``size_a`` and ``size_b`` are the owners' item counts.
    """
    edges = _with_degrees(edges)
    overlaps = _overlaps_from_owner_wedges(edges).unionByName(
        _overlaps_from_item_wedges(edges)
    )
    return (
        overlaps.selectExpr(
            "least(one, other) AS a", "greatest(one, other) AS b", "item"
        )
        .groupBy("a", "b")
        .agg(count_distinct("item").alias("shared"))
        .filter("shared >= 2")
        .selectExpr(
            "a.owner AS owner_a",
            "b.owner AS owner_b",
            "shared",
            "a.size AS size_a",
            "b.size AS size_b",
        )
    )


def _with_degrees(edges: DataFrame) -> DataFrame:
    """Add owner degree (``size``) and item degree (``popularity``), dropping leaf edges, which are never in a cycle."""
    edges = materialize(edges.select("owner", "item"))
    owner_degrees = (
        edges.groupBy("owner").agg(count("*").alias("size")).filter("size > 1")
    )
    item_degrees = (
        edges.groupBy("item")
        .agg(count("*").alias("popularity"))
        .filter("popularity > 1")
    )
    return materialize(
        lookup(lookup(edges, item_degrees, "item", stored=True), owner_degrees, "owner")
    )


def _overlaps_from_owner_wedges(edges: DataFrame) -> DataFrame:
    """Find overlaps from owner-item-owner wedges in which the starting owner has the highest degree."""
    start_edges = edges.filter("size >= popularity").selectExpr(
        "item", "struct(owner, size) AS one"
    )
    end_edges = edges.selectExpr("item", "struct(owner, size) AS other")
    return lookup(end_edges, start_edges, "item", stored=True).filter(
        "(other.size, other.owner) < (one.size, one.owner)"
    )


def _overlaps_from_item_wedges(edges: DataFrame) -> DataFrame:
    """Find overlaps from item-owner-item wedges in which the starting item has the highest degree.

    Owners whose wedges have the same endpoints share those two items, so every pair generated here
    belongs in the result.
    """
    pair_keys = ["first", "second"]
    start_edges = edges.filter("popularity > size").selectExpr(
        "owner", "item AS first", "popularity AS most"
    )
    wedges = materialize(
        lookup(edges, start_edges, "owner", stored=True)
        .filter("popularity < most OR (popularity = most AND item < first)")
        .selectExpr("first", "item AS second", "struct(owner, size) AS one")
    )
    owner_counts = wedges.groupBy(*pair_keys).count().filter("count > 1")
    block_counts = owner_counts.selectExpr(
        *pair_keys, f"ceil(count / {OWNERS_PER_BLOCK}) AS blocks"
    )
    wedges = lookup(wedges, block_counts, pair_keys, stored=True)
    left = wedges.selectExpr(*pair_keys, "one", "pmod(xxhash64(one), blocks) AS block")
    right = wedges.selectExpr(
        *pair_keys, "one AS other", "explode(sequence(0, blocks - 1)) AS block"
    )
    # An explicit partition count stops AQE from coalescing blocks with small input but large output.
    left = left.repartition(shuffle_partitions(edges.sparkSession), *pair_keys, "block")
    owner_pairs = left.join(right.hint("merge"), [*pair_keys, "block"]).filter(
        "one < other"
    )
    return owner_pairs.selectExpr(
        "explode(array(first, second)) AS item", "one", "other"
    )
