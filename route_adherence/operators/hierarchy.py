"""Traverse hierarchies of arbitrary depth that may contain cycles.

The input has one row per ``node`` with its ``parent``: another node, or null for a root. Traversal
uses pointer jumping, so the number of iterations is logarithmic in the depth and the state never
exceeds one row per node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from route_adherence.functions.measures import sum_columns
from route_adherence.operators.components import components
from route_adherence.operators.joins import lookup
from route_adherence.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``; both are null for nodes in or below a cycle."""
    state = parents.selectExpr(
        "node",
        "coalesce(parent, node) AS target",
        "bigint(parent IS NOT NULL) AS steps",
        "parent IS NULL AS arrived",
    )
    prev_unresolved = None
    while True:
        state, metrics = materialize_with_metrics(state, open=count_if(~col("arrived")))
        # If any unresolved node has a root, the count drops next iteration, so no change means convergence.
        if metrics["open"] in (0, prev_unresolved):
            return state.selectExpr(
                "node",
                "if(arrived, target, NULL) AS root",
                "if(arrived, steps, NULL) AS depth",
            )
        prev_unresolved = metrics["open"]
        next_hop = state.selectExpr(
            "node AS target", "struct(target, steps, arrived) AS next"
        )
        state = lookup(state, next_hop, "target", stored=True).selectExpr(
            "node", "next.target", "steps + next.steps AS steps", "next.arrived"
        )


def find_cycles(parents: DataFrame) -> DataFrame:
    """Return the nodes that are part of a cycle, with a representative node of that cycle as ``loop``."""
    edges, count = materialize_with_count(
        parents.filter("parent IS NOT NULL").select("node", "parent")
    )
    pointers, prev_count = edges, None
    # Prune nodes that have no incoming pointer or whose pointer jumps past a root. At the fixed point,
    # the pointers form a permutation of the remaining nodes, so only cycles are left.
    while count not in (0, prev_count):
        referenced = pointers.join(
            pointers.selectExpr("parent AS node").distinct(), "node", "left_semi"
        )
        next_hop = pointers.selectExpr("node AS parent", "parent AS next")
        prev_count = count
        pointers, count = materialize_with_count(
            lookup(referenced, next_hop, "parent").selectExpr("node", "next AS parent")
        )
    endpoints = edges.join(pointers, "node", "left_semi").selectExpr(
        "node AS link", "explode(array(node, parent)) AS end"
    )
    memberships = materialize(endpoints.withColumnRenamed("end", "node"))
    return components(memberships).withColumnRenamed("component", "loop")


def subtree_sums(parents: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` over each node and all its descendants, counting each node once.

    ``on_loop`` indicates whether the node is part of a cycle.
    """
    cycle_nodes = find_cycles(parents)
    # Break each cycle by reparenting its nodes under its representative, which then accumulates the total.
    acyclic_parent = expr(
        "CASE WHEN loop IS NULL THEN parent WHEN loop != node THEN loop END"
    )
    state = parents.join(cycle_nodes, "node", "left").select(
        "node", acyclic_parent.alias("parent"), *measures
    )
    while True:
        state, metrics = materialize_with_metrics(state, open=F.count("parent"))
        if not metrics["open"]:
            break
        next_hop = state.selectExpr("node AS parent", "parent AS next")
        advanced = lookup(state, next_hop, "parent", "left", stored=True).selectExpr(
            "node", "next AS parent", *measures
        )
        propagated = state.filter("parent IS NOT NULL").selectExpr(
            "parent AS node", "NULL AS parent", *measures
        )
        state = (
            advanced.unionByName(propagated)
            .groupBy("node")
            .agg(F.max("parent").alias("parent"), *sum_columns(*measures))
        )

    cycle_sums = lookup(
        cycle_nodes, state.selectExpr("node AS loop", *measures), "loop", stored=True
    )
    cycle_rows = cycle_sums.selectExpr("node", *measures, "true AS on_loop")
    return (
        state.join(cycle_nodes, "node", "left_anti")
        .selectExpr("node", *measures, "false AS on_loop")
        .union(cycle_rows)
    )
