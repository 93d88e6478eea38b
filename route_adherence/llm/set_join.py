"""Set similarity join using an inverted index, without expanding long posting lists into all pairs.

Sets are rows of ``node`` (unique), ``doc_id``, ``size`` and sorted ``values``. Links are pairs ``a``, ``b`` of
document ids. The result is a subset of all links that preserves the connected components.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from route_adherence.llm.batches import from_lists, gather
from route_adherence.llm.frames import join_summary, connected_components, filter_by_ids
from route_adherence.llm.shingles import is_similar
from route_adherence.operators.joins import hot_keys_among, lazy_hot_keys, lookup
from route_adherence.sources.scratch import materialize, materialize_with_count

# Only posting lists of up to this many sets are expanded into pairs.
MAX_SHORT_LIST_SIZE = 8

# Approximate number of values per block. Each task holds two blocks in memory at a time.
BLOCK_VALUES = 250_000

SET_PAIR_COLUMNS = ("left_values", "right_values")


def build_inverted_index(sets: DataFrame, required_overlap: Column) -> DataFrame:
    """Return materialized, prefix-filtered postings (``value``, ``node``, ``size``, ``rest``).

    Sets with ``required_overlap`` common values share a posting list: with values ordered by ascending frequency,
    their first common value precedes the last ``required_overlap - 1`` of either set. That suffix is not indexed,
    which keeps boilerplate out of the lists. Values that occur once are also skipped. ``rest`` counts the set's
    values from the indexed one onward.
    """
    postings = sets.select("node", "size", explode("values").alias("value"))
    value_counts = materialize(postings.groupBy("value").count().filter("count > 1"))
    with_counts = lookup(
        postings,
        value_counts,
        "value",
        hot=partial(hot_keys_among, value_counts, "value", "count"),
    )
    rarest_first = sort_array(collect_list(struct("count", "value")))["value"]
    ranked = with_counts.groupBy("node", "size").agg(rarest_first.alias("shared"))
    exploded_prefix = posexplode(
        F.slice(
            "shared",
            1,
            greatest(F.size("shared") - required_overlap + 1, lit(0)).cast("int"),
        )
    )
    prefix_postings = ranked.select(
        "node",
        "size",
        F.size("shared").alias("length"),
        exploded_prefix.alias("place", "value"),
    )
    return materialize(
        prefix_postings.selectExpr("value", "node", "size", "length - place AS rest")
    )


def min_overlap(threshold: Fraction) -> Column:
    """Return the minimum overlap a set needs to meet the Jaccard threshold: ``ceil(size * threshold)``."""
    return expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )


def with_values(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add document ids ``a``, ``b`` and ``left_values``, ``right_values`` to node pairs ``left``, ``right``.

    ``pairs`` should already be materialized.
    """
    joined = pairs
    for side, id_column in (("left", "a"), ("right", "b")):
        aliased_sets = sets.selectExpr(
            f"node AS `{side}`", f"doc_id AS {id_column}", f"values AS {side}_values"
        )
        joined = lookup(joined, aliased_sets, side, hot=lazy_hot_keys(pairs, side))
    return joined


def verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return links for the materialized node pairs whose exact Jaccard similarity meets the threshold."""
    sizes = [
        F.size(values).cast("long")
        for values in (array_intersect(*SET_PAIR_COLUMNS), *SET_PAIR_COLUMNS)
    ]
    return (
        with_values(pairs, sets).filter(is_similar(*sizes, threshold)).select("a", "b")
    )


def find_dense_links(
    sets: DataFrame, crowd: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find exact links among the densely connected nodes in ``crowd`` and the additional candidate ``pairs``.

    The members of each posting list are first compared with its leader (its most central set), which connects a
    group of near-duplicates with one comparison each. Remaining cross-group candidates are compared block by block.
    """
    # Positional filter: if this is a pair's first common value, the other set has at most ``reach`` values.
    max_match_size = expr(
        f"rest * {threshold.numerator + threshold.denominator}L DIV {threshold.numerator} - size"
    )
    postings = build_inverted_index(filter_by_ids(sets, crowd), min_overlap(threshold))
    postings = postings.select("value", "node", "size", max_match_size.alias("reach"))
    leader_expr = F.max(
        struct((col("reach") - col("size")).alias("slack"), "node", "size", "reach")
    )
    leaders = materialize(postings.groupBy("value").agg(leader_expr.alias("leader")))
    leader_candidates = lookup(postings, leaders, "value", stored=True).filter(
        _passes_size_filter("leader.size", "leader.reach")
    )
    leader_pairs = leader_candidates.filter("node != leader.node").selectExpr(
        "node AS `left`", "leader.node AS `right`"
    )
    links = materialize(
        verify_pairs(materialize(pairs.union(leader_pairs.distinct())), sets, threshold)
    )

    components = connected_components(links).toDF("doc_id", "group")
    node_groups = lookup(
        sets.select("node", "doc_id"), components, "doc_id", "left", stored=True
    )
    node_groups = materialize(
        node_groups.selectExpr("node", "coalesce(group, doc_id) AS group")
    )
    leader_groups = lookup(
        leaders.select("value", "leader.node"), node_groups, "node", stored=True
    )
    with_leader_group = join_summary(
        postings, leader_groups.selectExpr("value", "group AS leading"), "value"
    )
    unresolved_sets, unresolved_count = _find_unresolved_sets(
        materialize(lookup(with_leader_group, node_groups, "node", stored=True))
    )
    return (
        links.union(_compare_blocks(unresolved_sets, sets, threshold))
        if unresolved_count
        else links
    )


def _passes_size_filter(size: str, max_match_size: str) -> Column:
    return (col(size) <= col("reach")) & (col("size") <= col(max_match_size))


def _find_unresolved_sets(postings: DataFrame) -> tuple[DataFrame, int]:
    """Return the sets that may match a set in another group, and their count.

    ``lists`` holds the posting lists that may contain such a match. A set whose group leads a long list gets that
    group as its ``label``. Any other gets its longest candidate list as its ``anchor``. These are the blocking
    keys: sets with the same label or anchor are similar and will share blocks.
    """
    in_leader_group = col("group") == col("leading")
    list_stats = postings.groupBy("value").agg(
        count("*").alias("length"),
        count_if(in_leader_group).alias("insiders"),
        F.min("size").alias("any_size"),
        F.max("reach").alias("any_reach"),
        F.min(when(~in_leader_group, col("size"))).alias("outside_size"),
        F.max(when(~in_leader_group, col("reach"))).alias("outside_reach"),
    )
    is_candidate = when(
        in_leader_group, _passes_size_filter("outside_size", "outside_reach")
    ).otherwise(_passes_size_filter("any_size", "any_reach"))
    in_large_leader_group = bool_or(
        in_leader_group & (col("insiders") > MAX_SHORT_LIST_SIZE)
    )
    with_stats = join_summary(postings, list_stats.filter("length > 1"), "value")
    nodes = with_stats.groupBy("node", "size", "group").agg(
        collect_list(when(is_candidate, col("value"))).alias("lists"),
        when(in_large_leader_group, col("group")).alias("label"),
        when(
            ~in_large_leader_group,
            F.max(when(is_candidate, struct("length", "value")))["value"],
        ).alias("anchor"),
    )
    return materialize_with_count(nodes.filter(F.size("lists") > 0))


def _compare_blocks(
    unresolved_sets: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare blocks that share a posting list, unless both belong entirely to the same group."""
    with_blocking_key = unresolved_sets.withColumn(
        "home", xxhash64(isnull("label"), "label", "anchor")
    )
    block_counts = with_blocking_key.groupBy("home").agg(
        ceil(F.sum("size") / BLOCK_VALUES).alias("pieces")
    )
    block_id = xxhash64("home", pmod(xxhash64("node"), "pieces"))
    node_blocks = materialize(
        join_summary(with_blocking_key, block_counts, "home").select(
            "node", "group", "label", "lists", block_id.alias("block")
        )
    )

    block_postings = materialize(
        node_blocks.select(explode("lists").alias("value"), "block", "label").distinct()
    )
    tiles = (
        lookup(
            block_postings,
            block_postings.toDF("value", "other", "other_label"),
            "value",
            stored=True,
        )
        .filter("block <= other AND coalesce(label != other_label, true)")
        .selectExpr("block AS first", "other AS second")
        .distinct()
        .withColumn("block", explode(array_distinct(array("first", "second"))))
    )
    tile_members = join_summary(
        node_blocks.select("node", "group", "block"), tiles, "block"
    )
    by_tile = tile_members.join(sets.select("node", "values"), "node").groupBy(
        "first", "second"
    )
    return by_tile.applyInArrow(
        lambda tile: _compare_tile(threshold, tile), "a long, b long"
    )


def _compare_tile(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Return links between groups across two blocks or within one block, at most one per merged group."""
    values, offsets = from_lists(tile["values"])
    unique_values, codes = np.unique(values, return_inverse=True)
    sizes = np.diff(offsets)
    groups = tile["group"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    probes, candidates = sorted(
        (
            np.flatnonzero(blocks == tile[side][0].as_py())
            for side in ("first", "second")
        ),
        key=len,
    )
    value_indices, candidate_offsets = gather(offsets, candidates)
    candidate_codes = codes[value_indices]
    in_probe = np.zeros(len(unique_values), bool)
    target_groups, merged_groups = [], []
    for probe in probes:
        in_other_group = groups[candidates] != groups[probe]
        if not in_other_group.any():
            continue
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes] = True
        overlaps = np.add.reduceat(
            in_probe[candidate_codes], candidate_offsets[:-1], dtype=np.int64
        )
        in_probe[probe_codes] = False
        matched_groups = np.unique(
            groups[
                candidates[
                    in_other_group
                    & is_similar(overlaps, sizes[candidates], sizes[probe], threshold)
                ]
            ]
        )
        target_groups += [groups[probe]] * len(matched_groups)
        merged_groups += matched_groups.tolist()
        groups[np.isin(groups, matched_groups)] = groups[probe]
    return pa.table(
        {
            "a": pa.array(target_groups, pa.int64()),
            "b": pa.array(merged_groups, pa.int64()),
        }
    )
