"""Mix sources to target weights, where a document may belong to multiple sources.

Documents with the same set of sources form a *pattern*. A min-cost flow over the pattern totals allocates words
to the source targets, minimizing repetition and spreading it evenly. Each pattern's documents are then cycled
through in a seeded order, and its sources are assigned consecutive ranges of that sequence. The plan stores
only the end of each range, so applying it is a lookup that does not shuffle the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from route_adherence.llm.flow import route
from route_adherence.llm.frames import join_summary, connected_components
from route_adherence.operators.joins import lookup
from route_adherence.operators.ordering import OrderedGroups
from route_adherence.sources.scratch import materialize, materialize_with_metrics

# Each pattern's documents are split into 4,096 slices by the high bits of their 63-bit sampling keys.
_SLICE_SHIFT = 51


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, as a long. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


@dataclass(frozen=True)
class MixPlan:
    """A plan specifying how many times each document is sampled, and for which sources.

    Attributes:
        sources: Each ``source`` with its ``weight``, ``source_size``, ``target`` and ``routed`` word count.
            The count falls short of the target only when overlapping sources compete for too few documents.
        stretches: For each ``pattern``, the pass and sampling key at which each source's range ``ends``.
        seed: Random seed that determines the document order.
    """

    sources: DataFrame
    stretches: DataFrame
    seed: int

    def credit(self, docs: DataFrame, sources: Column) -> DataFrame:
        """Add or replace the ``taken_for`` column, which lists the source of each sampled copy of the row."""
        row = col("row").withField("taken_for", col("taken_for"))
        return self._credited(docs, sources).select(row.alias("row")).select("row.*")

    def apply(self, docs: DataFrame, sources: Column) -> DataFrame:
        """Return the mixed dataset, with each full row repeated as many times as it is sampled."""
        return (
            self._credited(docs, sources)
            .select("row", explode("taken_for"))
            .select("row.*")
        )

    def _credited(self, docs: DataFrame, sources: Column) -> DataFrame:
        keys = [
            _hash_source_set(sources).alias("pattern"),
            _sampling_key(self.seed).alias("draw"),
        ]
        joined = lookup(
            docs.select(*keys, struct("*").alias("row")),
            self.stretches,
            "pattern",
            "left",
            stored=True,
        )

        def find_range(pass_idx: Column) -> Column:
            def is_within_bound(end: Column) -> Column:
                return (pass_idx < end["lap"]) | (
                    (pass_idx == end["lap"]) & (col("draw") <= end["draw"])
                )

            return get(F.filter("ends", is_within_bound), 0)

        matched_ranges = array_compact(
            transform(sequence(lit(0), array_max("ends.lap")), find_range)
        )
        return joined.select(
            "row", coalesce(matched_ranges["source"], array()).alias("taken_for")
        )


def plan_mix(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: DataFrame,
    *,
    volume: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of whole documents. The plan is deterministic for given rows and seed, regardless of partitioning.

    Range bounds are rounded to the nearest document boundary, so a source that shares no documents misses its
    target by at most half a document. Rows with the same ``doc_id``, including null, are sampled as a unit.

    Args:
        docs: Rows with a ``doc_id``.
        sources: Array of source names for each row. Null is a valid name, but a row with a null or
            empty array is never sampled.
        size: Word or token count of each row. Null and negative sizes count as 0.
        weights: ``source`` and ``weight``. Duplicates are summed; a source without a positive weight gets nothing.
        volume: Size of the mix, as a multiple of the total input size.
        max_repeats: Maximum number of copies of a document. Each target is capped at this multiple of its
            source's size, and the excess is redistributed to the other sources by weight.
        seed: Random seed that determines which documents are sampled in a partial pass.
    """
    if volume < 0 or max_repeats < 1:
        raise ValueError(
            "volume must not be negative, and max_repeats must be at least 1"
        )
    doc_sizes = docs.select(
        _normalize_sources(sources).alias("names"),
        _hash_source_set(sources).alias("pattern"),
        _sampling_key(seed).alias("draw"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    doc_sizes, metrics = materialize_with_metrics(
        doc_sizes, total=coalesce(F.sum("size"), lit(0))
    )
    patterns = doc_sizes.groupBy("pattern", "names").agg(
        F.sum("size").alias("pattern_size")
    )
    arcs = patterns.select("pattern", "pattern_size", explode("names").alias("source"))
    arcs = materialize(arcs.withColumn("node", _source_node_id("source")))
    targets = _allocate_budget(arcs, weights, volume * metrics["total"], max_repeats)
    flows = _compute_flows(arcs, targets, max_repeats)
    routed = flows.groupBy("node").agg(F.sum("routed").alias("routed"))
    report = targets.join(routed, "node").select(
        "source", "weight", "source_size", "target", "routed"
    )
    return MixPlan(report, _compute_sampling_ranges(doc_sizes, flows), seed)


def _normalize_sources(sources: Column) -> Column:
    return array_sort(array_distinct(coalesce(sources.cast("array<string>"), array())))


def _hash_source_set(sources: Column) -> Column:
    return xxhash64(to_json(_normalize_sources(sources)))


def _source_node_id(source_col: str) -> Column:
    """Hash a source name to a non-null join key, so that the null source also matches in joins."""
    return xxhash64(col(source_col).cast("string"))


def _sampling_key(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), col("doc_id").cast("long")), 1)


def _allocate_budget(
    arcs: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by weight, subject to per-source caps (water-filling).

    Sources saturate in order of their cap-to-weight ratio. For each source, assuming all earlier ones are
    saturated gives a lower bound on the words per unit of weight. The largest bound is the water level.
    """
    sizes = arcs.groupBy("node", "source").agg(
        F.sum("pattern_size").alias("source_size")
    )
    weight = nanvl(col("weight").cast("double"), lit(0.0))
    source_weights = weights.groupBy(_source_node_id("source").alias("node")).agg(
        F.sum(weight).alias("weight")
    )
    cap = col("source_size") * max_repeats
    all_sources = materialize(
        sizes.join(source_weights, "node", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    active_sources = all_sources.filter("weight > 0")
    ordered = OrderedGroups(
        active_sources, [], [cap / col("weight"), "node"], no_larger_than=active_sources
    )
    sums = (
        ordered.running_sum("caps", cap)
        .running_sum("weights", "weight")
        .total("all_weights", "weight")
        .rows()
    )
    remaining_weight = greatest(col("all_weights") - col("weights"), lit(0.0)) + col(
        "weight"
    )
    water_level = (
        sums.agg(F.max((budget - col("caps") + cap) / remaining_weight)).first()[0]
        or 0.0
    )
    return all_sources.withColumn(
        "target", least(cap.cast("double"), col("weight") * water_level)
    )


def _compute_flows(arcs: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """Compute the words ``routed`` along each arc, solving each connected component of sources independently."""

    def solve_component(component: pa.Table) -> pa.Table:
        columns = component.to_pydict()
        pairs = list(zip(columns["pattern"], columns["node"]))
        sizes = dict(zip(columns["pattern"], columns["pattern_size"]))
        flow = route(
            sizes,
            dict(zip(columns["node"], map(round, columns["target"]))),
            pairs,
            max_repeats,
        )
        routed = pa.array([flow[pair] for pair in pairs], pa.int64())
        return component.select(
            ["pattern", "pattern_size", "node", "source"]
        ).append_column("routed", routed)

    components = connected_components(arcs.selectExpr("pattern AS a", "node AS b"))
    quotas = join_summary(
        arcs, targets.select("node", "target").join(components, "node"), "node"
    )
    schema = "pattern long, pattern_size long, node long, source string, routed long"
    return materialize(
        quotas.groupBy("component").applyInArrow(solve_component, schema)
    )


def _compute_sampling_ranges(doc_sizes: DataFrame, flows: DataFrame) -> DataFrame:
    """Convert each flow's end offset within its pattern to a pass number and the last sampling key in that pass.

    Cumulative slice sizes identify the slice containing each end offset, so only that slice needs sorting.
    """
    range_ends = (
        flows.filter("routed > 0")
        .withColumn(
            "reached",
            F.sum("routed").over(Window.partitionBy("pattern").orderBy("node")),
        )
        .selectExpr(
            "pattern",
            "source",
            "reached",
            "reached DIV pattern_size AS lap",
            "reached % pattern_size AS rest",
        )
    )
    sliced = doc_sizes.select(
        "pattern", shiftright("draw", _SLICE_SHIFT).alias("slice"), "draw", "size"
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("pattern").orderBy("slice")
    )
    slice_sizes = sliced.groupBy("pattern", "slice").agg(F.sum("size").alias("words"))
    boundary_slices = (
        slice_sizes.withColumn("before", cumulative_words - col("words"))
        .join(range_ends, "pattern")
        .filter("before <= rest AND rest < before + words")
        .selectExpr(
            "pattern", "slice", "source", "reached", "lap", "rest - before AS rest"
        )
    )
    range_cols = ["pattern", "reached", "source", "lap", "rest"]
    sizes_by_key = (
        join_summary(sliced, boundary_slices, ["pattern", "slice"])
        .groupBy(*range_cols, "draw")
        .agg(F.sum("size").alias("size"))
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("pattern", "reached").orderBy("draw"))
        - col("size") / 2
    )
    last_key = coalesce(
        F.max(when(col("middle") < col("rest"), col("draw"))), F.min("draw") - 1
    )
    bounds = (
        sizes_by_key.withColumn("middle", midpoint)
        .groupBy(*range_cols)
        .agg(last_key.alias("draw"))
    )
    sorted_bounds = sort_array(collect_list(struct("reached", "lap", "draw", "source")))
    return materialize(bounds.groupBy("pattern").agg(sorted_bounds.alias("ends")))
