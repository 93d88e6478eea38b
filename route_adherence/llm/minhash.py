"""Near-duplicate detection with bottom-k MinHash sketches.

A document's sketch is the k smallest hashes of its shingles under a single hash function. Documents with
identical shingle sets are deduplicated first, and an inverted index on sketch values generates candidate pairs
from the rest. The k smallest values across two sketches are a uniform sample of the sets' union, so the fraction
present in both estimates the Jaccard similarity. Pairs with an estimate far below the threshold are pruned.
Full shingle sets are computed only for the remaining documents, and every link is verified against them.

Long posting lists are never expanded into pairs or truncated. ``find_dense_links`` links their members exactly.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from route_adherence.llm.frames import (
    join_summary,
    connected_components,
    filter_by_ids,
    select_texts,
)
from route_adherence.llm.set_join import (
    SET_PAIR_COLUMNS,
    MAX_SHORT_LIST_SIZE,
    find_dense_links,
    build_inverted_index,
    min_overlap,
    verify_pairs,
    with_values,
)
from route_adherence.llm.shingles import is_similar, build_shingle_sets
from route_adherence.operators.ordering import first_per_group, top_per_group
from route_adherence.sources.scratch import (
    materialize,
    materialize_with_metrics,
    steps_of_about,
)

SKETCH_SIZE = 96

# Probability that the sketches miss a pair whose similarity equals the threshold. It drops quickly above that.
FALSE_NEGATIVE_PROBABILITY = 1e-9


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Group documents linked, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    Text that is null or has no words matches nothing. Rows with a null id are ignored. Rows that share an id
    are treated as one document, which can match on any of its texts and reports its largest shingle count.

    Returns:
        One row per ``doc_id``, with ``n_shingles``, ``component_id`` (the minimum id in its group), ``kept``
        (whether ``doc_id`` equals ``component_id``) and ``n_rows`` (the number of input rows with this id).
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words must be positive"
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    min_shared = _min_sketch_overlap(sketch_size, threshold)
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    sketches = build_shingle_sets(texts, shingle_words, sketch_size)
    # The generated node ids depend on row order, so materialize them before any downstream use.
    with_node_ids = sketches.withColumn("node", monotonically_increasing_id())
    sketches, metrics = materialize_with_metrics(
        with_node_ids, shingles=coalesce(F.sum("size"), lit(0))
    )

    with steps_of_about(8 * metrics["shingles"]):
        duplicates = _find_exact_duplicates(sketches.filter("size > 0"))
        deduped = materialize(
            filter_by_ids(
                sketches.filter("size > 0"), duplicates.select("node"), "left_anti"
            )
        )
        pairs, dense_nodes = _find_candidates(deduped, ratio, min_shared)
        sketch_pairs = with_values(
            pairs, materialize(filter_by_ids(deduped, _explode_pair_nodes(pairs)))
        )
        candidates = materialize(
            sketch_pairs.filter(
                _passes_sketch_filter(sketch_size, min_shared, ratio)
            ).select("left", "right")
        )
        sets = _compute_full_sets(
            texts,
            filter_by_ids(deduped, _explode_pair_nodes(candidates).union(dense_nodes)),
            shingle_words,
        )
        links = (
            verify_pairs(candidates, sets, ratio)
            if dense_nodes.isEmpty()
            else find_dense_links(sets, dense_nodes, candidates, ratio)
        )
        groups = connected_components(links.union(duplicates.select("a", "b"))).toDF(
            "doc_id", "least"
        )

    doc_stats = sketches.groupBy("doc_id").agg(
        F.max("size").alias("n_shingles"), count("*").alias("n_rows")
    )
    grouped = doc_stats.join(groups, "doc_id", "left").withColumn(
        "component_id", coalesce("least", "doc_id")
    )
    return grouped.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id = component_id AS kept",
        "n_rows",
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one full row per group from ``group_near_duplicates``. All rows with a null id are preserved."""
    affected = materialize(
        group_near_duplicates(docs, **options).filter("NOT kept OR n_rows > 1")
    )
    unique_docs = filter_by_ids(docs, affected.select("doc_id"), "left_anti")
    if affected.filter("kept").isEmpty():
        return unique_docs
    duplicates = filter_by_ids(docs, affected.filter("kept").select("doc_id")).select(
        "doc_id", struct("*").alias("row")
    )
    return unique_docs.union(
        first_per_group(duplicates, ["doc_id"], [xxhash64(to_json("row"))]).select(
            "row.*"
        )
    )


def _min_sketch_overlap(sketch_size: int, threshold: float) -> int:
    """Return the minimum overlap of similar sets in a full union sketch, up to ``FALSE_NEGATIVE_PROBABILITY``."""
    if threshold == 1:
        return sketch_size
    cumulative_prob = 0.0
    for overlap in range(sketch_size + 1):
        log_prob = overlap * math.log(threshold) + (sketch_size - overlap) * math.log1p(
            -threshold
        )
        cumulative_prob += math.exp(
            math.log(math.comb(sketch_size, overlap)) + log_prob
        )
        if cumulative_prob > FALSE_NEGATIVE_PROBABILITY:
            break
    if overlap < 1:
        raise ValueError(
            f"sketches of {sketch_size} values would miss pairs at a threshold of {threshold}"
        )
    return overlap


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return each ``node`` whose shingle set duplicates an earlier one, with a link between their document ids."""
    nodes = sketches.select("fingerprint", "node", "doc_id")
    canonical = nodes.groupBy("fingerprint").agg(
        F.min(struct("doc_id", "node")).alias("first"), count("*").alias("n")
    )
    duplicates = join_summary(nodes, canonical.filter("n > 1"), "fingerprint").filter(
        "node != first.node"
    )
    return materialize(
        duplicates.selectExpr("node", "doc_id AS a", "first.doc_id AS b")
    )


def _find_candidates(
    sketches: DataFrame, threshold: Fraction, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs from short posting lists and the nodes in long posting lists, both materialized."""
    postings = build_inverted_index(
        sketches, least(lit(min_shared), min_overlap(threshold))
    )
    # One entry beyond the short list limit is enough to detect a long posting list.
    top_postings = top_per_group(postings, ["value"], ["node"], MAX_SHORT_LIST_SIZE + 1)
    posting_lists = top_postings.groupBy("value").agg(
        collect_list(struct("node", "size")).alias("members")
    )
    posting_lists = materialize(posting_lists.filter(size("members") > 1))
    is_short = size("members") <= MAX_SHORT_LIST_SIZE
    all_pairs = (
        posting_lists.filter(is_short)
        .withColumn("one", explode("members"))
        .withColumn("other", explode("members"))
    )
    sizes = col("one.size"), col("other.size")
    pairs = all_pairs.filter("one.node < other.node").filter(
        is_similar(least(*sizes), *sizes, threshold)
    )
    dense_nodes = (
        filter_by_ids(postings, posting_lists.filter(~is_short).select("value"))
        .select("node")
        .distinct()
    )
    return materialize(
        pairs.selectExpr("one.node AS `left`", "other.node AS `right`").distinct()
    ), materialize(dense_nodes)


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("left", "right")).alias("node"))


def _passes_sketch_filter(
    sketch_size: int, min_shared: int, threshold: Fraction
) -> Column:
    """Check whether a pair could meet the threshold. A union sketch that is not full contains both entire sets."""
    union_sketch = F.slice(sort_array(array_union(*SET_PAIR_COLUMNS)), 1, sketch_size)
    overlap = size(array_intersect(union_sketch, array_intersect(*SET_PAIR_COLUMNS)))
    return (overlap >= min_shared) | is_similar(
        overlap, *map(size, SET_PAIR_COLUMNS), threshold
    )


def _compute_full_sets(
    texts: DataFrame, sketches: DataFrame, shingle_words: int
) -> DataFrame:
    """Materialize the full shingle sets for ``sketches``. Recomputing these few is cheaper than storing every set."""
    nodes = materialize(sketches.select("fingerprint", "doc_id", "node"))
    sets = build_shingle_sets(
        filter_by_ids(texts, nodes.select("doc_id")), shingle_words
    ).drop("doc_id")
    return materialize(
        first_per_group(sets, ["fingerprint"], ["size"])
        .join(nodes, "fingerprint")
        .drop("fingerprint")
    )
