"""Find all string pairs within edit distance two using equi-joins.

Matching strings become equal after deleting at most two characters from each, so their deletion
variants serve as join keys with few false positives. The number of variants is quadratic in the
string length, so long strings use a segment filter that also misses no matches: two edits leave at
least one of a string's three segments intact, shifted by at most two positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, levenshtein

from route_adherence.operators.joins import lookup
from route_adherence.sizing import shuffle_partitions
from route_adherence.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2

# Strings longer than this are joined on segment keys instead of deletion variants.
LONG_TEXT_THRESHOLD = 64

_SEGMENT_SQL = "substr({text}, third * size div 3 + 1 + {shift}, (third + 1) * size div 3 - third * size div 3)"


def find_fuzzy_matches(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return every ``text`` and ``candidate`` pair with a Levenshtein ``distance`` of at most two.

    Each input must have a single column of distinct values, named ``text`` and ``candidate`` respectively.
    """
    # Each row explodes into hundreds of keys, so repartition before generating them.
    num_partitions = shuffle_partitions(texts.sparkSession)
    texts = texts.repartition(num_partitions)
    candidates = candidates.repartition(num_partitions)
    is_long = length("text") > LONG_TEXT_THRESHOLD
    candidate_len = length("candidate")
    variants = _deletion_keys(
        candidates.filter(candidate_len <= LONG_TEXT_THRESHOLD + MAX_EDIT_DISTANCE),
        "candidate",
    )
    # Force a sort-merge join: Spark's size estimates ignore explode and could trigger a broadcast.
    short_pairs = _deletion_keys(texts.filter(~is_long), "text").join(
        variants.hint("merge"), "key"
    )
    # Dissimilar long strings can share a segment, so salt hot keys and check the distance during the join.
    segments = materialize(
        _segment_keys(
            candidates.filter(candidate_len > LONG_TEXT_THRESHOLD - MAX_EDIT_DISTANCE)
        )
    )
    distance = levenshtein("text", "candidate", MAX_EDIT_DISTANCE)
    long_pairs = lookup(
        _shifted_segment_keys(texts.filter(is_long)), segments, "key"
    ).filter(distance >= 0)
    pairs = short_pairs.unionByName(long_pairs).select("text", "candidate").distinct()
    return pairs.withColumn("distance", distance).filter("distance >= 0")


def _deletion_keys(df: DataFrame, column: str) -> DataFrame:
    """Hash each variant with positions ``first`` and ``second`` deleted; out-of-range positions are no-ops."""
    substr_args = ("1, first - 1", "first + 1, second - first - 1", "second + 1")
    substrings_sql = ", ".join(f"substr({column}, {args})" for args in substr_args)
    return (
        df.selectExpr(column, f"explode(sequence(1, length({column}) + 1)) AS first")
        .selectExpr(
            "*", f"explode(sequence(first + 1, length({column}) + 2)) AS second"
        )
        .selectExpr(column, f"xxhash64(concat({substrings_sql})) AS key")
    )


def _segment_keys(candidates: DataFrame) -> DataFrame:
    segments = candidates.selectExpr(
        "candidate", "length(candidate) AS size", "explode(array(0, 1, 2)) AS third"
    )
    return segments.selectExpr(
        "candidate",
        f"xxhash64(size, third, {_SEGMENT_SQL.format(text='candidate', shift=0)}) AS key",
    )


def _shifted_segment_keys(texts: DataFrame) -> DataFrame:
    """Generate a join key for every candidate length, segment and shift within the edit distance limit."""
    return (
        texts.selectExpr(
            "text",
            f"explode(sequence(length(text) - {MAX_EDIT_DISTANCE}, length(text) + {MAX_EDIT_DISTANCE})) AS size",
        )
        .selectExpr("*", "explode(array(0, 1, 2)) AS third")
        .selectExpr(
            "*",
            f"explode(sequence(-{MAX_EDIT_DISTANCE}, {MAX_EDIT_DISTANCE})) AS shift",
        )
        .selectExpr(
            "text",
            f"xxhash64(size, third, {_SEGMENT_SQL.format(text='text', shift='shift')}) AS key",
        )
    )
