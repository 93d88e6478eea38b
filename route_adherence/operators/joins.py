"""Equi-joins that keep partitions balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from route_adherence.sizing import PIECES_PER_TASK, fits_broadcast, target_rows_per_task
from route_adherence.sources.scratch import materialize_with_count

# Maps key hash to salt bucket count for keys that exceed the target rows per task. This only
# affects partitioning, never the join result.
HotKeys = dict[int, int]


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    stored: bool = False,
    no_larger_than: DataFrame | None = None,
    hot: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Join facts to a dimension, broadcasting it if it is small and salting hot keys otherwise.

    Args:
        facts: The side that may be skewed on any key, including null.
        dimension: The side that is broadcast or replicated across salt buckets.
        on: Join key columns, with the same names on both sides. Null keys never match.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        stored: Whether ``facts`` is cheap to rescan. If not, it is materialized before hot key
            detection to avoid recomputation.
        no_larger_than: A DataFrame used as an upper bound on the dimension's size in the broadcast
            check. Spark estimates a join's size as the product of its inputs, which is never small.
        hot: Callback returning the hot keys of ``facts``, for callers that can find them more cheaply.
            If provided, ``facts`` is neither materialized nor counted.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension if no_larger_than is None else no_larger_than):
        return facts.join(broadcast(dimension), keys, how)

    if hot:
        return _salted_join(facts, dimension, keys, how, hot())
    facts, row_count = (
        (facts, facts.count()) if stored else materialize_with_count(facts)
    )
    return _salted_join(
        facts, dimension, keys, how, _detect_hot_keys(facts, keys, row_count)
    )


def lazy_hot_keys(stored: DataFrame, *keys: str) -> Callable[[], HotKeys]:
    """Return a memoized hot key detection callback for ``lookup``. ``stored`` should be cheap to scan."""
    return cache(lambda: _detect_hot_keys(stored, keys, stored.count()))


def hot_keys_among(counts: DataFrame, key: str, count: str) -> HotKeys:
    """Find hot keys from the precomputed row ``count`` per ``key``."""
    rows_per_task = target_rows_per_task(
        counts.sparkSession, counts.agg(F.sum(count)).first()[0] or 0
    )
    return _compute_salt_counts(counts, xxhash64(key), col(count) / rows_per_task)


def deduplicate_with_weight(dimension: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate on ``columns``, recording the number of occurrences as ``weight``.

    Joining to the result lets duplicate dimension rows scale the counts without causing fan-out.
    """
    return dimension.groupBy(*columns).agg(F.count("*").alias("weight"))


def weighted_sums(*measures: str) -> list[Column]:
    """Build aggregate expressions that sum each measure multiplied by ``weight``."""
    return [expr(f"sum({name} * weight) AS {name}") for name in measures]


def _salted_join(
    facts: DataFrame, dimension: DataFrame, keys: list[str], how: str, hot: HotKeys
) -> DataFrame:
    if not hot:
        return facts.join(dimension, keys, how)
    key_hash = xxhash64(*keys)
    salt_counts = map_from_arrays(lit(list(hot)), lit(list(hot.values())))
    num_salts = when(key_hash.isin(*hot), salt_counts[key_hash]).otherwise(1)
    # The salt is independent of row order, so it is stable across task retries. Including the
    # input partition ID spreads identical rows across buckets.
    hashable_columns = [
        name
        for name, dtype in facts.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = when(
        num_salts > 1,
        pmod(xxhash64(spark_partition_id(), *hashable_columns), num_salts),
    ).otherwise(0)
    salted = facts.withColumn("_salt", salt)
    replicated = _cast_join_keys(dimension, facts, keys).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _detect_hot_keys(facts: DataFrame, keys: Sequence[str], row_count: int) -> HotKeys:
    """Detect hot keys from a sample sized to contain about 1,000 or more rows of each."""
    rows_per_task = target_rows_per_task(facts.sparkSession, row_count)
    if row_count <= rows_per_task:
        return {}
    fraction = min(1.0, 1000 / rows_per_task)
    counts = (
        facts.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("key"))
        .count()
    )
    return _compute_salt_counts(
        counts, col("key"), col("count") / (rows_per_task * fraction)
    )


def _compute_salt_counts(
    counts: DataFrame, key_hash: Column, skew_ratio: Column
) -> HotKeys:
    return dict(
        counts.filter(skew_ratio > 1)
        .select(key_hash, ceil(skew_ratio * PIECES_PER_TASK))
        .collect()
    )


def _cast_join_keys(
    dimension: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Equal int and long values match in a join but hash differently.
    return dimension.withColumns(
        {key: col(key).try_cast(facts.schema[key].dataType) for key in keys}
    )
