"""Random sampling. Randomness comes from hashing the data, so reruns and task retries are deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from route_adherence.functions.dates import month_start
from route_adherence.functions.measures import COUNT_COLUMNS
from route_adherence.functions.visits import MANUAL_CHECKIN
from route_adherence.operators.areas import sum_by_area
from route_adherence.operators.ordering import OrderedGroups, top_per_group
from route_adherence.sizing import shuffle_partitions
from route_adherence.sources.scratch import materialize

# Number of collaborators a task resamples at a time. Affects parallelism, but not the sampling distribution.
BLOCK_SIZE = 500


def draw_audit_sample(eligible: DataFrame, size: int = 5, seed: int = 0) -> DataFrame:
    """Sample ``size`` manual (no GPS) check-ins per supervisor and month, with each stratum's population size."""
    stratum = ["supervisor", "month_start"]
    manual_checkins = eligible.filter(col("checkin_type") == MANUAL_CHECKIN)
    population = (
        manual_checkins.select("supervisor", month_start(), "visit_id")
        .dropna()
        .distinct()
    )
    sample = top_per_group(
        population,
        stratum,
        [xxhash64(lit(seed), *stratum, "visit_id"), "visit_id"],
        size,
    )
    return sample.drop("place").join(
        population.groupBy(*stratum).agg(count("*").alias("population")), stratum
    )


def bootstrap_area_intervals(
    eligible: DataFrame,
    area_map: DataFrame,
    level: float = 0.95,
    num_resamples: int = 800,
    seed: int = 0,
) -> DataFrame:
    """Compute each area's adherence rate with a bootstrap confidence interval, clustered by collaborator.

    A collaborator's visits are correlated, so each resample draws as many collaborators as the area has, uniformly
    and with replacement. Each draw picks a block with probability proportional to its size, then one of its members.
    This gives the same distribution and lets a large area be split across tasks.
    """
    totals = materialize(
        sum_by_area(eligible.filter("visit_id IS NOT NULL"), area_map, ["collaborator"])
    )
    areas = totals.groupBy("area").agg(
        count("*").alias("collaborators"), expr("sum(done) / sum(planned) AS rate")
    )
    ranked = (
        OrderedGroups(totals, ["area"], ["collaborator"], no_larger_than=totals)
        .position("position")
        .rows()
    )
    # If an area has a single block, that block gets all of the draws.
    default_shares = f"transform(sequence(1, {num_resamples}), n -> struct(n AS resample, bigint(size(members)) AS draws))"
    blocks = (
        ranked.groupBy("area", expr(f"(position - 1) DIV {BLOCK_SIZE} AS block"))
        .agg(sort_array(collect_list(struct(*COUNT_COLUMNS))).alias("members"))
        .join(
            _allocate_block_draws(areas, num_resamples, seed), ["area", "block"], "left"
        )
        # Blocks are small but each explodes into many draws, so they must not be coalesced into a few partitions.
        .withColumn("key", xxhash64(lit(seed), "area", "block"))
        .repartition(shuffle_partitions(eligible.sparkSession), "key")
        .selectExpr(
            "area",
            "key",
            "members.done",
            "members.planned",
            f"coalesce(shares, {default_shares}) AS shares",
        )
    )
    rates = (
        blocks.selectExpr("area", "key", "done", "planned", "inline(shares)")
        .filter("draws > 0")
        .selectExpr("*", "explode(sequence(1, int(draws))) AS draw")
        .withColumn(
            "pick", expr("int(pmod(xxhash64(key, resample, draw), size(done)))")
        )
        .groupBy("area", "resample")
        .agg(expr("sum(done[pick]) / sum(planned[pick]) AS rate"))
    )
    tail_prob = (1 - level) / 2
    bounds = [
        expr(f"percentile_disc({quantile:.6f}) WITHIN GROUP (ORDER BY rate) AS {name}")
        for name, quantile in (("low", tail_prob), ("high", 1 - tail_prob))
    ]
    return areas.join(rates.groupBy("area").agg(*bounds), "area")


def _allocate_block_draws(areas: DataFrame, num_resamples: int, seed: int) -> DataFrame:
    """Return the multinomial draw counts per resample (``shares``) for each block of a multi-block area."""
    block_starts = (
        areas.filter(col("collaborators") > BLOCK_SIZE)
        .selectExpr(
            "area",
            "collaborators",
            f"explode(sequence(1, {num_resamples})) AS resample",
        )
        .repartition(shuffle_partitions(areas.sparkSession), "area", "resample")
        .selectExpr(
            "*", f"explode(sequence(0L, collaborators - 1, {BLOCK_SIZE})) AS first"
        )
    )
    draws = block_starts.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {BLOCK_SIZE}, collaborators) - 1)) AS draw",
    )
    block_expr = (
        f"pmod(xxhash64({seed}, area, resample, draw), collaborators) DIV {BLOCK_SIZE}"
    )
    block_draws = draws.selectExpr(
        "area", f"{block_expr} AS block", "resample", "1 AS draws"
    )
    # Add zero-count rows so that blocks with no draws still appear in the result.
    block_draws = block_draws.union(
        block_starts.selectExpr("area", f"first DIV {BLOCK_SIZE}", "resample", "0")
    )
    counts = block_draws.groupBy("area", "block", "resample").agg(
        F.sum("draws").alias("draws")
    )
    return counts.groupBy("area", "block").agg(
        collect_list(struct("resample", "draws")).alias("shares")
    )
