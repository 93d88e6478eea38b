"""Recommend stand-ins to cover an absent collaborator's route.

The model scores each collaborator's familiarity with each store from completed visits. The score
grows with each visit day and decays over time. A colleague's ``coverage`` of a route is their mean
familiarity with its regular stops.

The top-k result is exact. A candidate who knows only a route's crowded (high fan-out) stores can reach its
top k only by being in the top k for those stores alone. That ranking is computed once per distinct set of
crowded stores with the threshold algorithm (Fagin, Lotem and Naor, 2003), which scans each store's visitors by
descending familiarity and stops once no unseen candidate can qualify. Deep scans are needed only when the
stores' top-ranked visitors barely overlap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, desc, lit, struct, xxhash64

from route_adherence.functions.measures import sum_columns
from route_adherence.models.recency import ACTIVE_DAYS, days_ago
from route_adherence.operators.joins import lookup
from route_adherence.operators.ordering import with_row_number, top_per_group
from route_adherence.sources.scratch import materialize, materialize_with_count
from route_adherence.stores.routes import MIN_REGULAR_DAYS, filter_route_stops

# The weight of a visit day halves after this many days.
HALF_LIFE_DAYS = 28

# A store with more visitors than this is treated as crowded. Affects performance only, never the result.
CROWDED_STORE_THRESHOLD = 32

# Each pass of the threshold search multiplies the scan depth by this factor.
DEPTH_GROWTH_FACTOR = 4

# Fixed-point scale for familiarity scores, so that sums and ties are exact.
FAMILIARITY_SCALE = 1000

_PAIR_KEYS = ["route", "stand_in"]


def recommend_stand_ins(
    eligible: DataFrame, count: int = 3, crowd: int = CROWDED_STORE_THRESHOLD
) -> DataFrame:
    """Return up to ``count`` active colleagues most familiar with each collaborator's regular stops."""
    routes, familiarity = compute_familiarity(eligible)
    visitor_counts = familiarity.groupBy("customer_code").agg(
        F.count("*").alias("visitors")
    )
    stops = materialize(lookup(routes, visitor_counts, "customer_code", stored=True))
    uncrowded = stops.filter(col("visitors") <= crowd)
    crowded = stops.filter(col("visitors") > crowd)
    # Fetch one extra candidate, because the top k may include the absent collaborator.
    scores = _score_candidates(
        uncrowded,
        crowded,
        _top_k_for_crowded_stores(crowded, familiarity, count + 1),
        familiarity,
    )
    top_k = _top_k_by_score(scores.filter("route != stand_in"), "route", count)
    return top_k.join(
        routes.groupBy("route").agg(F.count("*").alias("route_stores")), "route"
    ).selectExpr(
        "route AS collaborator",
        "place",
        "stand_in",
        "route_stores",
        "known_stores",
        f"points / (route_stores * {FAMILIARITY_SCALE}) AS coverage",
    )


def compute_familiarity(eligible: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the regular stops per ``route`` and each active ``stand_in``'s familiarity (``points``) per store."""
    days = (
        filter_route_stops(eligible)
        .groupBy("collaborator", "customer_code", "visit_date")
        .agg(F.max("done").alias("done"))
    )
    days = materialize(days)
    age = days_ago("visit_date", days)
    decayed_visits = F.sum(col("done") * F.pow(0.5, age / HALF_LIFE_DAYS))
    pair_stats = materialize(
        days.groupBy("collaborator", "customer_code").agg(
            F.count("*").alias("days"),
            F.min(age).alias("age"),
            F.round(decayed_visits / (decayed_visits + 1) * FAMILIARITY_SCALE)
            .cast("long")
            .alias("points"),
        )
    )
    active = (
        pair_stats.filter(col("age") <= ACTIVE_DAYS).select("collaborator").distinct()
    )
    familiarity = lookup(
        pair_stats.filter("points > 0"),
        active,
        "collaborator",
        "left_semi",
        stored=True,
    )
    routes = pair_stats.filter(col("days") >= MIN_REGULAR_DAYS).selectExpr(
        "collaborator AS route", "customer_code"
    )
    return routes, materialize(
        familiarity.selectExpr("collaborator AS stand_in", "customer_code", "points")
    )


def _top_k_for_crowded_stores(
    crowded: DataFrame, familiarity: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` candidates per route, scored on its crowded stores only."""
    digests = [
        bit_xor(xxhash64(lit(seed), "customer_code")).alias(f"digest_{seed}")
        for seed in (0, 1)
    ]
    fingerprints = materialize(
        crowded.groupBy("route").agg(struct(*digests).alias("pattern"))
    )
    stores = lookup(crowded, fingerprints, "route", stored=True).selectExpr(
        "pattern AS route", "customer_code"
    )
    top_k = _threshold_search(materialize(stores.distinct()), familiarity, count)
    return lookup(
        fingerprints,
        materialize(top_k.selectExpr("route AS pattern", "stand_in")),
        "pattern",
        stored=True,
    )


def _threshold_search(
    stores: DataFrame, familiarity: DataFrame, count: int
) -> DataFrame:
    """Find the top ``count`` candidates for each route in ``stores``, scanning deeper only for unresolved routes."""
    visitors = lookup(
        familiarity,
        stores.select("customer_code").distinct(),
        "customer_code",
        "left_semi",
        stored=True,
    )
    ranked = materialize(
        with_row_number(
            visitors, ["customer_code"], [-col("points"), "stand_in"], "depth"
        )
    )
    results, depth = [], count * DEPTH_GROWTH_FACTOR
    while True:
        seen = lookup(
            stores, ranked.filter(col("depth") <= depth), "customer_code", stored=True
        )
        probes = lookup(seen.select(*_PAIR_KEYS).distinct(), stores, "route")
        scores = (
            lookup(probes, ranked, ["stand_in", "customer_code"])
            .groupBy(*_PAIR_KEYS)
            .agg(*sum_columns("points"))
        )
        top_k = materialize(_top_k_by_score(scores, "route", count))
        # Summing each store's next-ranked score gives an upper bound for unseen candidates. Ties are
        # broken by name, so a candidate who reaches the bound cannot sort before any of those visitors.
        next_unseen = lookup(
            stores,
            ranked.filter(col("depth") == depth + 1),
            "customer_code",
            stored=True,
        )
        bounds = next_unseen.groupBy("route").agg(
            F.sum("points").alias("bound"), F.max("stand_in").alias("rival")
        )
        kth_best = bounds.join(top_k.filter(col("place") == count), "route", "left")
        unresolved = kth_best.filter(
            "points IS NULL OR bound > points OR (bound = points AND rival < stand_in)"
        )
        stores, remaining = materialize_with_count(
            stores.join(unresolved.select("route"), "route", "left_semi")
        )
        results.append(top_k.join(stores.select("route"), "route", "left_anti"))
        if not remaining:
            return reduce(DataFrame.union, results)
        depth *= DEPTH_GROWTH_FACTOR


def _score_candidates(
    uncrowded: DataFrame, crowded: DataFrame, seeds: DataFrame, familiarity: DataFrame
) -> DataFrame:
    """Score ``seeds`` and everyone familiar with an uncrowded stop, over both ``uncrowded`` and ``crowded`` stops."""
    totals = [*sum_columns("points"), F.count("points").alias("known_stores")]
    candidates = lookup(uncrowded, familiarity, "customer_code").select(
        *_PAIR_KEYS, "points"
    )
    candidates = materialize(
        candidates.unionByName(seeds.select(*_PAIR_KEYS), allowMissingColumns=True)
    )
    probes = lookup(candidates.select(*_PAIR_KEYS).distinct(), crowded, "route")
    crowded_scores = lookup(probes, familiarity, ["stand_in", "customer_code"]).select(
        *_PAIR_KEYS, "points"
    )
    return candidates.unionByName(crowded_scores).groupBy(*_PAIR_KEYS).agg(*totals)


def _top_k_by_score(scores: DataFrame, group_col: str, count: int) -> DataFrame:
    return top_per_group(scores, [group_col], [desc("points"), "stand_in"], count)
