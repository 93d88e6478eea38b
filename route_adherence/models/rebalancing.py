"""Balance workloads across each area's active collaborators while reassigning few stores.

A store's load is its planned visits per week, measured over the weeks its regular visitor worked, so a new hire's
workload is not underestimated. Its owner is the active collaborator scheduled there most often.

Stores of inactive collaborators are always released for reassignment. Collaborators above the area mean also release
their largest stores that fit within their surplus. Released loads and the deficits of collaborators below the mean are
each mapped to consecutive intervals, and a store is assigned to the deficit interval that contains its midpoint.
This needs only running sums, so even a very large area is distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    floor,
    struct,
    try_divide,
    when,
)

from route_adherence.functions.measures import sum_columns
from route_adherence.models.recency import ACTIVE_DAYS, days_ago
from route_adherence.operators.areas import join_areas
from route_adherence.operators.joins import lookup, weighted_sums
from route_adherence.operators.ordering import OrderedGroups
from route_adherence.sources.scratch import materialize
from route_adherence.stores.routes import filter_route_stops

# A store absent from all routes for longer than this can still be reassigned, but gets the minimum load.
DORMANT_DAYS = 56

# Fixed-point scale: integer load units per weekly visit, so that sums are exact.
LOAD_PARTS = 100

_COLLABORATOR_KEY = ["area", "collaborator"]
_STORE_KEY = ["area", "customer_code"]


def rebalance(eligible: DataFrame, area_map: DataFrame, passes: int = 3) -> DataFrame:
    """Return the ``weekly_load``, current ``collaborator`` and ``new_collaborator`` for each area and store.

    ``has_left`` flags a collaborator who is no longer active in the area. They keep a store only if the area has
    no active collaborators. Each of the ``passes`` moves smaller stores to reduce the remaining imbalance.
    """
    stores = materialize(get_current_routes(eligible, area_map))
    stores = stores.selectExpr(
        "*", "collaborator AS old_collaborator", "has_left AS old_has_left"
    )
    for _ in range(passes):
        reassigned = stores.join(_plan_reassignments(stores), _STORE_KEY, "left")
        owner = {
            "collaborator": coalesce("taker", "collaborator"),
            "has_left": expr("has_left AND taker IS NULL"),
        }
        stores = materialize(reassigned.withColumns(owner).drop("taker"))
    return stores.selectExpr(
        *_STORE_KEY,
        "planned",
        f"load / {LOAD_PARTS} AS weekly_load",
        "old_collaborator AS collaborator",
        "old_has_left AS has_left",
        "collaborator AS new_collaborator",
        "collaborator != old_collaborator AS moved",
    )


def get_current_routes(eligible: DataFrame, area_map: DataFrame) -> DataFrame:
    """Return the ``planned`` visits to date, ``load`` and current owner for each area and store."""
    date_bounds = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    planned = filter_route_stops(eligible).filter("visit_id IS NOT NULL")
    dated = planned.selectExpr(
        "*", "visit_date AS first_date", "visit_date AS last_date"
    )
    by_team = dated.groupBy("supervisor", "collaborator", "customer_code").agg(
        *sum_columns("planned"), *date_bounds
    )
    by_area = join_areas(by_team, area_map).groupBy(*_STORE_KEY, "collaborator")
    pair_stats = materialize(by_area.agg(*weighted_sums("planned"), *date_bounds))

    idle_days = days_ago(
        "last_date",
        pair_stats.selectExpr("explode(array(first_date, last_date)) AS visit_date"),
    )
    weeks = floor(datediff(F.max("last_date"), F.min("first_date")) / 7) + 1
    activity = pair_stats.groupBy(*_COLLABORATOR_KEY).agg(
        weeks.alias("weeks"), (F.min(idle_days) > ACTIVE_DAYS).alias("has_left")
    )
    rate = ceil(col("planned") * LOAD_PARTS / col("weeks"))
    owner = F.min(struct("has_left", -rate, "collaborator")).alias("owner")
    load = (
        when(F.min(idle_days) <= DORMANT_DAYS, F.max(rate)).otherwise(1).alias("load")
    )
    stores = (
        lookup(pair_stats, activity, _COLLABORATOR_KEY, stored=True)
        .groupBy(*_STORE_KEY)
        .agg(*sum_columns("planned"), load, owner)
    )
    return stores.select(
        *_STORE_KEY, "planned", "load", "owner.collaborator", "owner.has_left"
    )


def _plan_reassignments(stores: DataFrame) -> DataFrame:
    """Return the stores to reassign in one pass, each with its new owner in ``taker``."""
    loads = stores.groupBy(*_COLLABORATOR_KEY, "has_left").agg(
        F.sum("load").alias("total")
    )
    area_means = loads.groupBy("area").agg(
        try_divide(F.sum("total"), count_if(~col("has_left"))).alias("mean")
    )
    workloads = materialize(lookup(loads, area_means.dropna(), "area"))
    candidates = _select_stores_to_release(stores, workloads).join(
        _compute_load_deficits(workloads.filter("NOT has_left")), ["area", "stretch"]
    )
    # A load of at least twice the deficit would bring the recipient no closer to the mean.
    matches = candidates.filter(
        "middle >= end - shortfall AND middle < end AND (has_left OR load < 2 * shortfall)"
    )
    return matches.select(*_STORE_KEY, "taker")


def _select_stores_to_release(stores: DataFrame, workloads: DataFrame) -> DataFrame:
    """Return released stores with their midpoint (``middle``) in the area's cumulative load, inactive owners first."""
    largest_first = [-col("load"), "customer_code"]
    donors = workloads.selectExpr(
        *_COLLABORATOR_KEY, "mean", "total - if(has_left, 0, mean) AS surplus"
    ).filter("surplus > 0")
    candidates = lookup(stores, donors, _COLLABORATOR_KEY, stored=True).filter(
        "load <= surplus"
    )
    cumulative = (
        OrderedGroups(candidates, _COLLABORATOR_KEY, largest_first)
        .running_sum("given", "load")
        .rows()
    )
    by_area = OrderedGroups(
        cumulative.filter("given <= surplus"),
        ["area"],
        [~col("has_left"), *largest_first],
    )
    intervals = (
        by_area.running_sum("end", "load")
        .rows()
        .withColumn("middle", expr("end - load / 2"))
    )
    return intervals.selectExpr(
        *_STORE_KEY, "load", "has_left", "middle", "floor(middle / mean) AS stretch"
    )


def _compute_load_deficits(workloads: DataFrame) -> DataFrame:
    """Return each recipient's deficit interval and its ``end``, once per mean-sized bin (``stretch``) it touches."""
    recipients = workloads.selectExpr(
        "area", "mean", "collaborator AS taker", "ceil(mean - total) AS shortfall"
    )
    by_area = OrderedGroups(
        recipients.filter("shortfall > 0"), ["area"], [-col("shortfall"), "taker"]
    )
    bins_expr = "explode(sequence(floor((end - shortfall) / mean), floor(end / mean))) AS stretch"
    return (
        by_area.running_sum("end", "shortfall")
        .rows()
        .selectExpr("* EXCEPT (mean)", bins_expr)
    )
