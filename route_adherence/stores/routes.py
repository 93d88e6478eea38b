"""Route analyses. A route is the set of stores assigned to a collaborator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    when,
)

from route_adherence.functions.dates import (
    day_block,
    count_distinct_days,
    month_start,
    week_start,
)
from route_adherence.functions.measures import sum_columns
from route_adherence.functions.visits import off_route
from route_adherence.operators.eligibility import (
    filter_coded_stores,
    filter_named_collaborators,
    exclude_holidays,
)
from route_adherence.operators.overlap import find_overlapping_owners

# Minimum number of distinct visit dates for a store to count as a collaborator's regular stop.
MIN_REGULAR_DAYS = 4


def filter_route_stops(eligible: DataFrame) -> DataFrame:
    """Return the visits that have both a collaborator and a store code."""
    return filter_named_collaborators(filter_coded_stores(eligible))


def regular_stops(eligible: DataFrame, min_days: int = MIN_REGULAR_DAYS) -> DataFrame:
    """Return the distinct ``collaborator`` and ``customer_code`` pairs that occur on at least ``min_days`` dates."""
    stop_keys = ["collaborator", "customer_code"]
    block_counts = (
        filter_route_stops(eligible)
        .groupBy(*stop_keys, day_block())
        .agg(count_distinct_days(col("visit_date")).alias("days"))
    )
    return (
        block_counts.groupBy(*stop_keys)
        .agg(*sum_columns("days"))
        .filter(col("days") >= min_days)
        .drop("days")
    )


def find_route_overlaps(
    eligible: DataFrame, min_days: int = MIN_REGULAR_DAYS
) -> DataFrame:
    """Return collaborator pairs that share two or more regular stops, with their Jaccard similarity."""
    owner_items = regular_stops(eligible, min_days).selectExpr(
        "collaborator AS owner", "customer_code AS item"
    )
    return find_overlapping_owners(owner_items).selectExpr(
        "owner_a AS collaborator_a",
        "owner_b AS collaborator_b",
        "shared",
        "shared / (size_a + size_b - shared) AS similarity",
    )


def stability(eligible: DataFrame) -> DataFrame:
    """Count the stores kept, added and dropped between consecutive weeks in which a collaborator had a route."""
    # Explode each stop into its own week and the next, so consecutive weeks can be compared without a self-join.
    exploded_stops = filter_route_stops(eligible).select(
        "*", week_start(), explode(lit([0, 7])).alias("age")
    )
    presence_flags = (
        exploded_stops.withColumn("week_start", date_add("week_start", "age"))
        .groupBy("collaborator", "week_start", "customer_code")
        .agg(expr("min(age) = 0 AS this_week"), expr("max(age) = 7 AS last_week"))
    )
    return (
        presence_flags.groupBy("collaborator", "week_start")
        .agg(
            expr("count_if(this_week AND last_week) AS kept"),
            expr("count_if(NOT last_week) AS added"),
            expr("count_if(NOT this_week) AS dropped"),
        )
        .filter("kept + added > 0 AND kept + dropped > 0")
        .withColumn("stability", expr("kept / (kept + added + dropped)"))
    )


def count_substitutions(classified: DataFrame, holidays: DataFrame) -> DataFrame:
    """Count the missed stops replaced by a same-day off-route visit, per collaborator and month."""
    is_deviation = when(col("is_done"), off_route()).otherwise(col("on_route"))
    deviations = classified.filter(isnotnull("visit_ts") & is_deviation)
    daily = (
        filter_named_collaborators(exclude_holidays(deviations, holidays))
        .groupBy("collaborator", "visit_date")
        .agg(F.sum("done").alias("off_route_done"), *sum_columns("missed"))
    )
    return (
        daily.groupBy("collaborator", month_start())
        .agg(
            *sum_columns("off_route_done", "missed"),
            F.sum(least("off_route_done", "missed")).alias("substituted"),
        )
        .filter("off_route_done > 0")
    )
