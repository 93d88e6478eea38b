"""The reporting hierarchy. Leaders also make visits, so every level can be derived from the visit data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from route_adherence.functions.measures import COUNT_COLUMNS, pct, sum_columns
from route_adherence.functions.text import clean_name
from route_adherence.operators import hierarchy
from route_adherence.operators.joins import lookup
from route_adherence.operators.ordering import first_per_group
from route_adherence.sources.scratch import materialize


def get_latest_supervisors(visits: DataFrame) -> DataFrame:
    """Return each ``person`` with their latest supervisor as ``boss``, ignoring self-references."""
    pairs = materialize(
        visits.groupBy("collaborator", "supervisor").agg(
            F.max("visit_ts").alias("last_ts")
        )
    )
    cleaned = pairs.select(
        clean_name("collaborator").alias("person"),
        clean_name("supervisor").alias("boss"),
        "last_ts",
    )
    valid = cleaned.filter("person != boss AND last_ts IS NOT NULL")
    return first_per_group(valid, ["person"], [desc("last_ts"), "boss"]).drop("last_ts")


def build_reporting_lines(visits: DataFrame) -> DataFrame:
    """Return each person's supervisor, top leader and depth; ``in_loop`` flags lines that lead to a cycle."""
    staff = materialize(get_latest_supervisors(visits))
    # Traverse only the leaders, which are a small subset of the staff.
    leaders = _join_parents(staff.selectExpr("boss AS node").distinct(), staff)
    roots = hierarchy.find_roots(leaders).withColumnRenamed("node", "boss")
    subordinates = lookup(staff, roots, "boss", stored=True).selectExpr(
        "person", "boss", "root", "depth + 1 AS depth"
    )
    top_leaders = roots.filter("depth = 0").selectExpr(
        "boss AS person", "NULL AS boss", "root", "depth"
    )
    return subordinates.unionByName(top_leaders).selectExpr(
        "person",
        "boss",
        "root AS top_leader",
        "int(depth) AS depth",
        "root IS NULL AS in_loop",
    )


def organisation_adherence(visits: DataFrame, eligible: DataFrame) -> DataFrame:
    """Compute the headcount and adherence of each leader's direct and indirect reports."""
    measures = ["headcount", *COUNT_COLUMNS]
    raw_counts = eligible.groupBy("collaborator").agg(*sum_columns(*COUNT_COLUMNS))
    person_counts = raw_counts.groupBy(clean_name("collaborator").alias("person")).agg(
        *sum_columns(*COUNT_COLUMNS)
    )
    people = (
        get_latest_supervisors(visits)
        .join(person_counts, "person", "left")
        .fillna(0, list(COUNT_COLUMNS))
    )
    staff = materialize(people.withColumn("headcount", lit(1)))
    teams = materialize(
        _join_parents(
            staff.groupBy(col("boss").alias("node")).agg(*sum_columns(*measures)), staff
        )
    )
    own_measures = staff.select(
        col("person").alias("node"), struct(*measures).alias("own")
    )
    # A leader in a cycle appears in their own subtree, so subtract their own measures from the totals.
    without_self = [
        f"{name} - if(on_loop, own.{name}, 0) AS {name}" for name in measures
    ]
    totals = hierarchy.subtree_sums(teams, measures).join(own_measures, "node", "left")
    return totals.selectExpr("node AS leader", *without_self).withColumn("pct", pct())


def _join_parents(leaders: DataFrame, staff: DataFrame) -> DataFrame:
    return leaders.join(
        staff.selectExpr("person AS node", "boss AS parent"), "node", "left"
    )
