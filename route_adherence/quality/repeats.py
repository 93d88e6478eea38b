"""Detect and remove duplicate visit records. The reports themselves count every duplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    bool_or,
    count,
    desc_nulls_last,
)

from route_adherence.functions.dates import month_start
from route_adherence.functions.measures import COUNT_COLUMNS, pct, sum_columns
from route_adherence.functions.visits import is_done
from route_adherence.operators.eligibility import classify_visits, eligible
from route_adherence.operators.joins import lookup
from route_adherence.operators.ordering import first_per_group
from route_adherence.settings import DEFAULT_RULES, Rules
from route_adherence.sources.schemas import VISIT_CONTENT_FIELDS
from route_adherence.sources.scratch import materialize


def find_duplicate_ids(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each duplicate ID with its row count, version count, and whether its done status conflicts."""
    # Find the duplicate IDs first to keep the string columns of all other visits out of the aggregation.
    id_counts = visits.filter("visit_id IS NOT NULL").groupBy("visit_id").count()
    duplicate_ids = materialize(id_counts.filter("count > 1").select("visit_id"))
    versions = (
        lookup(visits, duplicate_ids, "visit_id", "left_semi", stored=True)
        .groupBy(*VISIT_CONTENT_FIELDS)
        .agg(
            count("*").alias("copies"),
            F.min("synced_ts").alias("earliest"),
            F.max("synced_ts").alias("latest"),
        )
    )
    return versions.groupBy("visit_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        (bool_or(is_done(rules)) & ~bool_and(is_done(rules))).alias("done_conflict"),
        F.min("earliest").alias("first_synced"),
        F.max("latest").alias("last_synced"),
    )


def deduplicate_visits(visits: DataFrame) -> DataFrame:
    """Keep the most recently synced row per visit ID, breaking ties on content for deterministic results."""
    tiebreakers = [
        asc_nulls_last(name)
        for name in ("checkin_type", "visit_ts", "off_route", "supervisor")
    ]
    return first_per_group(
        visits.filter("visit_id IS NOT NULL"),
        ["visit_id"],
        [desc_nulls_last("synced_ts"), *tiebreakers],
    )


def deduplicated_adherence(
    visits: DataFrame, holidays: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly adherence per supervisor after ``deduplicate_visits``; the result cannot exceed 100%."""
    eligible_visits = eligible(
        classify_visits(deduplicate_visits(visits), rules), holidays
    )
    return (
        eligible_visits.groupBy("supervisor", month_start())
        .agg(*sum_columns(*COUNT_COLUMNS))
        .withColumn("pct", pct())
    )
