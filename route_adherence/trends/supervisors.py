"""Supervisor trends: weekly rankings and collaborator assignment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lag,
    lead,
    row_number,
    struct,
)

from route_adherence.functions.dates import previous_week_value, week_start
from route_adherence.functions.measures import COUNT_COLUMNS, pct, sum_columns
from route_adherence.functions.text import has_text, fast_strip
from route_adherence.operators.eligibility import filter_named_collaborators
from route_adherence.operators.joins import lookup
from route_adherence.sources.scratch import materialize


def weekly_ranking(eligible: DataFrame) -> DataFrame:
    """Rank supervisors by weekly adherence, with week-over-week changes. Ties share a rank."""
    counts = (
        eligible.filter("supervisor IS NOT NULL")
        .groupBy(week_start(), "supervisor")
        .agg(*sum_columns(*COUNT_COLUMNS))
    )
    weekly = materialize(counts.filter("planned > 0").withColumn("pct", pct()))
    # Percentages have two decimals, so a week's histogram stays small regardless of the number of supervisors.
    rank_window = Window.partitionBy("week_start").orderBy(desc("pct"))
    histogram = weekly.groupBy("week_start", "pct").agg(count("*").alias("tied"))
    ranks = histogram.select(
        "week_start",
        "pct",
        (F.sum("tied").over(rank_window) - col("tied") + 1).alias("place"),
    )
    return lookup(weekly, ranks, ["week_start", "pct"], stored=True).select(
        *weekly.columns,
        "place",
        (col("pct") - previous_week_value("pct", "supervisor"))
        .cast("decimal(10,2)")
        .alias("pct_change"),
        (col("place") - previous_week_value("place", "supervisor")).alias(
            "place_change"
        ),
    )


def build_supervisor_history(classified: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each collaborator's supervisor; ``valid_to`` is exclusive.

    Each day uses its most frequent supervisor, so an outlier row does not start a new validity period.
    """
    collaborator_visits = filter_named_collaborators(
        classified.filter(isnotnull("visit_ts") & has_text("supervisor"))
    )
    daily_supervisors = (
        collaborator_visits.groupBy(
            "collaborator", "visit_date", fast_strip("supervisor").alias("supervisor")
        )
        .agg(count("*").alias("rows"))
        .groupBy("collaborator", "visit_date")
        .agg(
            F.min(struct(-col("rows"), "supervisor"))["supervisor"].alias("supervisor")
        )
    )
    collaborator_window = Window.partitionBy("collaborator").orderBy("visit_date")
    numbered = daily_supervisors.withColumns(
        {
            "is_start": ~col("supervisor").eqNullSafe(
                lag("supervisor").over(collaborator_window)
            ),
            "days_before": row_number().over(collaborator_window) - 1,
            "all_days": count("*").over(
                collaborator_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    return numbered.filter("is_start").select(
        "collaborator",
        col("visit_date").alias("valid_from"),
        lead("visit_date").over(collaborator_window).alias("valid_to"),
        "supervisor",
        (
            coalesce(lead("days_before").over(collaborator_window), "all_days")
            - col("days_before")
        ).alias("observed_days"),
    )
