"""Collaborator trends: band transitions, lowest performers, low-adherence streaks and new-starter cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lead,
    lit,
)

from route_adherence.functions.dates import (
    previous_month_value,
    month_start,
    week_start,
)
from route_adherence.functions.measures import COUNT_COLUMNS, band, pct, sum_columns
from route_adherence.operators.areas import sum_by_area
from route_adherence.operators.eligibility import filter_named_collaborators
from route_adherence.operators.ordering import top_per_group
from route_adherence.settings import DEFAULT_RULES, Rules

NO_BAND = "none"


def count_band_transitions(
    eligible: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count collaborators by month, previous month's band and current band."""
    monthly = (
        filter_named_collaborators(eligible)
        .groupBy("collaborator", month_start())
        .agg(*sum_columns(*COUNT_COLUMNS))
    )
    return (
        monthly.filter("planned > 0")
        .withColumn("band", band(pct(), rules))
        .withColumn(
            "previous_band",
            coalesce(previous_month_value("band", "collaborator"), lit(NO_BAND)),
        )
        .groupBy("month_start", "previous_band", "band")
        .agg(count("*").alias("collaborators"))
    )


def lowest_by_area(
    eligible: DataFrame, area_map: DataFrame, limit: int = 5, min_planned: int = 10
) -> DataFrame:
    """Return the ``limit`` collaborators with the lowest adherence per area and month.

    Those with fewer than ``min_planned`` planned visits are excluded because the sample is too small.
    """
    collaborator_visits = filter_named_collaborators(eligible).select(
        "*", month_start()
    )
    monthly = sum_by_area(
        collaborator_visits, area_map, ["month_start", "collaborator"]
    ).filter(col("planned") >= min_planned)
    sort_order = ["pct", desc("planned"), "collaborator"]
    lowest = top_per_group(
        monthly.withColumn("pct", pct()), ["month_start", "area"], sort_order, limit
    )
    return lowest.select(
        "month_start", "area", "place", "collaborator", *COUNT_COLUMNS, "pct"
    )


def find_low_streaks(
    eligible: DataFrame, rules: Rules = DEFAULT_RULES, min_days: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_days`` working days in the lowest band; days off do not break a streak."""
    daily = (
        filter_named_collaborators(eligible)
        .groupBy("collaborator", "visit_date")
        .agg(*sum_columns(*COUNT_COLUMNS))
    )
    collaborator_window = Window.partitionBy("collaborator").orderBy("visit_date")
    is_low = col("done") * 100 < col("planned") * rules.low_band
    # Gaps and islands: all days in a streak share the same running count of days outside the lowest band.
    streak_columns = {
        "run": count_if(~is_low).over(collaborator_window),
        "is_last": lead("visit_date").over(collaborator_window).isNull(),
    }
    return (
        daily.filter("planned > 0")
        .withColumns(streak_columns)
        .filter(is_low)
        .groupBy("collaborator", "run")
        .agg(
            F.min("visit_date").alias("first_date"),
            F.max("visit_date").alias("last_date"),
            count("*").alias("working_days"),
            *sum_columns(*COUNT_COLUMNS),
            bool_or("is_last").alias("ongoing"),
        )
        .filter(col("working_days") >= min_days)
        .drop("run")
    )


def starter_cohorts(eligible: DataFrame) -> DataFrame:
    """Compute weekly headcount and adherence for each cohort of collaborators first seen in the same week."""
    weekly = (
        filter_named_collaborators(eligible)
        .groupBy("collaborator", week_start())
        .agg(*sum_columns(*COUNT_COLUMNS))
    )
    return (
        weekly.withColumn(
            "cohort_week", F.min("week_start").over(Window.partitionBy("collaborator"))
        )
        .groupBy(
            "cohort_week",
            expr("int(datediff(week_start, cohort_week) div 7) AS week_no"),
        )
        .agg(count("*").alias("collaborators"), *sum_columns(*COUNT_COLUMNS))
        .withColumn("pct", pct())
    )
