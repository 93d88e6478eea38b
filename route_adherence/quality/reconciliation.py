"""Reconcile metrics against source visits, across aggregation levels, and against previously reported values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, to_date, when

from route_adherence.functions.dates import month_start
from route_adherence.functions.measures import COUNT_COLUMNS, pct, sum_columns
from route_adherence.operators.joins import lookup, deduplicate_with_weight
from route_adherence.reporting.periods import Periods


def eligibility_funnel(classified: DataFrame, holidays: DataFrame) -> DataFrame:
    """Count eligible visits, and excluded visits by first matching rule, per supervisor and month."""
    holiday_dates = holidays.selectExpr(
        "holiday_date AS visit_date", "true AS holiday"
    ).distinct()
    flagged_visits = lookup(
        classified, holiday_dates, "visit_date", "left", stored=True
    )
    rules = {
        "undated": "visit_ts IS NULL",
        "not_on_route": "NOT on_route",
        "on_holiday": "holiday",
        "eligible": "true",
    }
    status = coalesce(
        *[when(expr(condition), name) for name, condition in rules.items()]
    )
    status_counts = [count_if(col("fate") == name).alias(name) for name in rules]
    measures = [
        expr(f"sum(if(fate = 'eligible', {name}, 0)) AS {name}")
        for name in COUNT_COLUMNS
    ]
    return (
        flagged_visits.withColumn("fate", status)
        .groupBy("supervisor", month_start())
        .agg(count("*").alias("row_count"), *status_counts, *measures)
    )


def reconcile_area_totals(eligible: DataFrame, area_map: DataFrame) -> DataFrame:
    """Count the planned visits per day that are unmapped or duplicated by fan-out in the ``area_map`` join."""
    team_counts = (
        eligible.filter("visit_id IS NOT NULL")
        .groupBy("supervisor", "visit_date")
        .agg(*sum_columns("planned"))
    )
    weighted_counts = lookup(
        team_counts,
        deduplicate_with_weight(area_map, "supervisor"),
        "supervisor",
        "left",
    )
    return (
        weighted_counts.groupBy("visit_date")
        .agg(
            F.sum("planned").alias("planned"),
            expr("sum(if(weight IS NULL, planned, 0)) AS unmapped"),
            expr("sum(if(weight > 1, planned, 0)) AS multiplied"),
            expr("sum(if(weight > 1, planned * (weight - 1), 0)) AS excess"),
        )
        .withColumn("planned_in_areas", col("planned") + col("excess"))
    )


def compute_restatement(eligible: DataFrame, periods: Periods) -> DataFrame:
    """Compare each run's current overall metrics with their values as of the start of the run date.

    Visits with a null ``synced_ts`` are treated as having arrived before the run.
    """
    counts_by_sync_date = (
        periods.visits(eligible)
        .groupBy("span", to_date("synced_ts").alias("synced_on"))
        .agg(*sum_columns(*COUNT_COLUMNS))
    )
    as_of_cols = {
        f"known_{name}": expr(f"if(synced_on >= run_date, 0, {name})")
        for name in COUNT_COLUMNS
    }
    measures = [*COUNT_COLUMNS, *as_of_cols]
    metrics = periods.sum_per_run(
        periods.with_runs(counts_by_sync_date).withColumns(as_of_cols), [], measures
    )
    return (
        periods.completed(periods.stacked(metrics, [], measures), measures)
        .withColumn("known_pct", pct("known_done", "known_planned"))
        .selectExpr(
            "run_date", "period", *COUNT_COLUMNS, "pct", *as_of_cols, "known_pct"
        )
        .withColumn("pct_change", (col("pct") - col("known_pct")).cast("decimal(10,2)"))
    )
