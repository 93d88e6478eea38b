"""Adherence trends and breakdowns by area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lit, sqrt, try_divide, unix_date, when

from route_adherence.functions.dates import previous_month_value, month_start
from route_adherence.functions.measures import COUNT_COLUMNS, pct, sum_columns
from route_adherence.operators.areas import sum_by_area, join_areas
from route_adherence.operators.joins import weighted_sums
from route_adherence.operators.joins import lookup
from route_adherence.sources.scratch import materialize


def monthly_rollup(eligible: DataFrame, area_map: DataFrame) -> DataFrame:
    """Compute monthly adherence at each ``grain``: total, area, supervisor and collaborator.

    The total is computed before the area join, because ``area_map`` can fan out and double-count a visit.
    """
    levels = ["area", "supervisor", "collaborator"]
    collaborator_counts = materialize(
        eligible.groupBy(month_start(), "supervisor", "collaborator").agg(
            *sum_columns(*COUNT_COLUMNS)
        )
    )
    grain = (
        when(grouping("collaborator") == 0, "collaborator")
        .when(grouping("supervisor") == 0, "supervisor")
        .otherwise("area")
    )
    subtotals = (
        join_areas(collaborator_counts, area_map, stored=True)
        .groupingSets(
            [["month_start", *levels[:depth]] for depth in (1, 2, 3)],
            "month_start",
            *levels,
        )
        .agg(grain.alias("grain"), *weighted_sums(*COUNT_COLUMNS))
    )
    total = collaborator_counts.groupBy("month_start").agg(
        lit("total").alias("grain"), *sum_columns(*COUNT_COLUMNS)
    )
    combined = subtotals.unionByName(total, allowMissingColumns=True)
    return combined.select(
        "month_start", "grain", *levels, *COUNT_COLUMNS, pct().alias("pct")
    )


def rolling_adherence(
    eligible: DataFrame, area_map: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute each area's daily adherence, plus ``pct_<n>`` over the n calendar days ending on each date."""
    rolling_columns = {
        f"pct_{n}": pct(
            _rolling_sum("done", 1 - n, 0), _rolling_sum("planned", 1 - n, 0)
        )
        for n in window_days
    }
    return sum_by_area(eligible, area_map, ["visit_date"]).withColumns(
        {"pct": pct(), **rolling_columns}
    )


def detect_anomalies(
    eligible: DataFrame,
    area_map: DataFrame,
    history_days: int = 28,
    min_history_visits: int = 50,
    max_z: float = -3.09,
) -> DataFrame:
    """Return the days on which an area completed far fewer visits than its recent rate predicts.

    ``z`` is the binomial z-score; by chance it falls below the default threshold once in 1,000 days.
    """
    daily = sum_by_area(eligible, area_map, ["visit_date"], ["visit_count", "done"])
    history_columns = {
        f"past_{name}": _rolling_sum(name, -history_days, -1)
        for name in ("visit_count", "done")
    }
    expected = col("visit_count") * col("baseline")
    return (
        daily.withColumns(history_columns)
        .filter(
            f"past_visit_count >= {min_history_visits} AND past_done > 0 AND past_done < past_visit_count"
        )
        .selectExpr(
            "area",
            "visit_date",
            "visit_count",
            "done",
            "past_done / past_visit_count AS baseline",
        )
        .withColumn(
            "z",
            try_divide(col("done") - expected, sqrt(expected * (1 - col("baseline")))),
        )
        .filter(col("z") < max_z)
    )


def decompose_monthly_change(eligible: DataFrame, area_map: DataFrame) -> DataFrame:
    """Decompose the month-over-month adherence change into each area's rate and mix effects, in percentage points."""
    counts = sum_by_area(eligible.select("*", month_start()), area_map, ["month_start"])
    monthly = materialize(counts.filter("planned > 0"))
    totals = monthly.groupBy("month_start").agg(F.sum("planned").alias("month_planned"))
    return (
        lookup(monthly, materialize(totals), "month_start", stored=True)
        .selectExpr(
            "month_start",
            "area",
            "done / planned AS rate",
            "planned / month_planned AS share",
        )
        .withColumns(
            {
                f"last_{name}": previous_month_value(name, "area")
                for name in ("rate", "share")
            }
        )
        .filter("last_rate IS NOT NULL")
        .selectExpr(
            "* EXCEPT (last_rate, last_share)",
            "100 * share * (rate - last_rate) AS rate_effect",
            "100 * (share - last_share) * last_rate AS mix_effect",
        )
    )


def _rolling_sum(column_name: str, start_offset: int, end_offset: int) -> Column:
    """Sum a column per area between two inclusive offsets, in calendar days from the current row's date."""
    return F.sum(column_name).over(
        Window.partitionBy("area")
        .orderBy(unix_date("visit_date"))
        .rangeBetween(start_offset, end_offset)
    )
