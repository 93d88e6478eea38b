"""Adherence at each level of the staff hierarchy: overall, by area, by leader and by collaborator.

Each adherence function takes the output of ``Spans.visits``, or any pre-aggregation of it that
retains the function's grouping columns, and returns the output of ``Spans.figures``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from route_adherence.functions.measures import COUNT_COLUMNS, sum_columns
from route_adherence.functions.text import null_if_empty, fast_strip
from route_adherence.operators.areas import map_counts_to_areas
from route_adherence.operators.eligibility import filter_named_collaborators
from route_adherence.reporting.periods import Periods, Spans
from route_adherence.sources.scratch import materialize


def materialize_counts(visits: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate visits by span and ``keys``, and materialize the result for reuse across metrics."""
    return materialize(visits.groupBy("span", *keys).agg(*sum_columns(*COUNT_COLUMNS)))


def overall(visits: DataFrame, periods: Spans) -> DataFrame:
    """Compute company-wide adherence. Each visit counts once, regardless of ``area_map``."""
    return periods.figures(visits, [])


def by_area(
    visits: DataFrame, area_map: DataFrame, periods: Spans, area: str | None = None
) -> DataFrame:
    """Compute adherence per area, including the unidentified area, optionally filtered to ``area``."""
    return periods.figures(
        _filter_by_value(map_counts_to_areas(visits, area_map, ["span"]), "area", area),
        ["area"],
    )


def by_leader(
    visits: DataFrame,
    area_map: DataFrame,
    periods: Spans,
    supervisor: str | None = None,
) -> DataFrame:
    """Compute each supervisor's team adherence under each of their areas, optionally filtered to ``supervisor``."""
    counts = map_counts_to_areas(
        _filter_by_value(visits, "supervisor", supervisor),
        area_map,
        ["span", "supervisor"],
    )
    return periods.figures(counts, ["supervisor", "area"])


def by_leader_collaborator(
    visits: DataFrame, periods: Spans, supervisor: str | None = None
) -> DataFrame:
    """Compute adherence per supervisor and collaborator, optionally filtered to ``supervisor``.

    Collaborators with a null or blank name are grouped together.
    """
    cleaned_visits = _filter_by_value(visits, "supervisor", supervisor).withColumn(
        "collaborator", null_if_empty(fast_strip("collaborator"))
    )
    return periods.figures(cleaned_visits, ["supervisor", "collaborator"])


def by_area_collaborator(
    visits: DataFrame, area_map: DataFrame, periods: Spans, area: str | None = None
) -> DataFrame:
    """Compute adherence per area and named collaborator across supervisors, optionally filtered to ``area``.

    Collaborators of unmapped supervisors count toward the unidentified area's total but are not listed.
    """
    counts = map_counts_to_areas(
        filter_named_collaborators(visits),
        area_map,
        ["span", "collaborator"],
        mapped_only=True,
    )
    return periods.figures(
        _filter_by_value(counts, "area", area), ["area", "collaborator"]
    )


def active_areas(visits: DataFrame, area_map: DataFrame, periods: Periods) -> DataFrame:
    """Return the ``run_date`` and ``area`` pairs for which ``by_area_collaborator`` has results in the month."""
    counts = map_counts_to_areas(
        filter_named_collaborators(visits), area_map, ["span"], mapped_only=True
    )
    return (
        periods.figures(counts, ["area"])
        .filter("month_planned IS NOT NULL")
        .select("run_date", "area")
    )


def _filter_by_value(df: DataFrame, column: str, value: str | None) -> DataFrame:
    return df.filter(isnotnull(column) if value is None else col(column) == value)
