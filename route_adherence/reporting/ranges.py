"""Adherence over arbitrary date ranges, independent of the reporting calendar."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from route_adherence.concurrency import run_concurrently
from route_adherence.dataset import Dataset
from route_adherence.functions.measures import COUNT_COLUMNS, pct, sum_columns
from route_adherence.operators.joins import lookup
from route_adherence.operators.ordering import OrderedGroups
from route_adherence.reporting import adherence, units
from route_adherence.reporting.periods import Periods, Spans
from route_adherence.sources.scratch import materialize

# The key columns of the result at each grain.
GRAINS = {
    "overall": [],
    "area": ["area"],
    "leader": ["supervisor", "area"],
    "leader_collaborator": ["supervisor", "collaborator"],
    "area_collaborator": ["area", "collaborator"],
    "unit": ["unit"],
    "group": ["unit"],
    "chain": ["unit"],
}


class DateRanges:
    """A ``Spans`` implementation backed by a table of ``range_id``, ``start_date`` and exclusive ``end_date``.

    Ranges may overlap, nest and be of any length. Visits are pre-aggregated into disjoint spans, and only those
    aggregates are joined to the ranges. The table is never collected to the driver, so it may be of any size.
    """

    def __init__(self, ranges: DataFrame) -> None:
        non_empty_ranges = ranges.filter("start_date < end_date")
        edge_dates = non_empty_ranges.selectExpr(
            "explode(array(start_date, end_date)) AS edge"
        ).distinct()
        edges = materialize(
            OrderedGroups(edge_dates, [], ["edge"])
            .position("span")
            .following("next", "edge")
            .rows()
        )
        day_offsets = edges.selectExpr(
            "span",
            "edge",
            "explode(sequence(0, datediff(next.edge, edge) - 1)) AS offset",
        )
        self._days = materialize(
            day_offsets.selectExpr("date_add(edge, offset) AS visit_date", "span")
        )
        for bound in ("start", "end"):
            span_ids = edges.selectExpr(
                f"edge AS {bound}_date", f"span AS {bound}_span"
            )
            non_empty_ranges = lookup(
                non_empty_ranges, span_ids, f"{bound}_date", stored=True
            )
        range_spans = non_empty_ranges.selectExpr(
            "range_id", "explode(sequence(start_span, end_span - 1)) AS span"
        )
        self._members = materialize(range_spans)

    def visits(self, eligible: DataFrame) -> DataFrame:
        """Return the visits between the first and last range boundaries, with their ``span`` number."""
        return lookup(eligible, self._days, "visit_date", stored=True)

    def figures(
        self,
        counts: DataFrame,
        keys: Sequence[str],
        measures: Sequence[str] = COUNT_COLUMNS,
    ) -> DataFrame:
        """Sum ``measures`` by ``range_id`` and ``keys``, omitting groups without visits."""
        span_totals = counts.groupBy("span", *keys).agg(*sum_columns(*measures))
        # Repartition by key before the join fans spans out to ranges, so the expanded rows are not shuffled.
        partitioned = span_totals.repartition(*keys) if keys else span_totals
        return (
            lookup(partitioned, self._members, "span")
            .groupBy("range_id", *keys)
            .agg(*sum_columns(*measures))
        )


def adherence_between(
    data: Dataset, start: date, end: date, by: str = "area"
) -> DataFrame:
    """Compute ``done``, ``planned`` and ``pct`` at one of the ``GRAINS``, from ``start`` to ``end`` (exclusive)."""
    if by not in GRAINS:
        raise ValueError(f"unknown grain {by!r}; choose one of {', '.join(GRAINS)}")
    periods = Periods.between(data.spark, start, end)
    metrics = periods.stacked(
        _adherence_at_grain(by, periods.visits(data.eligible), data, periods),
        GRAINS[by],
    )
    return (metrics if GRAINS[by] else periods.completed(metrics)).drop(
        "run_date", "period"
    )


def adherence_in_ranges(data: Dataset, ranges: DataFrame) -> DataFrame:
    """Compute adherence at every ``grain`` for each of the ``DateRanges``, in two passes over the visits.

    Dimensions outside a row's grain are null. Every range has an overall row, even if it is empty or has no visits.
    """
    spans = DateRanges(ranges)
    visits = spans.visits(data.eligible)
    staff_counts, store_counts = run_concurrently(
        data.spark,
        lambda: adherence.materialize_counts(visits, "supervisor", "collaborator"),
        lambda: adherence.materialize_counts(visits, "customer_code"),
    )
    dimensions = ["area", "supervisor", "collaborator", "unit"]
    grain_dfs = []
    for grain, keys in GRAINS.items():
        metrics = _adherence_at_grain(
            grain, store_counts if "unit" in keys else staff_counts, data, spans
        )
        if not keys:
            metrics = (
                ranges.select("range_id")
                .join(metrics, "range_id", "left")
                .fillna(0, list(COUNT_COLUMNS))
            )
        dimension_exprs = [
            name if name in keys else f"string(NULL) AS {name}" for name in dimensions
        ]
        grain_dfs.append(
            metrics.selectExpr(
                "range_id", f"'{grain}' AS grain", *dimension_exprs, *COUNT_COLUMNS
            )
        )
    return reduce(DataFrame.union, grain_dfs).withColumn("pct", pct())


def _adherence_at_grain(
    grain: str, visits: DataFrame, data: Dataset, periods: Spans
) -> DataFrame:
    match grain:
        case "overall":
            return adherence.overall(visits, periods)
        case "area":
            return adherence.by_area(visits, data.area_map, periods)
        case "leader":
            return adherence.by_leader(visits, data.area_map, periods)
        case "leader_collaborator":
            return adherence.by_leader_collaborator(visits, periods)
        case "area_collaborator":
            return adherence.by_area_collaborator(visits, data.area_map, periods)
        case _:
            return units.by_unit(
                visits, data, periods, groups=grain != "chain", chains=grain != "group"
            )
