"""Aggregate visits over many overlapping periods in a single pass.

Period boundaries split the calendar into disjoint spans, each entirely inside or outside any given
period. Visits are pre-aggregated per span, and those totals are then rolled up into periods. A single
run has at most four spans, and a backfill of any length still scans the visits only once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from route_adherence.functions.measures import COUNT_COLUMNS, pct, sum_columns
from route_adherence.operators.eligibility import filter_by_period
from route_adherence.operators.joins import lookup
from route_adherence.reporting.calendar import with_calendar_columns
from route_adherence.sizing import broadcast_if_small, fits_broadcast
from route_adherence.sources.readers import create_local_df
from route_adherence.sources.schemas import BOOLEAN, DATE, SCHEMAS, TEXT, schema

DAY, WEEK, MONTH = "day", "week", "month"


class Period(NamedTuple):
    """A date range from ``start`` (inclusive) to ``end`` (exclusive), reported on ``run_date``."""

    run_date: date
    name: str
    start: date
    end: date


class Spans(Protocol):
    """Interface for a set of periods whose boundaries split the calendar into spans."""

    def visits(self, eligible: DataFrame) -> DataFrame:
        """Return the visits that may fall within a period, with a ``span`` column added."""

    def figures(
        self,
        counts: DataFrame,
        keys: Sequence[str],
        measures: Sequence[str] = COUNT_COLUMNS,
    ) -> DataFrame:
        """Sum ``measures`` by period and ``keys``."""


def collect_run_dates(run_dates: DataFrame) -> list[date]:
    """Collect the distinct run dates to the driver, sorted; there is at most one per calendar day."""
    return sorted(
        row.run_date
        for row in run_dates.select("run_date").dropna().distinct().collect()
    )


class Periods:
    """Reporting periods for a set of runs. Each run has at most one period per name in ``names``."""

    def __init__(
        self, spark: SparkSession, periods: Sequence[Period], names: Sequence[str]
    ) -> None:
        self.spark = spark
        self.names = tuple(names)
        self.run_dates = sorted({period.run_date for period in periods})
        self._periods = list(periods)
        self._edges = sorted(
            {boundary for period in periods for boundary in (period.start, period.end)}
        )

    @classmethod
    def of_runs(cls, spark: SparkSession, run_dates: Iterable[date]) -> Periods:
        """Build day and month periods for each run, plus a week period for Monday runs. Sundays are skipped."""
        periods = []
        for run in (
            _build_calendar(spark, set(run_dates)).filter("is_send_day").collect()
        ):
            periods.append(
                Period(
                    run.run_date, DAY, run.ref_date, run.ref_date + timedelta(days=1)
                )
            )
            periods.append(Period(run.run_date, MONTH, run.month_start, run.month_end))
            if run.directors_due:
                periods.append(Period(run.run_date, WEEK, run.week_start, run.week_end))
        return cls(spark, periods, (DAY, WEEK, MONTH))

    @classmethod
    def listed_in(cls, run_dates: DataFrame) -> Periods:
        """Build periods from a DataFrame of run dates; see ``of_runs``."""
        return cls.of_runs(run_dates.sparkSession, collect_run_dates(run_dates))

    @classmethod
    def between(
        cls, spark: SparkSession, start: date, end: date, name: str = "range"
    ) -> Periods:
        """Build a single custom period, using its exclusive ``end`` as the run date."""
        return cls(spark, [Period(end, name, start, end)], (name,))

    @cached_property
    def calendar(self) -> DataFrame:
        """The reporting calendar, with flags and labels for each run."""
        return _build_calendar(self.spark, self.run_dates)

    def visits(self, eligible: DataFrame) -> DataFrame:
        """Filter to visits within any period and add their span's start date as ``span``."""
        covered_spans = {span for span, _ in self._members}
        date_span_pairs = [
            (span + timedelta(days=offset), span)
            for span, end in pairwise(self._edges)
            if span in covered_spans
            for offset in range((end - span).days)
        ]
        visits_in_range = (
            filter_by_period(eligible, self._edges[0], self._edges[-1])
            if self._edges
            else eligible
        )
        span_lookup = create_local_df(
            self.spark, date_span_pairs, schema(visit_date=DATE, span=DATE)
        )
        return lookup(visits_in_range, span_lookup, "visit_date", stored=True)

    def with_runs(self, counts: DataFrame) -> DataFrame:
        """Join each row to every run that covers its ``span``, adding an ``in_<name>`` flag per period."""
        return lookup(counts, self._runs_of_spans, "span")

    def figures(
        self,
        counts: DataFrame,
        keys: Sequence[str],
        measures: Sequence[str] = COUNT_COLUMNS,
    ) -> DataFrame:
        """Aggregate rows with a ``span``, keys and measures into one row per ``run_date`` and ``keys``.

        The output is in wide format, with ``<name>_<measure>`` columns, so periods can be compared
        without a join. Measures are null for periods with no visits.
        """
        if len(self.run_dates) > 1 or not fits_broadcast(self._runs_of_spans):
            counts = counts.groupBy("span", *keys).agg(*sum_columns(*measures))
        if len(self.run_dates) > 1 and keys:
            # Each key now has one row per span. Repartition before the join fans these out per run,
            # so the duplicated rows are not shuffled.
            counts = counts.repartition(*keys)
        return self.sum_per_run(self.with_runs(counts), keys, measures)

    def sum_per_run(
        self, df: DataFrame, keys: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        """Run the final aggregation of ``figures``. Call directly for measures derived after ``with_runs``."""
        agg_exprs = [
            expr(f"sum({measure}) FILTER (WHERE in_{name}) AS {name}_{measure}")
            for name in self.names
            for measure in measures
        ]
        return df.groupBy("run_date", *keys).agg(*agg_exprs)

    def stacked(
        self,
        wide_df: DataFrame,
        keys: Sequence[str],
        measures: Sequence[str] = COUNT_COLUMNS,
    ) -> DataFrame:
        """Unpivot ``figures`` output to one row per ``run_date``, non-empty ``period`` and ``keys``, adding ``pct``."""
        period_structs = [
            struct(
                lit(name).alias("period"),
                *[expr(f"{name}_{measure} AS {measure}") for measure in measures],
            )
            for name in self.names
        ]
        long_df = wide_df.select(
            "run_date", *keys, inline(array(*period_structs))
        ).filter("planned IS NOT NULL")
        return long_df.selectExpr("run_date", "period", *keys, *measures).withColumn(
            "pct", pct()
        )

    def completed(
        self, long_df: DataFrame, measures: Sequence[str] = COUNT_COLUMNS
    ) -> DataFrame:
        """Zero-fill missing periods in ``stacked`` output that has no grouping keys."""
        period_keys = [(period.run_date, period.name) for period in self._periods]
        all_periods = create_local_df(
            self.spark, period_keys, schema(run_date=DATE, period=TEXT)
        )
        metrics = broadcast_if_small(long_df, no_larger_than=all_periods)
        return all_periods.join(metrics, ["run_date", "period"], "left").fillna(
            0, list(measures)
        )

    @cached_property
    def _runs_of_spans(self) -> DataFrame:
        rows = [
            (*key, *(name in period_names for name in self.names))
            for key, period_names in self._members.items()
        ]
        flag_fields = {f"in_{name}": BOOLEAN for name in self.names}
        return create_local_df(
            self.spark, rows, schema(span=DATE, run_date=DATE, **flag_fields)
        )

    @cached_property
    def _members(self) -> dict[tuple[date, date], set[str]]:
        """Mapping from ``(span, run_date)`` to the names of the run's periods that contain the span."""
        membership = defaultdict(set)
        for period in self._periods:
            for span in self._edges[
                bisect_left(self._edges, period.start) : bisect_left(
                    self._edges, period.end
                )
            ]:
                membership[span, period.run_date].add(period.name)
        return membership


def _build_calendar(spark: SparkSession, run_dates: Iterable[date]) -> DataFrame:
    return with_calendar_columns(
        create_local_df(
            spark, [(run_date,) for run_date in run_dates], SCHEMAS["run_dates"]
        )
    )
