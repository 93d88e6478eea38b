"""Daily report components exposed as queries, for every date in the data directory's ``run_dates``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from route_adherence.dataset import Dataset
from route_adherence.operators.ordering import with_row_number
from route_adherence.reporting import adherence, calendar, ranges
from route_adherence.reporting.periods import Periods
from route_adherence.settings import Rules
from route_adherence.sources.scratch import materialize


def reporting_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule flags, period boundaries and labels for each run."""
    return calendar.reporting_calendar(Dataset(spark, data_dir).run_dates)


def adherence_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute company-wide adherence per run and period, including periods with no visits."""
    _, periods, visits = _open(spark, data_dir)
    return periods.completed(periods.stacked(adherence.overall(visits, periods), []))


def adherence_by_area(
    spark: SparkSession, data_dir: str, *, area: str | None = None
) -> DataFrame:
    """Compute adherence per area and period, numbered in area name order, optionally filtered to ``area``."""
    data, periods, visits = _open(spark, data_dir)
    metrics = periods.stacked(
        adherence.by_area(visits, data.area_map, periods, area), ["area"]
    )
    ranked = with_row_number(
        metrics, ["run_date", "period"], ["area"], listed_in=data.area_map
    )
    return ranked.select(
        "run_date", "period", "area", "position", "done", "planned", "pct"
    )


def adherence_by_leader(
    spark: SparkSession, data_dir: str, *, supervisor: str | None = None
) -> DataFrame:
    """Compute adherence of each supervisor's direct team per period, optionally filtered to ``supervisor``."""
    data, periods, visits = _open(spark, data_dir)
    return periods.stacked(
        adherence.by_leader(visits, data.area_map, periods, supervisor),
        ["supervisor", "area"],
    )


def adherence_by_leader_collaborator(
    spark: SparkSession, data_dir: str, *, supervisor: str | None = None
) -> DataFrame:
    """Compute adherence per supervisor, collaborator and period, optionally filtered to ``supervisor``."""
    _, periods, visits = _open(spark, data_dir)
    metrics = adherence.by_leader_collaborator(visits, periods, supervisor)
    return periods.stacked(metrics, ["supervisor", "collaborator"])


def adherence_by_area_collaborator(
    spark: SparkSession, data_dir: str, *, area: str | None = None
) -> DataFrame:
    """Compute adherence per area, collaborator and period, optionally filtered to ``area``."""
    data, periods, visits = _open(spark, data_dir)
    metrics = adherence.by_area_collaborator(visits, data.area_map, periods, area)
    return periods.stacked(metrics, ["area", "collaborator"])


def adherence_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adherence at every grain for each range in ``date_ranges``, such as campaigns or pay periods."""
    data = Dataset(spark, data_dir)
    return ranges.adherence_in_ranges(data, data.date_ranges)


def _open(spark: SparkSession, data_dir: str) -> tuple[Dataset, Periods, DataFrame]:
    data = Dataset(spark, data_dir)
    periods = Periods.listed_in(data.run_dates)
    return data, periods, periods.visits(data.eligible)


def _with_message_limit(
    spark: SparkSession, data_dir: str, entries_per_message: int | None
) -> Dataset:
    return Dataset(
        spark,
        data_dir,
        rules=replace(
            Rules.from_session(spark), entries_per_message=entries_per_message
        ),
    )
