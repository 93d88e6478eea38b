"""Query entry points that run the trend analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from route_adherence.dataset import Dataset
from route_adherence.trends import areas, clock, collaborators, supervisors


def adherence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly adherence from company level down to each collaborator, in one drill-down table."""
    data = Dataset(spark, data_dir)
    return areas.monthly_rollup(data.eligible, data.area_map)


def rolling_area_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's daily adherence with its 7-day and 28-day rolling adherence."""
    data = Dataset(spark, data_dir)
    return areas.rolling_adherence(data.eligible, data.area_map)


def area_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an area fell far below its recent baseline, such as unlisted local holidays."""
    data = Dataset(spark, data_dir)
    return areas.detect_anomalies(data.eligible, data.area_map)


def adherence_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's contribution to the monthly adherence change, split into rate and mix effects."""
    data = Dataset(spark, data_dir)
    return areas.decompose_monthly_change(data.eligible, data.area_map)


def supervisor_weekly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all supervisors by weekly adherence."""
    return supervisors.weekly_ranking(Dataset(spark, data_dir).eligible)


def supervisor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collaborator's supervisor assignments with their validity periods."""
    return supervisors.build_supervisor_history(Dataset(spark, data_dir).classified)


def adherence_band_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collaborators by month-over-month band transition."""
    data = Dataset(spark, data_dir)
    return collaborators.count_band_transitions(data.eligible, data.rules)


def lowest_collaborators_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five collaborators with the lowest adherence per area and month."""
    data = Dataset(spark, data_dir)
    return collaborators.lowest_by_area(data.eligible, data.area_map)


def low_adherence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collaborator's streaks of three or more working days in the lowest band."""
    data = Dataset(spark, data_dir)
    return collaborators.find_low_streaks(data.eligible, data.rules)


def starter_cohort_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and adherence over time for each weekly cohort of new collaborators."""
    return collaborators.starter_cohorts(Dataset(spark, data_dir).eligible)


def weekday_hour_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adherence and the number of GPS check-ins per weekday and hour."""
    return clock.by_weekday_and_hour(Dataset(spark, data_dir).eligible)
