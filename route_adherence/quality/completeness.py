"""Check whether a run's data is complete enough to send reports.

A report only lists collaborators with visits on its reference date. A collaborator whose device has not synced is
omitted rather than shown at 0%, and their area's adherence is computed without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, date_sub, expr, size

from route_adherence.dataset import Dataset
from route_adherence.operators.areas import join_areas
from route_adherence.operators.eligibility import (
    filter_named_collaborators,
    exclude_holidays,
)
from route_adherence.operators.joins import lookup
from route_adherence.reporting.calendar import reporting_calendar
from route_adherence.sources.scratch import materialize

_REPORT_KEYS = ["run_date", "area"]

# A visit is available to a run if it synced before the run date or has no sync timestamp.
_SYNCED_BEFORE_RUN = "untimed OR synced_on < run_date"


def silent_collaborators(
    data: Dataset, run_dates: DataFrame, lookback_weeks: int = 3, min_weeks: int = 2
) -> DataFrame:
    """Find collaborators expected in an area who, as of the run, have no visits of any kind for its reference date.

    A collaborator is expected if they have synced eligible visits in the area on the same weekday in at least
    ``min_weeks`` of the previous ``lookback_weeks``. ``area_expected`` and ``area_silent`` distinguish one missing
    device from an area-wide outage. Runs that report on a holiday are skipped. Visits are scanned once.
    """
    send_days = (
        reporting_calendar(run_dates)
        .filter("is_send_day")
        .selectExpr("run_date", "ref_date AS visit_date")
    )
    run_weeks = exclude_holidays(send_days, data.holidays).selectExpr(
        "*", f"explode(sequence(0, {lookback_weeks})) AS weeks_back"
    )
    lookback_dates = materialize(
        run_weeks.withColumn(
            "visit_date", date_sub("visit_date", 7 * col("weeks_back"))
        )
    )

    visits = lookup(
        filter_named_collaborators(data.classified),
        lookback_dates,
        "visit_date",
        "left_semi",
        stored=True,
    )
    sync_aggs = [
        expr("bool_or(synced_ts IS NULL) AS untimed"),
        expr("date(min(synced_ts)) AS synced_on"),
    ]
    collaborator_days = materialize(
        visits.groupBy("collaborator", "supervisor", "visit_date", "on_route").agg(
            *sync_aggs
        )
    )

    def filter_synced_before_run(df: DataFrame, week_filter: str) -> DataFrame:
        return lookup(
            df, lookback_dates.filter(week_filter), "visit_date", stored=True
        ).filter(_SYNCED_BEFORE_RUN)

    eligible_days = exclude_holidays(
        collaborator_days.filter("on_route"), data.holidays
    )
    history = join_areas(
        filter_synced_before_run(eligible_days, "weeks_back > 0"),
        data.area_map,
        mapped_only=True,
    )
    active_weeks = history.groupBy(*_REPORT_KEYS, "collaborator").agg(
        size(collect_set("weeks_back")).alias("weeks")
    )
    synced = (
        filter_synced_before_run(collaborator_days, "weeks_back = 0")
        .selectExpr("run_date", "collaborator", "true AS heard")
        .distinct()
    )
    expected = materialize(
        active_weeks.filter(col("weeks") >= min_weeks).join(
            synced, ["run_date", "collaborator"], "left"
        )
    )

    area_aggs = [
        expr("count(*) AS area_expected"),
        expr("count_if(heard IS NULL) AS area_silent"),
    ]
    missing = lookup(
        expected.filter("heard IS NULL"),
        expected.groupBy(*_REPORT_KEYS).agg(*area_aggs),
        _REPORT_KEYS,
        stored=True,
    )
    return missing.select(*_REPORT_KEYS, "collaborator", "area_expected", "area_silent")
