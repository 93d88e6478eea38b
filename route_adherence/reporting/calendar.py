"""Reporting calendar: the send schedule and the date ranges each report covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_add,
    date_format,
    date_sub,
    trunc,
    when,
)

MONDAY, SUNDAY = 0, 6


def with_calendar_columns(run_dates: DataFrame) -> DataFrame:
    """Add schedule flags, period boundaries (end-exclusive) and labels to each ``run_date``.

    Reports are sent Monday to Saturday and cover the previous working day, ``ref_date``. The month
    period runs from the first of that day's month up to the run date, so a Monday run includes the
    preceding Sunday, even if that Sunday falls in the next month.
    """
    weekday = F.weekday("run_date")
    ref_date = date_sub("run_date", when(weekday == MONDAY, 2).otherwise(1))
    week_start = trunc(ref_date, "week")
    week_label_parts = [
        date_format(day, "dd/MM") for day in (week_start, date_add(week_start, 5))
    ]
    return run_dates.select("run_date").withColumns(
        {
            "is_send_day": weekday != SUNDAY,
            "directors_due": weekday == MONDAY,
            "ref_date": ref_date,
            "month_start": trunc(ref_date, "month"),
            "month_end": col("run_date"),
            "week_start": week_start,
            "week_end": date_add(week_start, 6),
            "day_label": date_format(ref_date, "dd/MM"),
            "month_label": date_format(ref_date, "MM"),
            "week_label": concat_ws(" a ", *week_label_parts),
        }
    )


def reporting_calendar(run_dates: DataFrame) -> DataFrame:
    """Apply ``with_calendar_columns`` to the distinct run dates, including Sundays."""
    return with_calendar_columns(run_dates.select("run_date").distinct())
