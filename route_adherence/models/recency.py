"""Recency measured relative to the latest date in the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit, unix_date

# Collaborators with no visit in this many days are considered inactive and are assigned no new work.
ACTIVE_DAYS = 14


def days_ago(date_col: str, visits: DataFrame) -> Column:
    """Return the number of days from ``date_col`` to the reference date, or 0 for later dates.

    The reference date is the latest ``visit_date`` in ``visits`` within Tukey's outer fence, so that
    clock errors and placeholder dates cannot inflate the age of all other rows.
    """
    daily_counts = visits.groupBy(unix_date("visit_date").alias("day")).count()
    summary = daily_counts.selectExpr(
        "collect_list(day) AS days",
        "percentile(day, array(0.25, 0.75), count) AS quartiles",
    )
    fence = "quartiles[1] + 3 * (quartiles[1] - quartiles[0])"
    (reference_day,) = summary.selectExpr(
        f"coalesce(array_max(filter(days, day -> day <= {fence})), 0)"
    ).first()
    return greatest(reference_day - unix_date(date_col), lit(0))
