"""Classify visits and filter to those that count towards adherence."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, to_date

from route_adherence.functions.text import has_text, fast_strip
from route_adherence.functions.visits import (
    UNKNOWN_CUSTOMER,
    customer_code,
    is_done,
    on_route,
)
from route_adherence.settings import DEFAULT_RULES, Rules
from route_adherence.sizing import fits_broadcast


def classify_visits(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the derived visit columns shared by all jobs; Spark prunes any that a job does not use.

    Adds ``visit_date``, ``on_route``, ``is_done`` and ``customer_code``, plus the 0/1 counts
    ``visit_count``, ``done``, ``missed`` and ``planned``. Only visits with an ID count as
    planned, so completed visits without one can push adherence above 100%.

    Landed visits keep their existing ``visit_date`` and ``customer_code``, which allows partition
    pruning on date filters and avoids reading the customer label.
    """
    fallback_columns = {
        "customer_code": customer_code(),
        "visit_date": to_date("visit_ts"),
    }
    derived_columns = {"on_route": on_route(), "is_done": is_done(rules)}
    derived_columns |= {
        name: value
        for name, value in fallback_columns.items()
        if name not in visits.columns
    }
    return visits.withColumns(derived_columns).selectExpr(
        "*",
        "1L AS visit_count",
        "bigint(is_done) AS done",
        "bigint(NOT is_done) AS missed",
        "bigint(visit_id IS NOT NULL) AS planned",
    )


def eligible(classified: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return timestamped, on-route visits, excluding holidays. Duplicate rows are kept and counted."""
    return exclude_holidays(
        classified.filter("visit_ts IS NOT NULL AND on_route"), holidays
    )


def exclude_holidays(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Drop the rows whose ``visit_date`` is a holiday."""
    dates = holidays.selectExpr("holiday_date AS visit_date")
    # Dates have low cardinality, so even a large table is safe to broadcast once deduplicated.
    return df.join(
        broadcast(dates if fits_broadcast(dates) else dates.distinct()),
        "visit_date",
        "left_anti",
    )


def filter_by_period(classified: DataFrame, start: date, end: date) -> DataFrame:
    """Return the visits dated in ``[start, end)``. The predicate is pushed down to the file scan."""
    return classified.filter((col("visit_date") >= start) & (col("visit_date") < end))


def filter_named_collaborators(df: DataFrame) -> DataFrame:
    """Trim ``collaborator`` and drop the rows where it is null or blank."""
    return df.filter(has_text("collaborator")).withColumn(
        "collaborator", fast_strip("collaborator")
    )


def filter_coded_stores(classified: DataFrame) -> DataFrame:
    """Drop the visits whose label has no parseable customer code."""
    return classified.filter(col("customer_code") != UNKNOWN_CUSTOMER)
