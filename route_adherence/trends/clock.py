"""Adherence by weekday and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, hour, weekday, when

from route_adherence.functions.dates import has_clock_time
from route_adherence.functions.measures import COUNT_COLUMNS, pct, sum_columns
from route_adherence.functions.visits import LOCATED_CHECKIN


def by_weekday_and_hour(eligible: DataFrame) -> DataFrame:
    """Compute adherence per weekday (Monday is 0) and hour; visits recorded without a time have a null hour."""
    time_columns = {
        "weekday_no": weekday("visit_date"),
        "hour_no": when(has_clock_time(), hour("visit_ts")),
    }
    return (
        eligible.withColumns(time_columns)
        .groupBy(*time_columns)
        .agg(
            *sum_columns(*COUNT_COLUMNS),
            count_if(col("checkin_type") == LOCATED_CHECKIN).alias("with_gps"),
        )
        .select(*time_columns, *COUNT_COLUMNS, pct().alias("pct"), "with_gps")
    )
