"""Detect check-ins that are too close in time to have been made on site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from route_adherence.functions.dates import has_clock_time, seconds
from route_adherence.operators.eligibility import filter_named_collaborators
from route_adherence.operators.ordering import OrderedGroups


def find_rapid_checkins(classified: DataFrame, max_seconds: int = 180) -> DataFrame:
    """Find collaborator-days with consecutive check-ins at different stores at most ``max_seconds`` apart."""
    partition_cols = ["collaborator", "visit_date"]
    order_cols = ["visit_ts", "store_label"]
    timed_visits = filter_named_collaborators(
        classified.filter(col("is_done") & has_clock_time())
    )
    checkins = timed_visits.filter("store_label IS NOT NULL").select(
        *partition_cols, *order_cols
    )
    with_previous = OrderedGroups(
        checkins, partition_cols, order_cols, no_larger_than=timed_visits, distinct=True
    ).previous("last", *order_cols)
    is_within_threshold = seconds(col("visit_ts") - col("last.visit_ts")) <= max_seconds
    is_different_store = col("store_label") != col("last.store_label")
    return (
        with_previous.rows()
        .groupBy(*partition_cols)
        .agg(
            count("*").alias("checkins"),
            count_if(is_within_threshold & is_different_store).alias("rapid"),
        )
        .filter("rapid > 0")
    )
