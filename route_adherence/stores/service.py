"""Store service metrics. Visits are pre-aggregated to one row per store and day to bound window partition size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, datediff, desc, expr, when

from route_adherence.functions.dates import count_distinct_days, month_start
from route_adherence.functions.measures import COUNT_COLUMNS, pct, sum_columns
from route_adherence.operators.eligibility import filter_coded_stores, exclude_holidays
from route_adherence.operators.ordering import OrderedGroups

_STORE_DAY_KEYS = ["customer_code", "visit_date"]


def monthly_adherence(eligible: DataFrame) -> DataFrame:
    """Compute adherence per customer code and month, with the number of days served and the last service date."""
    service_date = when(col("is_done"), col("visit_date"))
    return (
        eligible.groupBy("customer_code", month_start())
        .agg(
            *sum_columns(*COUNT_COLUMNS),
            count_distinct_days(service_date).alias("served_days"),
            F.max(service_date).alias("last_served"),
        )
        .select(
            "customer_code",
            "month_start",
            *COUNT_COLUMNS,
            pct().alias("pct"),
            "served_days",
            "last_served",
        )
    )


def compute_service_gaps(eligible: DataFrame) -> DataFrame:
    """Compute each store's longest gap in days between services and the visits missed since its last service."""
    daily = (
        filter_coded_stores(eligible)
        .groupBy(*_STORE_DAY_KEYS)
        .agg(*sum_columns("done", "missed"))
    )
    store_window = Window.partitionBy("customer_code").orderBy("visit_date")
    service_date = when(col("done") > 0, col("visit_date"))
    gap_columns = {
        "gap": datediff(
            service_date,
            F.max(service_date).over(
                store_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        ),
        "last_served": F.max(service_date).over(
            store_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    }
    return (
        daily.withColumns(gap_columns)
        .groupBy("customer_code")
        .agg(
            count(service_date).alias("served_days"),
            F.max("last_served").alias("last_served"),
            F.max("gap").alias("longest_gap"),
            expr("sum(if(visit_date <= last_served, 0, missed)) AS missed_since"),
        )
    )


def find_recovery_visits(
    classified: DataFrame, holidays: DataFrame, within_days: int = 7
) -> DataFrame:
    """Return each day a store was missed and not served, with its next service date if within ``within_days``.

    Only eligible visits count as missed, but any check-in counts as service, even off route or on a holiday.
    """
    daily = (
        filter_coded_stores(classified)
        .filter("visit_ts IS NOT NULL")
        .groupBy(*_STORE_DAY_KEYS)
        .agg(
            bool_or("is_done").alias("served"),
            expr("count_if(NOT is_done AND on_route) AS missed"),
        )
    )
    later_days_window = (
        Window.partitionBy("customer_code")
        .orderBy(desc("visit_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_service = F.min(when(col("served"), col("visit_date"))).over(later_days_window)
    missed_days = daily.withColumn("next_service", next_service).filter(
        "missed > 0 AND NOT served"
    )
    return (
        exclude_holidays(missed_days, holidays)
        .selectExpr(
            "customer_code",
            "visit_date AS missed_date",
            "missed",
            f"if(datediff(next_service, visit_date) <= {within_days}, next_service, NULL) AS recovered_on",
        )
        .withColumn("wait_days", datediff("recovered_on", "missed_date"))
    )


def rank_stores_by_missed_visits(eligible: DataFrame) -> DataFrame:
    """Rank stores by missed visits in descending order, with the running sum and cumulative share of all misses."""
    missed_counts = (
        filter_coded_stores(eligible.filter("NOT is_done"))
        .groupBy("customer_code")
        .agg(*sum_columns("missed"))
    )
    ranking = OrderedGroups(missed_counts, [], [-col("missed"), "customer_code"])
    ranked = (
        ranking.position("place")
        .running_sum("running_missed", "missed")
        .total("total", "missed")
        .rows()
    )
    return ranked.selectExpr(
        "* EXCEPT (total)", "running_missed / total AS running_share"
    )
