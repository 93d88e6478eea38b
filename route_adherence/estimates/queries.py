"""Approximate and sampling queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from route_adherence.dataset import Dataset
from route_adherence.estimates import frequent_misses, reach, sampling, sync_delay
from route_adherence.sources.scratch import new_folder


def approx_store_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stores served per area and month, including subtotals and a grand total."""
    data = Dataset(spark, data_dir)
    sketches = reach.sketch_table(spark, new_folder(spark, "store-sketches"))
    sketches.overwrite(reach.build_daily_sketches(data.eligible, data.area_map))
    return reach.estimate_monthly_reach(sketches.read())


def approx_sync_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 database sync delay of each area's visits, in seconds."""
    data = Dataset(spark, data_dir)
    return sync_delay.estimate_delay_quantiles(data.visits, data.area_map)


def approx_most_missed_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores estimated to account for at least 0.03% of all missed visits."""
    return frequent_misses.estimate_most_missed_stores(
        Dataset(spark, data_dir).eligible
    )


def manual_checkin_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five check-ins without location data per supervisor and month for field audits."""
    return sampling.draw_audit_sample(Dataset(spark, data_dir).eligible)


def area_adherence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's adherence with a 95% bootstrap confidence interval reflecting variation among its staff."""
    data = Dataset(spark, data_dir)
    return sampling.bootstrap_area_intervals(data.eligible, data.area_map)
