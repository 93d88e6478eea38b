"""Approximate distinct counts of stores served, computed from stored daily sketches.

Distinct counts are not additive, but HyperLogLog sketches are mergeable, so any combination of
areas and days can be queried without rescanning the visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg
from pyspark.sql.types import BinaryType

from route_adherence.functions.dates import month_start
from route_adherence.operators.areas import join_areas
from route_adherence.operators.eligibility import filter_coded_stores
from route_adherence.sources.dated_table import DatedTable
from route_adherence.sources.schemas import DATE, TEXT, schema

# 2^14 registers give a standard error of 0.8%; a few thousand stores are counted almost exactly.
SKETCH_BITS = 14


def sketch_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the table that stores ``build_daily_sketches`` output. Use ``replace`` to refresh individual days."""
    return DatedTable(
        spark,
        path,
        schema(area=TEXT, visit_date=DATE, stores=BinaryType()),
        "visit_date",
    )


def build_daily_sketches(eligible: DataFrame, area_map: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of stores served per area and day."""
    completed_visits = filter_coded_stores(eligible.filter("is_done"))
    sketch = hll_sketch_agg("customer_code", SKETCH_BITS).alias("stores")
    supervisor_sketches = completed_visits.groupBy("supervisor", "visit_date").agg(
        sketch
    )
    return _merge_sketches(
        join_areas(supervisor_sketches, area_map).groupBy("area", "visit_date")
    )


def estimate_monthly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stores served per area and month. A null in either column marks a total over that dimension."""
    monthly = _merge_sketches(sketches.groupBy("area", month_start()))
    totals = _merge_sketches(monthly.cube("area", "month_start"))
    return totals.select(
        "area", "month_start", hll_sketch_estimate("stores").alias("stores_served")
    )


def _merge_sketches(sketches: GroupedData) -> DataFrame:
    return sketches.agg(hll_union_agg("stores").alias("stores"))
