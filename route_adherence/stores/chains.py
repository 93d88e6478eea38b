"""Adherence and coverage for all retail chains, regardless of the watch list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
)

from route_adherence.functions.dates import month_start
from route_adherence.functions.measures import COUNT_COLUMNS, pct, sum_columns
from route_adherence.functions.text import clean_name
from route_adherence.operators.areas import sum_by_area
from route_adherence.operators.eligibility import filter_coded_stores
from route_adherence.operators.joins import (
    lookup,
    deduplicate_with_weight,
    weighted_sums,
)
from route_adherence.sources.scratch import materialize_with_metrics


def adherence_by_area(
    eligible: DataFrame, area_map: DataFrame, customers: DataFrame, chains: DataFrame
) -> DataFrame:
    """Compute adherence by area and chain name, aggregating after each join to keep join inputs small."""
    stores = deduplicate_with_weight(
        customers.filter("chain_code IS NOT NULL"), "customer_code", "chain_code"
    )
    chain_names = deduplicate_with_weight(
        chains, "chain_code", clean_name("chain_name").alias("chain")
    ).filter("chain IS NOT NULL")
    by_store = lookup(
        eligible.groupBy("supervisor", "customer_code").agg(
            *sum_columns(*COUNT_COLUMNS)
        ),
        stores,
        "customer_code",
    )
    by_code = by_store.groupBy("supervisor", "chain_code").agg(
        *weighted_sums(*COUNT_COLUMNS)
    )
    by_name = (
        lookup(by_code, chain_names, "chain_code")
        .groupBy("supervisor", "chain")
        .agg(*weighted_sums(*COUNT_COLUMNS))
    )
    return sum_by_area(by_name, area_map, ["chain"]).withColumn("pct", pct())


def monthly_coverage(eligible: DataFrame, customers: DataFrame) -> DataFrame:
    """Count each chain's routed, served and unrouted stores for every month with visits."""
    chain_stores = (
        filter_coded_stores(customers)
        .select("customer_code", "chain_code")
        .dropna()
        .distinct()
    )
    store_months, metrics = materialize_with_metrics(
        eligible.groupBy("customer_code", month_start()).agg(
            bool_or("is_done").alias("served")
        ),
        months=collect_set("month_start").cast("array<string>"),
    )
    coverage = (
        store_months.join(chain_stores, "customer_code")
        .groupBy("chain_code", "month_start")
        .agg(count("*").alias("routed"), count_if("served").alias("served"))
    )
    months = lit(sorted(metrics["months"])).cast("array<date>")
    return (
        chain_stores.groupBy("chain_code")
        .agg(count("*").alias("store_count"))
        .withColumn("month_start", explode(months))
        .join(coverage, ["chain_code", "month_start"], "left")
        .fillna(0, ["routed", "served"])
        .withColumn("left_out", col("store_count") - col("routed"))
    )
