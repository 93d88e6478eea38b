"""Parsing and matching of free-text store labels. Visits are pre-aggregated so each label is parsed only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    to_date,
    trim,
    when,
)

from route_adherence.functions.dates import interval_since_epoch
from route_adherence.functions.measures import sum_columns
from route_adherence.functions.visits import UNKNOWN_CUSTOMER, customer_code, store_name
from route_adherence.operators.eligibility import filter_coded_stores
from route_adherence.operators.joins import lookup
from route_adherence.sources.scratch import materialize


def label_codes(visits: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each distinct label with its customer code and whether that code exists in the customer master."""
    known_codes = customers.groupBy("customer_code").agg(lit(True).alias("known"))
    labels = _aggregate_labels(visits).select(
        "store_label", "customer_code", "visit_count"
    )
    joined = lookup(labels, known_codes, "customer_code", "left")
    return joined.selectExpr(*labels.columns, "known IS NOT NULL AS in_customers")


def build_store_directory(visits: DataFrame) -> DataFrame:
    """Return one row per coded store with its latest name, name and visit counts, and first and last visit dates."""
    aggregates = [
        *sum_columns("visit_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    labels = filter_coded_stores(materialize(_aggregate_labels(visits)))
    name_stats = labels.groupBy("customer_code", store_name().alias("name")).agg(
        *aggregates
    )
    latest_first = struct(
        isnull("last_ts"), -interval_since_epoch(col("last_ts")), "name"
    )
    return name_stats.groupBy("customer_code").agg(
        F.min(when(isnotnull("name"), latest_first))["name"].alias("store_name"),
        count("name").alias("name_count"),
        *sum_columns("visit_count"),
        to_date(F.min("first_ts")).alias("first_date"),
        to_date(F.max("last_ts")).alias("last_date"),
    )


def link_uncoded_labels(visits: DataFrame) -> DataFrame:
    """Match labels without a code to store names, using the full label or its suffix after a hyphen.

    A label is linked only if it has exactly one candidate store. Stores are counted per name before
    the join, which avoids a many-to-many fan-out when thousands of stores and labels share a name.
    """
    labels = materialize(
        _aggregate_labels(visits).select("store_label", "customer_code", "visit_count")
    )
    names = filter_coded_stores(labels).select(
        lower(store_name()).alias("name"), "customer_code"
    )
    names = materialize(names.filter("name IS NOT NULL").distinct())
    suffix_keys = names.withColumnRenamed("name", "tail")
    # Avoid double-counting a store that matches both the suffix and the full label.
    full_keys = names.withColumn("tail", store_name("name")).join(
        suffix_keys, ["tail", "customer_code"], "left_anti"
    )

    uncoded = labels.filter(
        f"customer_code = {UNKNOWN_CUSTOMER} AND store_label IS NOT NULL"
    )
    normalized = uncoded.withColumns(
        {"name": lower(trim("store_label")), "tail": lower(store_name())}
    )
    with_name_matches = lookup(
        normalized, _count_stores_by(full_keys, "name"), "name", "left", stored=True
    )
    return (
        lookup(with_name_matches, _count_stores_by(suffix_keys, "tail"), "tail", "left")
        .withColumn(
            "candidate_count",
            expr("coalesce(name_stores, 0) + coalesce(tail_stores, 0)"),
        )
        .selectExpr(
            "store_label",
            "visit_count",
            "candidate_count",
            "if(candidate_count = 1, coalesce(name_code, tail_code), NULL) AS customer_code",
        )
    )


def _aggregate_labels(visits: DataFrame) -> DataFrame:
    return (
        visits.groupBy("store_label")
        .agg(
            count("*").alias("visit_count"),
            F.min("visit_ts").alias("first_ts"),
            F.max("visit_ts").alias("last_ts"),
        )
        .withColumn("customer_code", customer_code())
    )


def _count_stores_by(names: DataFrame, key: str) -> DataFrame:
    return names.groupBy(key).agg(
        count("*").alias(f"{key}_stores"), F.min("customer_code").alias(f"{key}_code")
    )
