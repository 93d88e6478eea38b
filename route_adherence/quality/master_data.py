"""Data quality checks for manually maintained master data: the leader roster and the watch list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lower,
    when,
)

from route_adherence.dataset import Dataset
from route_adherence.functions.measures import sum_columns
from route_adherence.functions.phones import is_dialable
from route_adherence.functions.text import clean_name, strip
from route_adherence.operators.joins import lookup
from route_adherence.reporting.recipients import contact_phones
from route_adherence.reporting.units import CHAIN, GROUP
from route_adherence.sources.scratch import materialize


def find_roster_issues(data: Dataset) -> DataFrame:
    """Return one row per leader in ``area_map`` and failed check on their area, phone numbers or visits."""
    leaders = (
        data.area_map.filter("supervisor IS NOT NULL")
        .groupBy("supervisor")
        .agg(
            count("*").alias("area_rows"),
            bool_or(clean_name("area").isNull()).alias("blank_area"),
        )
    )
    visit_counts = data.visits.groupBy("supervisor").agg(
        count("*").alias("visit_count")
    )
    checks = {
        "several_area_rows": "area_rows > 1",
        "no_area": "blank_area",
        "no_phone": "phones IS NULL",
        "several_phones": "phones > 1",
        "bad_phone": "NOT dialable",
        "shared_phone": "most_holders > 1",
        "no_visits": "visit_count IS NULL",
    }
    issues = array_compact(
        array(*[when(expr(condition), issue) for issue, condition in checks.items()])
    )
    leader_stats = leaders.join(_summarize_phones(data), "supervisor", "left").join(
        visit_counts, "supervisor", "left"
    )
    return leader_stats.select("supervisor", explode(issues).alias("issue"))


def watch_list_coverage(data: Dataset) -> DataFrame:
    """Count matched customers, their visits, and customers missed due to case or padding, per watch-list entry."""
    entry_keys = ["unit_kind", "unit_name"]
    entries = data.watch_list.select(*entry_keys).distinct()
    group_customers = _join_on_normalized_name(
        data.customer_groups, "group_name", entries, GROUP
    )
    matched_chains = materialize(
        _join_on_normalized_name(data.chains, "chain_name", entries, CHAIN).distinct()
    )
    chain_customers = lookup(
        data.customers, matched_chains, "chain_code", stored=True
    ).drop("chain_code")
    matched_customers = (
        group_customers.unionByName(chain_customers)
        .filter("customer_code IS NOT NULL")
        .groupBy(*entry_keys, "customer_code")
        .agg(bool_or("exact").alias("exact"))
    )
    visit_counts = data.classified.groupBy("customer_code").agg(
        *sum_columns("visit_count")
    )
    return (
        matched_customers.join(visit_counts, "customer_code", "left")
        .unionByName(entries, allowMissingColumns=True)
        .groupBy(*entry_keys)
        .agg(
            count_if("exact").alias("customer_count"),
            count_if(~col("exact")).alias("near_miss_count"),
            expr("coalesce(sum(visit_count) FILTER (WHERE exact), 0) AS visit_count"),
        )
    )


def _summarize_phones(data: Dataset) -> DataFrame:
    """Summarize each mapped leader's phone numbers: count, whether all are dialable, and max leaders per number."""
    phones = (
        contact_phones(data.leader_phones, data.rules)
        .filter("phone != ''")
        .drop("raw_phone")
        .distinct()
    )
    roster_phones = lookup(
        phones, data.area_map.select("supervisor").distinct(), "supervisor", "left_semi"
    )
    leaders_per_phone = roster_phones.groupBy("phone").agg(count("*").alias("holders"))
    return (
        lookup(roster_phones, leaders_per_phone, "phone")
        .groupBy("supervisor")
        .agg(
            count("*").alias("phones"),
            bool_and(is_dialable(col("phone"), data.rules)).alias("dialable"),
            F.max("holders").alias("most_holders"),
        )
    )


def _join_on_normalized_name(
    df: DataFrame, name_col: str, entries: DataFrame, kind: str
) -> DataFrame:
    """Join to entries of ``kind`` by name, ignoring case and padding; ``exact`` flags exact matches."""
    normalized_entries = entries.filter(col("unit_kind") == kind).withColumn(
        "loose", lower(strip("unit_name"))
    )
    matched = lookup(
        df.withColumn("loose", lower(strip(name_col))),
        normalized_entries,
        "loose",
        stored=True,
    )
    return matched.withColumn("exact", col(name_col) == col("unit_name")).drop(
        "loose", name_col
    )
