"""Group customers into families and collaborators into territories using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit

from route_adherence.functions.measures import sum_columns
from route_adherence.functions.text import clean_name
from route_adherence.operators.components import components
from route_adherence.operators.joins import lookup
from route_adherence.sources.scratch import materialize
from route_adherence.stores.routes import MIN_REGULAR_DAYS, regular_stops


def build_customer_families(
    customer_groups: DataFrame, customers: DataFrame
) -> DataFrame:
    """Assign each customer to a family: all customers connected to it through economic groups or chains."""
    group_links = customer_groups.select(
        "customer_code", concat(lit("group "), clean_name("group_name"))
    )
    chain_links = customers.select(
        "customer_code", concat(lit("chain "), col("chain_code").cast("string"))
    )
    links = materialize(
        group_links.union(chain_links)
        .toDF("link", "node")
        .filter("link IS NOT NULL")
        .distinct()
    )
    # Use groups and chains as nodes rather than customers, so even the largest chain is a single node.
    nodes = components(links.filter("node IS NOT NULL"))
    node_counts = nodes.groupBy("component").agg(
        count_if(col("node").startswith("group ")).alias("group_count"),
        count_if(col("node").startswith("chain ")).alias("chain_count"),
    )
    customer_to_node = links.groupBy(col("link").alias("customer_code")).agg(
        F.min("node").alias("node")
    )
    members = materialize(lookup(customer_to_node, nodes, "node", "left").drop("node"))
    sizes = members.groupBy("component").agg(
        F.min("customer_code").alias("least"), count("*").alias("size")
    )
    families = sizes.join(node_counts, "component")
    return lookup(
        members, families, "component", "left", stored=True, no_larger_than=nodes
    ).selectExpr(
        "customer_code",
        "coalesce(least, customer_code) AS family_code",
        "coalesce(size, 1) AS family_size",
        "coalesce(group_count, 0) AS group_count",
        "coalesce(chain_count, 0) AS chain_count",
    )


def build_territories(
    eligible: DataFrame, min_days: int = MIN_REGULAR_DAYS
) -> DataFrame:
    """Group collaborators connected by regular stops into territories, each named after the member who sorts first."""
    links = materialize(regular_stops(eligible, min_days).toDF("node", "link"))
    collaborators = components(links)
    # All visitors of a store share a territory, so count the store once, under the visitor who sorts first.
    first_visitors = links.groupBy("link").agg(F.min("node").alias("node"))
    store_counts = first_visitors.groupBy("node").agg(count("*").alias("store_count"))
    totals = (
        collaborators.join(store_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("territory"),
            count("*").alias("collaborators"),
            *sum_columns("store_count"),
        )
    )
    assignments = lookup(
        collaborators, totals, "component", stored=True, no_larger_than=collaborators
    )
    return assignments.selectExpr(
        "node AS collaborator", "territory", "collaborators", "store_count"
    )
