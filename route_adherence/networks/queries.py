"""Query entry points that run the network analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from route_adherence.dataset import Dataset
from route_adherence.networks import clusters, command_chain


def reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's supervisor, top leader and depth, flagging cycles in the hierarchy."""
    return command_chain.build_reporting_lines(Dataset(spark, data_dir).visits)


def adherence_by_org_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up adherence over each leader's entire organisation."""
    data = Dataset(spark, data_dir)
    return command_chain.organisation_adherence(data.visits, data.eligible)


def customer_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into families connected by overlapping groups and chains."""
    data = Dataset(spark, data_dir)
    return clusters.build_customer_families(data.customer_groups, data.customers)


def route_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the field force into territories that share no regular store and can be planned independently."""
    return clusters.build_territories(Dataset(spark, data_dir).eligible)
