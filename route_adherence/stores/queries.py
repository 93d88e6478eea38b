"""Query entry points that run the store and route analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from route_adherence.dataset import Dataset
from route_adherence.stores import chains, labels, routes, service


def visit_customer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store label's customer code and whether it exists in the customer master."""
    data = Dataset(spark, data_dir)
    return labels.label_codes(data.visits, data.customers)


def store_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store dimension from the visits' store labels."""
    return labels.build_store_directory(Dataset(spark, data_dir).visits)


def uncoded_label_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link labels without a parsable code to stores where the name match is unambiguous."""
    return labels.link_uncoded_labels(Dataset(spark, data_dir).visits)


def adherence_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly adherence for each store."""
    return service.monthly_adherence(Dataset(spark, data_dir).eligible)


def store_service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's gaps between visits to identify underserved stores."""
    return service.compute_service_gaps(Dataset(spark, data_dir).eligible)


def missed_visit_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each missed store day had a recovery visit within a week."""
    data = Dataset(spark, data_dir)
    return service.find_recovery_visits(data.classified, data.holidays)


def missed_visit_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stores by missed visits, with the cumulative share of the total."""
    return service.rank_stores_by_missed_visits(Dataset(spark, data_dir).eligible)


def area_chain_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adherence by area and retail chain."""
    data = Dataset(spark, data_dir)
    return chains.adherence_by_area(
        data.eligible, data.area_map, data.customers, data.chains
    )


def chain_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each chain's routed, served and unrouted stores per month."""
    data = Dataset(spark, data_dir)
    return chains.monthly_coverage(data.eligible, data.customers)


def off_route_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often collaborators replace planned stops with off-route visits."""
    data = Dataset(spark, data_dir)
    return routes.count_substitutions(data.classified, data.holidays)


def route_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the week-over-week change in each collaborator's set of stores."""
    return routes.stability(Dataset(spark, data_dir).eligible)


def overlapping_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of collaborators who regularly cover the same stores."""
    return routes.find_route_overlaps(Dataset(spark, data_dir).eligible)
