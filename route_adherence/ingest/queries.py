"""The ingest jobs exposed as queries. Each writes to a new shared scratch directory and reads the result back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from route_adherence.dataset import Dataset
from route_adherence.ingest import corrections, daily_counts, landing, snapshot
from route_adherence.sources.schemas import VISIT_CONTENT_FIELDS
from route_adherence.sources.scratch import new_folder


def source_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the source tables and return row, null and distinct counts per column."""
    return snapshot.profile_tables(
        snapshot.take_snapshot(Dataset(spark, data_dir), new_folder(spark, "snapshot"))
    )


def visits_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw visits and return the accepted and quarantined counts per day."""
    dataset = Dataset(spark, data_dir)
    dataset.verify("visits")
    result = landing.land_visits(
        dataset.visits, new_folder(spark, "landed"), new_folder(spark, "quarantine")
    )
    return landing.summarize_landing(result)


def eligible_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table: every eligible visit with its customer code and completion flag."""
    return landing.write_facts(
        Dataset(spark, data_dir).eligible, new_folder(spark, "facts")
    ).drop("visit_date")


def visit_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all back-office changes into a stored copy of the visit table and return the result."""
    dataset = Dataset(spark, data_dir)
    path = new_folder(spark, "corrected-visits")
    corrections.write_visits(dataset.visits, path)
    corrections.merge_changes(dataset.visit_changes, path)
    return corrections.corrected_visits(spark, path).select(
        *VISIT_CONTENT_FIELDS, "change_id"
    )


def daily_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the visits one sync month at a time and return the stored counts per day and supervisor."""
    table = daily_counts.counts_table(spark, new_folder(spark, "daily-counts"))
    daily_counts.refresh(table, Dataset(spark, data_dir).eligible)
    return daily_counts.read_counts(table)
