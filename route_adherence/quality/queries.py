"""Data quality checks exposed as queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from route_adherence.dataset import Dataset
from route_adherence.quality import (
    back_office,
    checkins,
    completeness,
    master_data,
    names,
    reconciliation,
    repeats,
)
from route_adherence.reporting.periods import Periods


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits excluded from each supervisor's monthly metrics, by exclusion reason."""
    data = Dataset(spark, data_dir)
    return reconciliation.eligibility_funnel(data.classified, data.holidays)


def area_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's area totals with the overall total."""
    data = Dataset(spark, data_dir)
    return reconciliation.reconcile_area_totals(data.eligible, data.area_map)


def late_visit_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving visits have changed the metrics each run reported."""
    data = Dataset(spark, data_dir)
    return reconciliation.compute_restatement(
        data.eligible, Periods.listed_in(data.run_dates)
    )


def repeated_visit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate visit IDs and report whether their records conflict."""
    data = Dataset(spark, data_dir)
    return repeats.find_duplicate_ids(data.visits, data.rules)


def deduplicated_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly adherence per supervisor using only the latest record for each visit."""
    data = Dataset(spark, data_dir)
    return repeats.deduplicated_adherence(data.visits, data.holidays, data.rules)


def unmapped_supervisor_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supervisors with no area mapping and suggest the closest matching leader."""
    data = Dataset(spark, data_dir)
    return names.match_unmapped_supervisors(data.visits, data.area_map)


def collaborator_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collaborators whose visits are split across name variants, with the preferred spelling."""
    return names.find_collaborator_variants(Dataset(spark, data_dir).visits)


def roster_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the issues in each leader's area and phone records."""
    return master_data.find_roster_issues(Dataset(spark, data_dir))


def watch_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers and visits for each group and chain on the watch list."""
    return master_data.watch_list_coverage(Dataset(spark, data_dir))


def rapid_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with implausibly short intervals between check-ins at different stores."""
    return checkins.find_rapid_checkins(Dataset(spark, data_dir).classified)


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of pending back-office corrections on each supervisor's monthly adherence."""
    return back_office.correction_impact(Dataset(spark, data_dir))


def silent_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collaborators who usually work on the reported weekday but synced no visits, so the report omits them."""
    data = Dataset(spark, data_dir)
    return completeness.silent_collaborators(data, data.run_dates)
