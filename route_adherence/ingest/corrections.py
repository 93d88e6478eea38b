"""Merge back-office inserts, updates and deletes into a stored visit table.

Each row stores the id of the change that wrote it, and a delete leaves a tombstone. A late or
replayed change therefore cannot overwrite a newer one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, to_date, when

from route_adherence.operators.joins import lookup
from route_adherence.operators.key_filter import KeyFilter
from route_adherence.operators.ordering import first_per_group
from route_adherence.sources.dated_table import DatedTable
from route_adherence.sources.schemas import (
    BOOLEAN,
    TIMESTAMP_NTZ,
    DATE,
    LONG,
    VISIT_CONTENT_FIELDS,
    schema,
)
from route_adherence.sources.scratch import materialize

DELETE = "D"

_STORED_SCHEMA = schema(
    **VISIT_CONTENT_FIELDS,
    synced_ts=TIMESTAMP_NTZ,
    change_id=LONG,
    deleted=BOOLEAN,
    visit_date=DATE,
)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest ``change_id`` for each visit."""
    return first_per_group(changes, ["visit_id"], [desc("change_id")])


def write_visits(visits: DataFrame, path: str) -> None:
    """Create or overwrite the table at ``path`` with uncorrected visits."""
    extra_columns = [
        "bigint(NULL) AS change_id",
        "false AS deleted",
        "date(visit_ts) AS visit_date",
    ]
    _visits_table(visits.sparkSession, path).overwrite(
        visits.selectExpr(*VISIT_CONTENT_FIELDS, "synced_ts", *extra_columns)
    )


def merge_changes(changes: DataFrame, path: str) -> None:
    """Merge changes into the table at ``path``, rewriting only the affected date partitions.

    A visit's latest change replaces all of its stored rows, unless they are already current. An interrupted
    merge is safe to rerun. Only rows that pass the key filter are joined; the rest of each partition is copied.
    """
    table = _visits_table(changes.sparkSession, path)
    table.recover()
    latest_changes = materialize(get_latest_changes(changes))
    key_filter = KeyFilter(latest_changes, "visit_id")
    candidates = key_filter.candidates(
        table.read().selectExpr("visit_id", "visit_date", "change_id AS applied_id")
    )
    matches = lookup(
        candidates, latest_changes.select("visit_id", "change_id"), "visit_id"
    )
    is_current = expr("coalesce(applied_id >= change_id, false) AS is_current")
    match_status = materialize(
        matches.select("visit_id", "visit_date", is_current).distinct()
    )
    upserts = _to_stored_rows(
        latest_changes.join(match_status.filter("is_current"), "visit_id", "left_anti")
    )
    dates = table.dates_in(
        match_status.filter("NOT is_current")
        .select("visit_date")
        .union(upserts.select("visit_date"))
    )
    if dates:
        existing = table.read(dates)
        unchanged = lookup(
            key_filter.candidates(existing),
            upserts.select("visit_id"),
            "visit_id",
            "left_anti",
        )
        merged = unchanged.unionByName(upserts).hint("rebalance", "visit_date")
        table.commit(
            f"merge-{uuid.uuid4().hex}",
            dates,
            key_filter.others(existing).unionByName(merged),
        )


def corrected_visits(spark: SparkSession, path: str) -> DataFrame:
    """Read the current visits, excluding tombstones. ``change_id`` is null for rows that were never changed."""
    return _visits_table(spark, path).read().filter("NOT deleted").drop("deleted")


def _to_stored_rows(changes: DataFrame) -> DataFrame:
    """Convert changes to the table schema. Tombstones have a null date, so no report counts them."""
    is_delete = col("op") == DELETE
    visit_ts = when(~is_delete, col("visit_ts"))
    derived = {
        "visit_ts": visit_ts,
        "visit_date": to_date(visit_ts),
        "deleted": is_delete,
    }
    return (
        changes.withColumnRenamed("changed_ts", "synced_ts")
        .withColumns(derived)
        .select(*_STORED_SCHEMA.names)
    )


def _visits_table(spark: SparkSession, path: str) -> DatedTable:
    return DatedTable(
        spark, path, _STORED_SCHEMA, "visit_date", {"compression": "zstd"}
    )
