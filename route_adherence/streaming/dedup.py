"""Deduplicate incoming visits, no matter how often or how late a device resends them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from route_adherence.operators.joins import lookup
from route_adherence.sizing import fits_broadcast
from route_adherence.sources.dated_table import DatedTable, Dates
from route_adherence.sources.schemas import DATE, LONG, VISIT_CONTENT_FIELDS, schema
from route_adherence.sources.scratch import materialize
from route_adherence.streaming.runner import LiveTable, start

# Every batch appends files to its date partitions. At this interval, a batch also compacts those partitions.
COMPACT_EVERY_BATCHES = 100

_LANDED_SCHEMA = schema(**VISIT_CONTENT_FIELDS, visit_date=DATE, batch=LONG)


def unique_visits(
    visits: DataFrame, path: str, *, every: str | None = None
) -> LiveTable:
    """Append visits to ``path``, deduplicating on every column except ``synced_ts``.

    Rows with a null id cannot be identified as duplicates and are all kept. Duplicates share a visit
    date, so a batch is compared only with the date partitions it has rows for.
    """
    table = DatedTable(visits.sparkSession, path, _LANDED_SCHEMA, "visit_date")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.selectExpr(
            *VISIT_CONTENT_FIELDS,
            "date(visit_ts) AS visit_date",
            f"{batch_id}L AS batch",
        )
        dates = table.dates_in(incoming)
        _rewrite_partitions_if_needed(table, dates, batch_id)
        table.append(_drop_duplicate_rows(incoming, table.read(dates), batch_id))

    return LiveTable(
        start(visits, path, apply_batch, every),
        lambda: table.read().select(*VISIT_CONTENT_FIELDS),
    )


def _rewrite_partitions_if_needed(
    table: DatedTable, dates: Dates, batch_id: int
) -> None:
    """Rewrite the date partitions if an earlier attempt at this batch left rows in them, or if compaction is due."""
    table.recover()
    existing = table.read(dates)
    is_earlier_batch = col("batch") < batch_id
    if (batch_id + 1) % COMPACT_EVERY_BATCHES == 0 or not existing.filter(
        ~is_earlier_batch
    ).isEmpty():
        table.commit(
            f"tidy-{uuid.uuid4().hex}", dates, existing.filter(is_earlier_batch)
        )


def _drop_duplicate_rows(
    incoming: DataFrame, existing: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate ``incoming`` against itself and ``existing``, comparing full rows only for repeated ids."""
    incoming_ids = incoming.select("visit_id").distinct()
    if fits_broadcast(incoming_ids):
        # Broadcast a small batch's ids to avoid shuffling every id in the affected partitions.
        existing = existing.join(broadcast(incoming_ids), "visit_id", "left_semi")
    combined = incoming.unionByName(existing).filter("visit_id IS NOT NULL")
    id_counts = combined.groupBy("visit_id").agg(
        count("*").alias("rows"), F.max("batch").alias("batch")
    )
    duplicate_ids = materialize(
        id_counts.filter(f"rows > 1 AND batch = {batch_id}").select("visit_id")
    )
    versions = lookup(
        combined, duplicate_ids, "visit_id", "left_semi", stored=True
    ).groupBy(*VISIT_CONTENT_FIELDS, "visit_date")
    new_versions = versions.agg(F.min("batch").alias("batch")).filter(
        col("batch") == batch_id
    )
    return lookup(
        incoming, duplicate_ids, "visit_id", "left_anti", stored=True
    ).unionByName(new_versions)
