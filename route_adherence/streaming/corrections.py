"""Monthly adherence per supervisor, updated incrementally as back-office corrections arrive.

A ledger records each visit's contribution. A correction appends one entry that retracts the visit's
previous contribution and one with its new contribution, and the same entries are applied as deltas to
the aggregates. The visits are read only to initialize the ledger. Its opening and compacted balances
are range-partitioned by visit id, and a batch reads only the ranges that contain a visit it changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from route_adherence.dataset import Dataset
from route_adherence.functions.dates import month_start
from route_adherence.functions.measures import pct, sum_columns
from route_adherence.ingest.corrections import DELETE, get_latest_changes
from route_adherence.operators.joins import lookup
from route_adherence.operators.merges import upsert_counts
from route_adherence.sources import files
from route_adherence.sources.dated_table import DatedTable
from route_adherence.sources.ranged_table import RangePartitionedTable
from route_adherence.sources.schemas import DATE, LONG, PERCENT, TEXT, schema
from route_adherence.sources.scratch import materialize
from route_adherence.sources.writers import write_table
from route_adherence.streaming.runner import LiveTable, batch_commit_name, start

_KEY_FIELDS = {"supervisor": TEXT, "month_start": DATE}
_COUNT_FIELDS = {"visit_count": LONG, "done": LONG, "planned": LONG}
_LEDGER_SCHEMA = schema(visit_id=LONG, change_id=LONG, **_KEY_FIELDS, **_COUNT_FIELDS)

# Names both the ledger snapshot and the aggregate table commit that hold the uncorrected visits.
_OPENING_BALANCE = "opening"

# Each batch writes a ledger delta. Compacting at this interval caps the number of deltas a batch has to read.
CARRY_EVERY_BATCHES = 100


def corrected_adherence(
    changes: DataFrame, data: Dataset, path: str, *, every: str | None = None
) -> LiveTable:
    """Maintain adherence for the visits in ``data`` at ``path``, applying corrections from the ``changes`` stream."""
    table = DatedTable(
        data.spark,
        path,
        schema(**_KEY_FIELDS, **_COUNT_FIELDS, pct=PERCENT),
        "month_start",
    )

    def get_snapshot(name: str) -> RangePartitionedTable:
        return RangePartitionedTable(
            data.spark,
            files.join_path(path, "_ledger", name),
            _LEDGER_SCHEMA,
            "visit_id",
        )

    def get_delta_path(batch_id: int) -> str:
        return files.join_path(path, "_ledger", batch_commit_name(batch_id))

    def read_deltas(start_id: int, stop_id: int) -> list[DataFrame]:
        return (
            [
                data.spark.read.schema(_LEDGER_SCHEMA).parquet(
                    *map(get_delta_path, range(start_id, stop_id))
                )
            ]
            if start_id < stop_id
            else []
        )

    def get_compacted_snapshots(batch_id: int) -> list[RangePartitionedTable]:
        return [get_snapshot(f"carried-to-{batch_id}")] if batch_id else []

    def upsert_aggregates(commit_name: str, entries: DataFrame) -> None:
        upsert_counts(
            table,
            commit_name,
            entries.groupBy(*_KEY_FIELDS).agg(*sum_columns(*_COUNT_FIELDS)),
            list(_KEY_FIELDS),
            _finalize_counts,
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.needs(batch_commit_name(batch_id)):
            return
        last_compaction_id = batch_id - batch_id % CARRY_EVERY_BATCHES
        if batch_id and batch_id == last_compaction_id:
            previous_compaction_id = batch_id - CARRY_EVERY_BATCHES
            compaction_inputs = [
                *[
                    snapshot.read()
                    for snapshot in get_compacted_snapshots(previous_compaction_id)
                ],
                *read_deltas(previous_compaction_id, batch_id),
            ]
            get_compacted_snapshots(batch_id)[0].overwrite(
                _compact_entries(reduce(DataFrame.union, compaction_inputs))
            )
        latest_changes = materialize(get_latest_changes(batch))
        pruned_snapshots = [
            snapshot.read_around(latest_changes)
            for snapshot in (
                get_snapshot(_OPENING_BALANCE),
                *get_compacted_snapshots(last_compaction_id),
            )
        ]
        existing_entries = reduce(
            DataFrame.union,
            [*pruned_snapshots, *read_deltas(last_compaction_id, batch_id)],
        )
        write_table(
            _build_ledger_entries(latest_changes, existing_entries, data),
            get_delta_path(batch_id),
        )
        upsert_aggregates(
            batch_commit_name(batch_id), *read_deltas(batch_id, batch_id + 1)
        )

    if table.needs(_OPENING_BALANCE):
        get_snapshot(_OPENING_BALANCE).overwrite(
            _select_contributions(
                data.eligible.selectExpr("*", "bigint(NULL) AS change_id")
            )
        )
        upsert_aggregates(_OPENING_BALANCE, get_snapshot(_OPENING_BALANCE).read())
    return LiveTable(
        start(changes, path, apply_batch, every),
        lambda: table.read().drop("visit_count"),
    )


def _compact_entries(entries: DataFrame) -> DataFrame:
    """Compact ledger entries to one row per visit, supervisor and month, preserving the balances."""
    return materialize(
        entries.groupBy("visit_id", *_KEY_FIELDS).agg(
            F.max("change_id").alias("change_id"), *sum_columns(*_COUNT_FIELDS)
        )
    )


def _build_ledger_entries(
    latest_changes: DataFrame, existing_entries: DataFrame, data: Dataset
) -> DataFrame:
    """Build ledger entries for the changes that are newer than all ``existing_entries`` for their visit."""
    balances = materialize(
        lookup(
            existing_entries,
            latest_changes.selectExpr("visit_id", "change_id AS offered_id"),
            "visit_id",
            stored=True,
        )
        .groupBy("visit_id", *_KEY_FIELDS)
        .agg(
            *sum_columns(*_COUNT_FIELDS),
            expr("bool_or(change_id >= offered_id) AS is_current"),
        )
    )
    up_to_date_ids = balances.filter("is_current").select("visit_id")
    negated_counts = [f"-{name} AS {name}" for name in _COUNT_FIELDS]
    retractions = balances.filter("visit_count != 0").selectExpr(
        "visit_id", *_KEY_FIELDS, *negated_counts
    )
    additions = _select_contributions(
        data.eligible_among(latest_changes.filter(col("op") != DELETE))
    )
    # An entry with null counts records the change id even if the visit no longer contributes anything.
    change_markers = latest_changes.select("visit_id", "change_id")
    entries = additions.unionByName(retractions, allowMissingColumns=True).unionByName(
        change_markers, allowMissingColumns=True
    )
    return lookup(entries, up_to_date_ids, "visit_id", "left_anti")


def _select_contributions(eligible_visits: DataFrame) -> DataFrame:
    return eligible_visits.select(
        "visit_id", "change_id", "supervisor", month_start(), *_COUNT_FIELDS
    )


def _finalize_counts(counts: DataFrame) -> DataFrame:
    return counts.filter("visit_count > 0").withColumn("pct", pct())
