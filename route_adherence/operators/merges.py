"""Exactly-once table merges that read and rewrite only the affected date partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from route_adherence.functions.measures import sum_columns
from route_adherence.sources.dated_table import DatedTable


def upsert(
    table: DatedTable,
    change_id: str,
    updates: DataFrame,
    keys: Sequence[str],
    keep: Column | None = None,
) -> None:
    """Upsert ``updates`` on non-null ``keys``; rows that fail the ``keep`` predicate act as deletes."""
    # Evaluate the updates even for a replayed change, or a streaming query will not commit its state.
    updates, dates = table.with_dates(updates)
    if table.needs(change_id):
        unchanged = table.read(dates).join(updates, list(keys), "left_anti")
        table.commit(
            change_id,
            dates,
            unchanged.unionByName(updates if keep is None else updates.filter(keep)),
        )


def upsert_counts(
    table: DatedTable,
    change_id: str,
    deltas: DataFrame,
    keys: Sequence[str],
    finalize: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Add the non-key columns of ``deltas`` to the stored counts with matching keys.

    ``finalize`` derives the table's remaining columns from the updated counts, and may drop rows.
    """
    if not table.needs(change_id):
        return
    deltas, dates = table.with_dates(deltas)
    measures = [name for name in deltas.columns if name not in keys]
    merged = (
        table.read(dates)
        .select(*deltas.columns)
        .unionByName(deltas)
        .groupBy(*keys)
        .agg(*sum_columns(*measures))
    )
    table.commit(change_id, dates, finalize(merged) if finalize else merged)
