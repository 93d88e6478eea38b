"""Stored counts per day and supervisor, updated incrementally without re-aggregating old visits.

Each row stores its partial aggregates in ``parts``. A load that has grown since it was applied, such as the
current month's, replaces its own earlier parts, so no visit is lost or double-counted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    raise_error,
    size,
    sort_array,
    struct,
    substring_index,
    to_date,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from route_adherence.functions.measures import COUNT_COLUMNS, sum_columns
from route_adherence.operators.joins import lookup
from route_adherence.sources.dated_table import DatedTable
from route_adherence.sources.schemas import DATE, INT, LONG, TEXT, schema
from route_adherence.sources.scratch import materialize

_KEYS = ["visit_date", "supervisor"]
_PART_SCHEMA = schema(load=TEXT, part=TEXT, done=LONG, planned=LONG)

# A refresh names its loads like 'synced-2026-01' or 'synced-unknown', and commits each as name~sequence~checksum.
_SYNCED = "synced-"
_UNTIMED = "unknown"
_SEPARATOR = "~"


def counts_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the counts table at ``path``. ``loads`` is the number of loads that contributed to a row."""
    table_schema = schema(
        visit_date=DATE,
        supervisor=TEXT,
        done=LONG,
        planned=LONG,
        loads=INT,
        parts=ArrayType(_PART_SCHEMA),
    )
    return DatedTable(spark, path, table_schema, "visit_date")


def read_counts(table: DatedTable) -> DataFrame:
    """Read the stored counts without the ``parts`` column."""
    return table.read().drop("parts")


def apply_load(table: DatedTable, load_name: str, eligible: DataFrame) -> None:
    """Apply one load of eligible visits, raw or pre-aggregated, unless ``load_name`` was already applied."""
    if table.needs(load_name):
        tagged = eligible.withColumns({"load": lit(load_name), "part": lit(load_name)})
        _replace_parts(table, load_name, _aggregate_parts(tagged))


def refresh(
    table: DatedTable, eligible: DataFrame, *, today: date | None = None
) -> None:
    """Apply the visits as one load per ``synced_ts`` month, in chronological order with nulls last.

    Checksums detect which loads changed since they were last applied, and only those are aggregated and shuffled.
    A part covers one sync date and visit date. Incoming parts are upserted and all others are retained, so the
    input may omit old sync dates or visit dates. Rows synced on or after ``today`` are deferred.
    """
    sync_date = to_date("synced_ts")
    ready = (
        eligible
        if today is None
        else eligible.filter(sync_date.isNull() | (sync_date < today))
    )
    part = coalesce(sync_date.cast("string"), lit(_UNTIMED))
    tagged = ready.withColumns(
        {"load": concat(lit(_SYNCED), substring_index(part, "-", 2)), "part": part}
    )

    checksum = F.sum(
        xxhash64(*_KEYS, sync_date, *COUNT_COLUMNS).cast("decimal(20, 0)")
    ).cast("string")
    new_checksums = dict(tagged.groupBy("load").agg(checksum).collect())
    commits = sorted(name.split(_SEPARATOR) for name in table.applied())
    applied_checksums = {commit[0]: commit[-1] for commit in commits}
    changed_loads = sorted(
        load
        for load in new_checksums
        if new_checksums[load] != applied_checksums.get(load)
    )
    parts = materialize(
        _aggregate_parts(tagged.filter(col("load").isin(changed_loads)))
    )
    for load in changed_loads:
        commit_id = _SEPARATOR.join([load, f"{len(commits):09d}", new_checksums[load]])
        _replace_parts(table, commit_id, parts.filter(col("load") == load))


def _aggregate_parts(visits: DataFrame) -> DataFrame:
    return visits.groupBy(*_KEYS, "load", "part").agg(*sum_columns(*COUNT_COLUMNS))


def _replace_parts(table: DatedTable, commit_id: str, parts: DataFrame) -> None:
    parts, dates = table.with_dates(parts)
    checked_parts = coalesce(
        "parts",
        raise_error("these counts lack their parts; rebuild them in a new place"),
    )
    existing = table.read(dates).select(*_KEYS, inline(checked_parts))
    join_keys = ["visit_date", "load", "part"]
    merged = lookup(
        existing,
        parts.select(*join_keys).distinct(),
        join_keys,
        "left_anti",
        stored=True,
    ).unionByName(parts)
    parts_array = sort_array(collect_list(struct(*_PART_SCHEMA.names))).alias("parts")
    counts = merged.groupBy(*_KEYS).agg(*sum_columns(*COUNT_COLUMNS), parts_array)
    table.commit(
        commit_id, dates, counts.withColumn("loads", size(array_distinct("parts.load")))
    )
