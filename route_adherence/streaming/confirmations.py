"""Match a stream of queued messages with a stream of send attempts, regardless of arrival order.

An attempt that arrives before its message is buffered in the table as a row with an ``attempt_ts`` and
a null ``run_date``. Messages and pending attempts are therefore updated in a single commit, and an
attempt is dropped as soon as it has been matched.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, from_json, isnull, lit
from pyspark.sql.types import ArrayType

from route_adherence.delivery.outcomes import MESSAGE_KEY
from route_adherence.delivery.queue import explode_messages
from route_adherence.functions.dates import seconds
from route_adherence.operators.joins import lookup
from route_adherence.sources import files
from route_adherence.sources.dated_table import DatedTable
from route_adherence.sources.schemas import (
    BOOLEAN,
    TIMESTAMP_NTZ,
    DATE,
    INT,
    LONG,
    TEXT,
    schema,
)
from route_adherence.sources.scratch import materialize
from route_adherence.streaming.runner import LiveTable, batch_commit_name, start

# A message is confirmed by a successful attempt made at most this long after it was queued.
DEADLINE_SECONDS = 3 * 60 * 60

_MESSAGE_FIELDS = {
    "envelope_id": LONG,
    "message_no": INT,
    "run_date": DATE,
    "queued_ts": TIMESTAMP_NTZ,
}
_CONFIRMATION_SCHEMA = schema(
    **_MESSAGE_FIELDS,
    confirmed_ts=TIMESTAMP_NTZ,
    overdue=BOOLEAN,
    attempt_ts=TIMESTAMP_NTZ,
)
_IS_MESSAGE = "run_date IS NOT NULL"
_IS_ATTEMPT = "run_date IS NULL"
_ATTEMPT_COLUMNS = [*MESSAGE_KEY, "attempt_ts"]

# Directory of empty marker files, named <date>_<min id>_<max id>, used to prune partitions by envelope id.
_ID_RANGES_DIR = "_id_ranges"


def delivery_confirmations(
    queue: DataFrame, attempt_log: DataFrame, path: str, *, every: str | None = None
) -> LiveTable:
    """Maintain each queued message at ``path`` with its first on-time confirmation, or as ``overdue`` if it has none."""
    table = DatedTable(queue.sparkSession, path, _CONFIRMATION_SCHEMA, "run_date")
    successful_attempts = attempt_log.filter("ok").select(*_ATTEMPT_COLUMNS)
    events = (
        explode_messages(queue)
        .select(*_MESSAGE_FIELDS)
        .unionByName(successful_attempts, allowMissingColumns=True)
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if table.needs(batch_commit_name(batch_id)):
            updates, dates = table.with_dates(_match_attempts(batch, table))
            messages = _merge_confirmations(
                table.read(dates - {None}), updates.filter(_IS_MESSAGE)
            )
            output = messages.unionByName(
                updates.filter(_IS_ATTEMPT), allowMissingColumns=True
            )
            table.commit(batch_commit_name(batch_id), dates | {None}, output)

    def read_confirmations() -> DataFrame:
        return table.read().filter(_IS_MESSAGE).drop("queued_ts", "attempt_ts")

    return LiveTable(start(events, path, apply_batch, every), read_confirmations)


def _match_attempts(batch: DataFrame, table: DatedTable) -> DataFrame:
    """Return the new messages, the on-time attempts joined to their message, and the attempts still unmatched.

    A pending attempt can match only a new message, so only new attempts determine which partitions are read.
    """
    events = materialize(batch.distinct())
    new_messages = events.filter(_IS_MESSAGE)
    new_attempts = events.filter(_IS_ATTEMPT)
    existing = table.read(_find_dates_for_attempts(table, new_attempts))
    _write_id_range_markers(table, new_messages)
    messages = existing.select(*_MESSAGE_FIELDS).union(
        new_messages.select(*_MESSAGE_FIELDS)
    )
    attempts = (
        new_attempts.select(*_ATTEMPT_COLUMNS)
        .union(table.read([None]).select(*_ATTEMPT_COLUMNS))
        .distinct()
    )
    is_on_time = seconds(col("attempt_ts") - col("queued_ts")).between(
        0, DEADLINE_SECONDS
    )
    joined_attempts = lookup(attempts, messages, MESSAGE_KEY, "left").filter(
        is_on_time | expr(_IS_ATTEMPT)
    )
    return new_messages.unionByName(joined_attempts)


def _write_id_range_markers(table: DatedTable, messages: DataFrame) -> None:
    """Write a marker file with the envelope id range of each date.

    A marker left by a failed batch is harmless: it only causes an unnecessary partition read.
    """
    id_ranges = messages.groupBy(col("run_date").cast("string")).agg(
        F.min("envelope_id"), F.max("envelope_id")
    )
    for id_range in id_ranges.collect():
        files.write_text(
            table.spark,
            files.join_path(table.path, _ID_RANGES_DIR, "_".join(map(str, id_range))),
        )


def _find_dates_for_attempts(table: DatedTable, attempts: DataFrame) -> set[str]:
    """Return the partition dates whose id range contains the envelope id of any attempt."""
    id_ranges: dict[str, dict] = {}
    for marker in files.list_names(
        table.spark, files.join_path(table.path, _ID_RANGES_DIR)
    ):
        day, min_id, max_id = marker.split("_")
        bounds = id_ranges.setdefault(
            day, {"day": day, "least": int(min_id), "greatest": int(max_id)}
        )
        bounds.update(
            least=min(bounds["least"], int(min_id)),
            greatest=max(bounds["greatest"], int(max_id)),
        )
    # There is only one range per date partition, so this literal stays small.
    ranges_array = from_json(
        lit(json.dumps([*id_ranges.values()])),
        ArrayType(schema(day=TEXT, least=LONG, greatest=LONG)),
    )
    matching_ranges = F.filter(
        ranges_array,
        lambda id_range: col("envelope_id").between(
            id_range["least"], id_range["greatest"]
        ),
    )
    return {
        day
        for (day,) in attempts.select(explode(matching_ranges["day"]))
        .distinct()
        .collect()
    }


def _merge_confirmations(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return (
        existing.select(*_MESSAGE_FIELDS, "confirmed_ts")
        .union(updates.select(*_MESSAGE_FIELDS, "attempt_ts"))
        .groupBy(*_MESSAGE_FIELDS)
        .agg(F.min("confirmed_ts").alias("confirmed_ts"))
        .withColumn("overdue", isnull("confirmed_ts"))
    )
