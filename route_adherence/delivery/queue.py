"""The send queue, which holds one envelope of messages per recipient and run."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, length, lit, substring, upper, when

from route_adherence.operators.ordering import OrderedGroups
from route_adherence.sources.dated_table import DatedTable
from route_adherence.sources.schemas import SCHEMAS

PREVIEW_CHARS = 400


def to_queue_rows(envelopes: DataFrame, queued_ts: datetime) -> DataFrame:
    """Convert outbox envelopes to send queue rows, with deterministic IDs derived from ``run_date`` and ``seq``."""
    metadata_cols = {
        "envelope_id": expr("shiftleft(bigint(unix_date(run_date)), 32) + seq"),
        "queued_ts": lit(queued_ts.isoformat()).cast("timestamp_ntz"),
    }
    return envelopes.withColumns(metadata_cols).select(*SCHEMAS["send_queue"].names)


def enqueue_run(
    outbox: DatedTable, run_date: date, target: str, queued_ts: datetime
) -> bool:
    """Add a run's outbox envelopes to the send queue at ``target`` and return whether any were added.

    Each date is enqueued only once, because the delivery log references envelopes by ID and a rerun
    of that date may assign different IDs.
    """
    queue = DatedTable(outbox.spark, target, SCHEMAS["send_queue"], "run_date")
    commit_id = f"run-{run_date}"
    envelopes = outbox.read([run_date])
    if not queue.needs(commit_id) or envelopes.isEmpty():
        return False
    queue.commit(commit_id, [run_date], to_queue_rows(envelopes, queued_ts))
    return True


def explode_messages(send_queue: DataFrame) -> DataFrame:
    """Return one row per ``message``, with its envelope's columns, a 1-based ``message_no`` and ``message_count``."""
    with_count = send_queue.selectExpr("*", "size(messages) AS message_count")
    exploded = with_count.selectExpr(
        "* EXCEPT (messages)", "posexplode(messages) AS (place, message)"
    )
    return exploded.selectExpr("* EXCEPT (place)", "place + 1 AS message_no")


def preview(send_queue: DataFrame, max_chars: int = PREVIEW_CHARS) -> DataFrame:
    """Return every queued message. Text longer than ``max_chars`` is truncated and suffixed with '...'."""
    truncated = concat(substring("message", 1, max_chars), lit("..."))
    return explode_messages(send_queue).select(
        "envelope_id",
        "message_no",
        "run_date",
        upper("kind").alias("kind"),
        "recipient",
        "phone",
        "message_count",
        when(length("message") > max_chars, truncated)
        .otherwise(col("message"))
        .alias("preview"),
    )


def get_send_sequence(send_queue: DataFrame) -> DataFrame:
    """Number each run's envelopes as ``seq`` of ``total``; ``ends_series`` tells the sender to close the chat."""
    envelopes = send_queue.select("envelope_id", "run_date", "phone")
    return (
        OrderedGroups(
            envelopes, ["run_date"], ["envelope_id"], no_larger_than=envelopes
        )
        .position("seq")
        .total("total", lit(1))
        .following("next", "phone")
        .rows()
        .selectExpr(
            "envelope_id",
            "run_date",
            "int(seq) AS seq",
            "int(total) AS total",
            "phone",
            "next IS NULL OR next.phone IS DISTINCT FROM phone AS ends_series",
        )
    )
