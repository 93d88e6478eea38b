"""Delivery status of queued envelopes, derived from the sender's attempt log.

A message is delivered if any attempt succeeded. The log is aggregated to one row per message before
it is joined to the queue, so a heavily retried message does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from route_adherence.delivery.queue import explode_messages
from route_adherence.operators.joins import lookup
from route_adherence.operators.ordering import with_row_number
from route_adherence.sources.dated_table import DatedTable
from route_adherence.sources.schemas import DATE, INT, LONG, TEXT, schema
from route_adherence.sources.scratch import materialize

SENT, FAILED, UNFINISHED = STATES = ("sent", "failed", "unfinished")

MESSAGE_KEY = ["envelope_id", "message_no"]

_REMAINING_SCHEMA = schema(
    envelope_id=LONG,
    message_no=INT,
    run_date=DATE,
    position=INT,
    phone=TEXT,
    message=TEXT,
    attempts=LONG,
    last_error=TEXT,
)


def get_envelope_states(send_queue: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Return the delivery ``state`` of each envelope.

    The state is sent if all messages were delivered, failed if an undelivered message has a failed
    attempt, and unfinished otherwise.
    """
    message_status = delivery_log.groupBy(*MESSAGE_KEY).agg(F.max("ok").alias("ok"))
    envelope_cols = ["envelope_id", "run_date", "recipient", "phone"]
    # The outer explode preserves envelopes with no messages, which count as sent.
    exploded = send_queue.selectExpr(
        *envelope_cols, "posexplode_outer(messages) AS (place, message)"
    )
    state = (
        when(expr("every(message_no IS NULL OR ok IS TRUE)"), SENT)
        .when(expr("any(ok IS FALSE)"), FAILED)
        .otherwise(UNFINISHED)
    )
    messages = exploded.selectExpr(*envelope_cols, "place + 1 AS message_no").join(
        message_status, MESSAGE_KEY, "left"
    )
    return messages.groupBy(*envelope_cols).agg(state.alias("state"))


def summary(send_queue: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Count the envelopes in each run, in total and by state."""
    counts = [count_if(col("state") == state).alias(state) for state in STATES]
    return (
        get_envelope_states(send_queue, delivery_log)
        .groupBy("run_date")
        .agg(count("*").alias("total"), *counts)
    )


def remaining_messages(send_queue: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Return undelivered messages with their send order, attempt count and latest error."""
    failed_attempt = when(~col("ok"), struct("attempt_ts", "attempt_id", "error_text"))
    attempt_stats = (
        delivery_log.distinct()
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.max("ok").alias("ok"),
            count("*").alias("attempts"),
            F.max(failed_attempt)["error_text"].alias("last_error"),
        )
    )
    undelivered = (
        explode_messages(send_queue)
        .join(attempt_stats, MESSAGE_KEY, "left")
        .filter("ok IS NOT TRUE")
        .selectExpr(
            *MESSAGE_KEY,
            "run_date",
            "phone",
            "message",
            "coalesce(attempts, 0) AS attempts",
            "last_error",
        )
    )
    return with_row_number(undelivered, ["run_date"], MESSAGE_KEY).select(
        *_REMAINING_SCHEMA.names
    )


def write_remaining_messages(
    send_queue: DataFrame, delivery_log: DataFrame, target: str
) -> DataFrame:
    """Overwrite the sender's backlog table at ``target`` with ``remaining_messages`` and read it back."""
    table = DatedTable(send_queue.sparkSession, target, _REMAINING_SCHEMA, "run_date")
    table.overwrite(remaining_messages(send_queue, delivery_log))
    return table.read()


def find_unreachable_recipients(
    send_queue: DataFrame, delivery_log: DataFrame, min_failures: int = 2
) -> DataFrame:
    """Return recipient/phone pairs with at least ``min_failures`` failed envelopes since their last sent one."""
    contact_key = ["recipient", "phone"]
    states = get_envelope_states(send_queue, delivery_log).filter(
        col("state") != UNFINISHED
    )
    finished = materialize(
        states.select(
            *contact_key, "state", struct("run_date", "envelope_id").alias("envelope")
        )
    )
    last_sent = (
        finished.filter(col("state") == SENT)
        .groupBy(*contact_key)
        .agg(F.max("envelope").alias("sent"))
    )
    return (
        lookup(
            finished.filter(col("state") == FAILED),
            last_sent,
            contact_key,
            "left",
            stored=True,
        )
        .filter("sent IS NULL OR envelope > sent")
        .groupBy(*contact_key)
        .agg(
            count("*").alias("failures"),
            F.min("envelope.run_date").alias("failing_since"),
            F.max("sent.run_date").alias("last_sent"),
        )
        .filter(col("failures") >= min_failures)
    )
