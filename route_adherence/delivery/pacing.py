"""Estimated envelope send times, assuming the sender processes each run's messages sequentially."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit, size, when

from route_adherence.operators.ordering import OrderedGroups


@dataclass(frozen=True)
class Pacing:
    """Sender timing parameters, in seconds.

    Attributes:
        start_up: Delay from the start of a run until the sender is ready.
        per_message: Time to send one message.
        within_envelope: Delay between messages in the same envelope.
        same_phone: Delay between consecutive envelopes to the same phone.
        other_phone: Delay between consecutive envelopes to different phones.
    """

    start_up: int = 130
    per_message: int = 61
    within_envelope: int = 5
    same_phone: int = 1
    other_phone: int = 7


DEFAULT_PACING = Pacing()


def estimate_send_schedule(
    send_queue: DataFrame, pacing: Pacing = DEFAULT_PACING
) -> DataFrame:
    """Estimate each envelope's start and end offsets in seconds from the start of its run, assuming no failures."""
    partition_cols = ["run_date"]
    order_cols = ["envelope_id"]
    message_count = size("messages")
    duration = (
        message_count * pacing.per_message
        + greatest(message_count - 1, lit(0)) * pacing.within_envelope
    )
    envelopes = send_queue.select(
        "envelope_id", "run_date", "recipient", "phone", duration.alias("duration")
    )
    delay = (
        when(isnull("last"), pacing.start_up)
        .when(col("last.phone") == col("phone"), pacing.same_phone)
        .otherwise(pacing.other_phone)
    )
    with_previous = (
        OrderedGroups(envelopes, partition_cols, order_cols, no_larger_than=envelopes)
        .previous("last", "phone")
        .rows()
    )
    schedule = OrderedGroups(
        with_previous, partition_cols, order_cols, no_larger_than=envelopes
    ).running_sum("end", delay + col("duration"))
    return schedule.rows().selectExpr(
        "envelope_id",
        "run_date",
        "recipient",
        "end - duration AS starts_after",
        "end AS ends_after",
    )
