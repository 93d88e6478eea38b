"""Build addressed, sequenced message envelopes from the input tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, floor, lit, octet_length, when

from route_adherence.concurrency import run_concurrently
from route_adherence.dataset import Dataset
from route_adherence.operators.joins import lookup
from route_adherence.operators.ordering import OrderedGroups, with_row_number
from route_adherence.reporting import recipients, texts
from route_adherence.reporting.messages import DEFAULT_WORDING, Wording
from route_adherence.reporting.periods import Periods
from route_adherence.reporting.recipients import AREA_LEADER, DIRECTORS, KINDS
from route_adherence.sizing import fits_broadcast, shuffle_partitions
from route_adherence.sources.scratch import materialize, materialize_with_count

# Approximate message bytes per block of consecutive envelopes. Each block stays in one partition.
BLOCK_BYTES = 64 * 2**20

# Recipients with the same values for these keys receive the same report.
_AUDIENCE_KEYS = ["run_date", "kind", "audience"]
_TEXT_KEYS = [*_AUDIENCE_KEYS, "part"]


class Outbox(NamedTuple):
    """Output of one or more report runs.

    Attributes:
        envelopes: ``run_date``, ``seq`` out of ``total``, ``kind``, ``recipient``, ``phone`` and ``messages``.
        skipped: ``run_date``, ``recipient`` and ``area`` of the area leaders who receive no report.
        skipped_count: Row count of ``skipped``.
    """

    envelopes: DataFrame
    skipped: DataFrame
    skipped_count: int


def build_outbox(
    data: Dataset,
    periods: Periods,
    *,
    directors_only: bool = False,
    override_phone: str | None = None,
    wording: Wording = DEFAULT_WORDING,
) -> Outbox:
    """Render and address the reports for all runs in ``periods``.

    Visits are scanned twice, once by staff and once by store, regardless of the number of leaders and runs.
    """

    def render_reports() -> DataFrame:
        if directors_only:
            return materialize(texts.for_company(data, periods, DIRECTORS, wording))
        return texts.for_everyone(data, periods, wording)

    reports, contacts = run_concurrently(
        data.spark,
        render_reports,
        lambda: materialize(
            recipients.addressees(data.area_map, data.leader_phones, data.rules)
        ),
    )
    if override_phone is not None:
        contacts = contacts.withColumn("phone", lit(override_phone))
    due_recipients = recipients.recipients_due(
        contacts, periods.calendar, directors_only=directors_only
    )
    active_areas = reports.filter(col("kind") == AREA_LEADER).selectExpr(
        "run_date", "audience AS area"
    )
    envelopes, (skipped, skipped_count) = run_concurrently(
        data.spark,
        lambda: address(due_recipients, reports),
        lambda: materialize_with_count(
            recipients.skipped_leaders(due_recipients, active_areas)
        ),
    )
    return Outbox(envelopes, skipped, skipped_count)


def address(due_recipients: DataFrame, reports: DataFrame) -> DataFrame:
    """Build one envelope per due recipient and report part, numbered in send order.

    The result is repartitioned for writing. Reports small enough to broadcast are joined after
    repartitioning, which avoids shuffling a copy of the same message for each leader of an area.
    """
    audience = when(col("kind") == AREA_LEADER, col("area")).otherwise("")
    with_audience = due_recipients.withColumn("audience", audience).drop("area")
    recipient_parts = lookup(
        with_audience,
        reports.select(*_TEXT_KEYS, octet_length("message").alias("bytes")),
        _AUDIENCE_KEYS,
    )
    ordered_parts = OrderedGroups(
        recipient_parts,
        ["run_date"],
        [_kind_sort_order(), "recipient", "phone", "part"],
    )
    numbered_parts = (
        ordered_parts.position("seq")
        .total("total", lit(1))
        .running_sum("offset", "bytes")
        .rows()
    )
    if fits_broadcast(reports):
        envelopes = lookup(
            _repartition_into_blocks(numbered_parts), reports, _TEXT_KEYS
        )
    else:
        envelopes = _repartition_into_blocks(
            lookup(numbered_parts, reports, _TEXT_KEYS)
        )
    return envelopes.selectExpr(
        "run_date",
        "int(seq) AS seq",
        "int(total) AS total",
        "kind",
        "recipient",
        "phone",
        "array(message) AS messages",
    )


def replace_director_envelopes(
    existing_envelopes: DataFrame, director_envelopes: DataFrame
) -> DataFrame:
    """Replace the existing director envelopes with new ones and recompute ``seq``."""
    envelopes = (
        existing_envelopes.filter(col("kind") != DIRECTORS)
        .unionByName(director_envelopes)
        .withColumnRenamed("seq", "old_seq")
    )
    return with_row_number(
        envelopes, ["run_date"], [_kind_sort_order(), "old_seq"], "seq"
    ).drop("old_seq")


def preview(envelopes: DataFrame) -> DataFrame:
    """Explode envelopes into one row per message, with the full text, for manual review before sending."""
    return envelopes.selectExpr(
        "*", "posexplode(messages) AS (place, message)"
    ).selectExpr(
        "run_date",
        "seq",
        "total",
        "upper(kind) AS kind",
        "recipient",
        "phone",
        "place + 1 AS message_no",
        "message",
    )


def _kind_sort_order() -> Column:
    return array_position(lit(list(KINDS)), col("kind"))


def _repartition_into_blocks(envelopes: DataFrame) -> DataFrame:
    block_id = floor(col("offset") / BLOCK_BYTES)
    repartitioned = envelopes.repartition(
        shuffle_partitions(envelopes.sparkSession), "run_date", block_id
    )
    return repartitioned.sortWithinPartitions(*_TEXT_KEYS)
