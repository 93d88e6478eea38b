"""Streaming adherence metrics and alerts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from route_adherence.dataset import Dataset
from route_adherence.functions.dates import local_to_instant, month_start
from route_adherence.functions.measures import COUNT_COLUMNS, band, pct, sum_columns
from route_adherence.operators.areas import sum_by_area
from route_adherence.operators.eligibility import filter_named_collaborators
from route_adherence.operators.merges import upsert_counts, upsert
from route_adherence.sources.dated_table import DatedTable
from route_adherence.sources.schemas import (
    TIMESTAMP_NTZ,
    DATE,
    LONG,
    PERCENT,
    TEXT,
    schema,
)
from route_adherence.streaming.runner import LiveTable, batch_commit_name, start

ALERT_WINDOW = timedelta(hours=3)
ALERT_MIN_MISSED = 3

_MEASURE_FIELDS = {"done": LONG, "planned": LONG, "pct": PERCENT}
_AREA_DAY_SCHEMA = schema(area=TEXT, visit_date=DATE, **_MEASURE_FIELDS)
_COLLABORATOR_MONTH_SCHEMA = schema(
    collaborator=TEXT,
    month_start=DATE,
    **_MEASURE_FIELDS,
    band=TEXT,
    last_done_ts=TIMESTAMP_NTZ,
)
_ALERT_SCHEMA = schema(
    supervisor=TEXT,
    window_start=TIMESTAMP_NTZ,
    visit_count=LONG,
    missed=LONG,
    window_date=DATE,
)


def area_adherence(
    visits: DataFrame, data: Dataset, path: str, *, every: str | None = None
) -> LiveTable:
    """Maintain each area's daily adherence at ``path``; ``data`` supplies the holidays and areas.

    Areas are joined per micro-batch so that a skewed supervisor key can be detected and split.
    """
    table = DatedTable(data.spark, path, _AREA_DAY_SCHEMA, "visit_date")
    visit_counts = data.eligible_among(visits).select(
        "supervisor", "visit_date", *COUNT_COLUMNS
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = sum_by_area(batch, data.area_map, ["visit_date"])
        upsert_counts(
            table,
            batch_commit_name(batch_id),
            deltas,
            ["area", "visit_date"],
            _with_pct,
        )

    return LiveTable(start(visit_counts, path, apply_batch, every), table.read)


def collaborator_months(
    visits: DataFrame,
    data: Dataset,
    path: str,
    *,
    every: str | None = None,
    close_after: timedelta | None = None,
) -> LiveTable:
    """Maintain each collaborator's monthly adherence, band and latest check-in at ``path``.

    If ``close_after`` is set, a month's state is evicted that long after it ends, and further rows for it are dropped.
    """
    keys = ["collaborator", "month_start"]
    table = DatedTable(data.spark, path, _COLLABORATOR_MONTH_SCHEMA, "month_start")
    collaborator_visits = filter_named_collaborators(
        data.eligible_among(visits)
    ).select("*", month_start())
    metrics = (
        _group_by_period(collaborator_visits, keys, timedelta(days=31), close_after)
        .agg(
            *sum_columns(*COUNT_COLUMNS),
            F.max(when(col("is_done"), col("visit_ts"))).alias("last_done_ts"),
        )
        .select(
            *keys,
            *COUNT_COLUMNS,
            pct().alias("pct"),
            band(pct(), data.rules).alias("band"),
            "last_done_ts",
        )
    )

    def apply_batch(updates: DataFrame, batch_id: int) -> None:
        upsert(table, batch_commit_name(batch_id), updates, keys)

    return LiveTable(start(metrics, path, apply_batch, every), table.read)


def missed_visit_alerts(
    visits: DataFrame,
    data: Dataset,
    path: str,
    *,
    every: str | None = None,
    close_after: timedelta | None = None,
) -> LiveTable:
    """Maintain alerts at ``path`` for hourly sliding windows in which missed visits put a team in the lowest band.

    An alert is deleted if later rows move its window out of that band. If ``close_after`` is set, a
    window's state is evicted that long after it ends, and further rows for it are dropped.
    """
    keys = ["supervisor", "window_start"]
    table = DatedTable(data.spark, path, _ALERT_SCHEMA, "window_date")
    window = F.window("visit_ts", _interval(ALERT_WINDOW), "1 hour")
    windowed = (
        data.eligible_among(visits)
        .filter("supervisor IS NOT NULL")
        .withColumn("window_start", window["start"])
    )
    counts = _group_by_period(windowed, keys, ALERT_WINDOW, close_after).agg(
        *sum_columns("visit_count", "missed")
    )
    # The missed count never decreases, so a window below the threshold has no earlier alert to delete.
    candidates = counts.filter(col("missed") >= ALERT_MIN_MISSED)
    dated_candidates = candidates.selectExpr(
        *keys, "visit_count", "missed", "date(window_start) AS window_date"
    )
    is_low = expr(f"100 * (visit_count - missed) < {data.rules.low_band} * visit_count")

    def apply_batch(updates: DataFrame, batch_id: int) -> None:
        upsert(table, batch_commit_name(batch_id), updates, keys, keep=is_low)

    return LiveTable(
        start(dated_candidates, path, apply_batch, every),
        lambda: table.read().drop("window_date"),
    )


def _with_pct(counts: DataFrame) -> DataFrame:
    return counts.withColumn("pct", pct())


def _group_by_period(
    stream: DataFrame,
    keys: Sequence[str],
    period_length: timedelta,
    close_after: timedelta | None,
) -> GroupedData:
    """Group a stream by ``keys``, with a watermark if ``close_after`` is set. The last key must be the period start."""
    if close_after is None:
        return stream.groupBy(*keys)
    # Watermarks require an instant rather than a TIMESTAMP_NTZ, so interpret the local time as UTC.
    period_start = local_to_instant(col(keys[-1]).cast("timestamp_ntz"), "UTC")
    watermarked = stream.withColumn("began", period_start).withWatermark(
        "began", _interval(period_length + close_after)
    )
    return watermarked.groupBy(*keys, "began")


def _interval(duration: timedelta) -> str:
    return f"{int(duration.total_seconds())} seconds"
