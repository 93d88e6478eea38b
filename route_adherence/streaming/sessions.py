"""Sessionize field check-ins, merging two sessions when a late check-in bridges them.

Spark's built-in session windows emit a session only after the watermark has finalized it, so
sessions are merged in the target table instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, isnotnull, to_date

from route_adherence.functions.dates import seconds, interval_since_epoch
from route_adherence.functions.measures import sum_columns
from route_adherence.functions.visits import is_done
from route_adherence.operators.eligibility import filter_named_collaborators
from route_adherence.settings import DEFAULT_RULES, Rules
from route_adherence.sources.dated_table import DatedTable
from route_adherence.sources.schemas import TIMESTAMP_NTZ, DATE, LONG, TEXT, schema
from route_adherence.streaming.runner import LiveTable, batch_commit_name, start

# A longer gap between two check-ins starts a new session. This value must not exceed one day.
SESSION_GAP_SECONDS = 2 * 60 * 60

_SESSION_SCHEMA = schema(
    collaborator=TEXT,
    first_ts=TIMESTAMP_NTZ,
    last_ts=TIMESTAMP_NTZ,
    checkins=LONG,
    last_date=DATE,
)


def field_sessions(
    visits: DataFrame,
    path: str,
    rules: Rules = DEFAULT_RULES,
    *,
    every: str | None = None,
) -> LiveTable:
    """Maintain each collaborator's sessions at ``path``, partitioned by session end date."""
    table = DatedTable(visits.sparkSession, path, _SESSION_SCHEMA, "last_date")

    def apply_batch(checkins: DataFrame, batch_id: int) -> None:
        if table.needs(batch_commit_name(batch_id)):
            dates = table.dates_in(checkins)
            dates |= _find_adjacent_dates(table, dates)
            table.commit(
                batch_commit_name(batch_id),
                dates,
                _merge_sessions(
                    table.read(dates).unionByName(_preaggregate_checkins(checkins))
                ),
            )

    query = start(_checkins_to_sessions(visits, rules), path, apply_batch, every)
    return LiveTable(query, lambda: table.read().drop("last_date"))


def _checkins_to_sessions(visits: DataFrame, rules: Rules) -> DataFrame:
    """Convert each check-in to a single-event session."""
    return filter_named_collaborators(
        visits.filter(is_done(rules) & isnotnull("visit_ts"))
    ).selectExpr(
        "collaborator",
        "visit_ts AS first_ts",
        "visit_ts AS last_ts",
        "1 AS checkins",
        "date(visit_ts) AS last_date",
    )


def _preaggregate_checkins(checkins: DataFrame) -> DataFrame:
    """Aggregate check-ins into time buckets one session gap wide, so that no bucket spans two sessions.

    This leaves at most twelve rows per collaborator and day for the window in ``_merge_sessions``.
    """
    time_bucket = floor(
        seconds(interval_since_epoch(col("first_ts"))).cast("double")
        / SESSION_GAP_SECONDS
    )
    return _aggregate_sessions(checkins.withColumn("part", time_bucket))


def _find_adjacent_dates(table: DatedTable, dates: set[str]) -> set[str]:
    """Return the other partition dates that contain a session within one day of any of ``dates``."""
    ordinals = {_date_ordinal(date_str) for date_str in dates}
    candidate_dates = [
        date_str
        for date_str in table.dates() - dates
        if ordinals and _date_ordinal(date_str) >= min(ordinals) - 1
    ]
    if not candidate_dates:
        return set()
    date_ranges = (
        table.read(candidate_dates)
        .groupBy("last_date")
        .agg(to_date(F.min("first_ts")))
        .collect()
    )
    return {
        str(last_date)
        for last_date, first_date in date_ranges
        if ordinals & set(range(first_date.toordinal() - 1, last_date.toordinal() + 2))
    }


def _date_ordinal(date_str: str) -> int:
    return date.fromisoformat(date_str).toordinal()


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    collaborator_window = Window.partitionBy("collaborator").orderBy(
        "first_ts", "last_ts"
    )
    previous_end_ts = F.max("last_ts").over(
        collaborator_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "after_pause", seconds(col("first_ts") - previous_end_ts) > SESSION_GAP_SECONDS
    )
    return _aggregate_sessions(
        flagged.withColumn("part", count_if("after_pause").over(collaborator_window))
    )


def _aggregate_sessions(sessions: DataFrame) -> DataFrame:
    """Aggregate partial sessions into one session per collaborator and ``part``."""
    return (
        sessions.groupBy("collaborator", "part")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *sum_columns("checkins"),
        )
        .selectExpr("* EXCEPT (part)", "date(last_ts) AS last_date")
    )
