"""Write the date-partitioned visit tables: the validated raw rows and the fact table behind the metrics."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, to_date, when

from route_adherence.functions.visits import customer_code, off_route, on_route
from route_adherence.sources import files
from route_adherence.sources.dated_table import DatedTable
from route_adherence.sources.readers import validate_schema, customer_code_marker_path
from route_adherence.sources.schemas import (
    BOOLEAN,
    TIMESTAMP_NTZ,
    DATE,
    LONG,
    SCHEMAS,
    TEXT,
    VISIT_CONTENT_FIELDS,
    schema,
)

LANDED_SCHEMA = schema(
    **VISIT_CONTENT_FIELDS, synced_ts=TIMESTAMP_NTZ, customer_code=LONG, visit_date=DATE
)
QUARANTINE_SCHEMA = schema(
    **VISIT_CONTENT_FIELDS, synced_ts=TIMESTAMP_NTZ, reason=TEXT, visit_date=DATE
)
FACT_SCHEMA = schema(
    visit_id=LONG,
    visit_ts=TIMESTAMP_NTZ,
    collaborator=TEXT,
    supervisor=TEXT,
    customer_code=LONG,
    is_done=BOOLEAN,
    visit_date=DATE,
)


class LandingResult(NamedTuple):
    """The stored outputs of ``land_visits``; quarantined rows include a ``reason``."""

    accepted: DataFrame
    quarantine: DataFrame


def land_visits(
    visits: DataFrame, target: str, quarantine_path: str, *, since: date | None = None
) -> LandingResult:
    """Write the visits partitioned by date, quarantining rows that the reports would silently drop.

    A row is rejected if it has a null ``visit_ts`` or an unrecognised route flag. Both outputs are
    overwritten, so reruns are idempotent. Reports that read ``target`` benefit from partition pruning
    and a precomputed customer code.

    With ``since``, earlier partitions are left unchanged, so ``visits`` only needs to contain the recent
    dates. If it has rows with a null date, they replace the null-date rows in the quarantine table.
    """
    validate_schema("visits", visits.schema)
    spark = visits.sparkSession
    reason = when(isnull("visit_ts"), "no_visit_ts").when(
        ~(on_route() | off_route()), "unknown_flag"
    )
    tagged = visits.select(
        *SCHEMAS["visits"].names,
        to_date("visit_ts").alias("visit_date"),
        reason.alias("reason"),
    )
    landed_table = DatedTable(spark, target, LANDED_SCHEMA, "visit_date")
    quarantine_table = DatedTable(
        spark, quarantine_path, QUARANTINE_SCHEMA, "visit_date"
    )
    accepted = _write_table(
        landed_table,
        tagged.filter("reason IS NULL").withColumn("customer_code", customer_code()),
        since,
    )
    if since is None:
        files.write_text(spark, customer_code_marker_path(target))
    return LandingResult(
        accepted,
        _write_table(quarantine_table, tagged.filter("reason IS NOT NULL"), since),
    )


def summarize_landing(landing: LandingResult) -> DataFrame:
    """Count rows by date and outcome, which is either 'accepted' or the rejection reason."""
    accepted = landing.accepted.selectExpr(
        "'accepted' AS outcome", "visit_date", "visit_id"
    )
    rejected = landing.quarantine.selectExpr(
        "reason AS outcome", "visit_date", "visit_id"
    )
    return (
        accepted.unionByName(rejected)
        .groupBy("outcome", "visit_date")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("visit_id")).alias("without_id"),
        )
    )


def write_facts(eligible: DataFrame, target: str) -> DataFrame:
    """Overwrite the fact table at ``target`` with the eligible visits, partitioned by date, and return it."""
    fact_table = DatedTable(eligible.sparkSession, target, FACT_SCHEMA, "visit_date")
    fact_table.overwrite(eligible)
    return fact_table.read()


def _write_table(table: DatedTable, df: DataFrame, since: date | None) -> DataFrame:
    if since is None:
        table.overwrite(df)
    else:
        recent_dates = [
            day for day in table.dates() if day and day >= since.isoformat()
        ]
        table.replace(
            recent_dates, df.filter(isnull("visit_date") | (col("visit_date") >= since))
        )
    return table.read()
