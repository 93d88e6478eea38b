"""The daily run: validate the inputs, build the envelopes and write them to the outbox."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from route_adherence.dataset import Dataset
from route_adherence.reporting.calendar import MONDAY
from route_adherence.reporting.messages import DEFAULT_WORDING, Wording
from route_adherence.reporting.outbox import (
    BLOCK_BYTES,
    build_outbox,
    replace_director_envelopes,
)
from route_adherence.reporting.periods import Periods
from route_adherence.sources.dated_table import DatedTable
from route_adherence.sources.readers import create_local_df
from route_adherence.sources.schemas import DATE, INT, TEXT, TEXT_ARRAY, schema

log = logging.getLogger(__name__)

SUCCESS, EMPTY_ROSTER = 0, 1

_ENVELOPE_FIELDS = {
    "run_date": DATE,
    "seq": INT,
    "kind": TEXT,
    "recipient": TEXT,
    "phone": TEXT,
    "messages": TEXT_ARRAY,
}


class RunResult(NamedTuple):
    """The DataFrames from ``reporting.outbox.Outbox`` and the process exit status."""

    envelopes: DataFrame
    skipped: DataFrame
    exit_status: int


def outbox_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the outbox table, from which a sender reads each date's envelopes in ``seq`` order."""
    # A large enough Parquet dictionary page stores a message sent to many leaders only once per file.
    return DatedTable(
        spark,
        path,
        schema(**_ENVELOPE_FIELDS),
        "run_date",
        {"parquet.dictionary.page.size": BLOCK_BYTES},
    )


def run_daily(
    data: Dataset,
    run_date: date | Iterable[date],
    outbox: str | None = None,
    *,
    directors_only: bool = False,
    preview: bool = False,
    override_phone: str | None = None,
    wording: Wording = DEFAULT_WORDING,
) -> RunResult:
    """Run the reports for one or more dates in a single pass.

    A date with no reports due, such as a Sunday, succeeds without reading or writing anything.
    If there are no leaders, the run fails without writing. A missing or malformed input raises
    SourceError.

    Args:
        data: The input tables.
        run_date: The date or dates on which the reports are sent.
        outbox: Output path for the envelopes. A rerun overwrites only its own date partitions.
        directors_only: Build only the directors' Monday report, preserving the date's other stored envelopes.
        preview: Build the envelopes without writing them (dry run). The rules can force this for every run.
        override_phone: Redirect all messages to this number, for testing. The rules can provide a default.
        wording: The report message templates.
    """
    preview = preview or data.rules.preview_only
    override_phone = (
        data.rules.override_phone if override_phone is None else override_phone
    )
    if outbox is None and not preview:
        raise ValueError("a run needs an outbox location unless it is a preview")
    dates = [run_date] if isinstance(run_date, date) else run_date
    periods = Periods.of_runs(
        data.spark,
        [day for day in dates if not directors_only or day.weekday() == MONDAY],
    )
    if not periods.run_dates:
        log.info("No report is due.")
        return _empty_result(data.spark, SUCCESS)

    chain_tables = () if directors_only else ("customers", "chains")
    data.verify(
        "visits",
        "holidays",
        "area_map",
        "leader_phones",
        "customer_groups",
        "watch_list",
        *chain_tables,
    )
    if data.area_map.isEmpty():
        log.error("The table area_map lists no leader, so nobody can be sent a report.")
        return _empty_result(data.spark, EMPTY_ROSTER)

    result = build_outbox(
        data,
        periods,
        directors_only=directors_only,
        override_phone=override_phone,
        wording=wording,
    )
    if result.skipped_count:
        log.warning(
            "Skipping %d area report(s) that would list no collaborator.",
            result.skipped_count,
        )
    if not preview:
        _write_envelopes(
            outbox_table(data.spark, outbox),
            periods.run_dates,
            result.envelopes.drop("total"),
            directors_only,
        )
        log.info(
            "Stored the envelopes of %d run date(s) in %s.",
            len(periods.run_dates),
            outbox,
        )
    return RunResult(result.envelopes, result.skipped, SUCCESS)


def _write_envelopes(
    table: DatedTable, dates: list[date], envelopes: DataFrame, directors_only: bool
) -> None:
    table.recover()
    if directors_only and table.dates().intersection(map(str, dates)):
        table.commit(
            f"directors-{uuid.uuid4().hex}",
            dates,
            replace_director_envelopes(table.read(dates), envelopes),
        )
    else:
        table.replace(dates, envelopes, clustered=True)


def _empty_result(spark: SparkSession, exit_status: int) -> RunResult:
    envelopes = create_local_df(spark, [], schema(**_ENVELOPE_FIELDS, total=INT))
    return RunResult(
        envelopes,
        create_local_df(spark, [], schema(run_date=DATE, recipient=TEXT, area=TEXT)),
        exit_status,
    )
