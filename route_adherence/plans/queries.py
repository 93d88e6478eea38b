"""Dry runs of the report job. Each uses a new outbox in the shared directory and returns its contents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from route_adherence.dataset import Dataset
from route_adherence.plans.backfill import backfill
from route_adherence.plans.daily_run import outbox_table, run_daily
from route_adherence.reporting.outbox import preview
from route_adherence.reporting.periods import collect_run_dates
from route_adherence.sources.scratch import new_folder

# Dry-run defaults: one date with the directors' report, one without it,
# and a dummy phone number.
SAMPLE_MONDAY = date(2026, 2, 23)
SAMPLE_FRIDAY = date(2026, 2, 27)
DRY_RUN_PHONE = "+5500000000000"


def daily_outbox(
    spark: SparkSession, data_dir: str, *, run_date: date = SAMPLE_MONDAY
) -> DataFrame:
    """Run the daily job twice to simulate a scheduler retry, and return the stored envelopes."""
    data = Dataset(spark, data_dir)
    outbox_dir = new_folder(spark, "outbox")
    run_daily(data, run_date, outbox_dir)
    run_daily(data, run_date, outbox_dir)
    return outbox_table(spark, outbox_dir).read()


def directors_only_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job in directors-only mode for all run dates and return the stored envelopes."""
    data = Dataset(spark, data_dir)
    outbox_dir = new_folder(spark, "outbox")
    run_daily(data, collect_run_dates(data.run_dates), outbox_dir, directors_only=True)
    return outbox_table(spark, outbox_dir).read()


def outbox_dry_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = SAMPLE_FRIDAY,
    phone: str = DRY_RUN_PHONE,
) -> DataFrame:
    """Preview one day's full messages, redirected to a test phone number, without writing to the outbox."""
    result = run_daily(
        Dataset(spark, data_dir), run_date, preview=True, override_phone=phone
    )
    return preview(result.envelopes).drop("run_date")


def outbox_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all run dates, pausing and resuming once, and return a summary of each stored envelope."""
    data = Dataset(spark, data_dir)
    outbox_dir = new_folder(spark, "outbox")
    run_dates = collect_run_dates(data.run_dates)
    backfill(data, run_dates, outbox_dir, max_batches=1)
    backfill(data, run_dates, outbox_dir)
    envelopes = outbox_table(spark, outbox_dir).read()
    return envelopes.selectExpr(
        "run_date",
        "seq",
        "kind",
        "recipient",
        "phone",
        "length(messages[0]) AS message_chars",
    )
