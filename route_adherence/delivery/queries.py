"""Queries over the send queue and delivery log in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from route_adherence.dataset import Dataset
from route_adherence.delivery import outcomes, pacing, queue
from route_adherence.sources.scratch import new_folder


def send_queue_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a truncated preview of every queued message."""
    return queue.preview(Dataset(spark, data_dir).send_queue)


def send_queue_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's send order, flagging the last of consecutive envelopes to the same phone."""
    return queue.get_send_sequence(Dataset(spark, data_dir).send_queue)


def send_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate when each leader's envelope is sent relative to the start of its run, using the default pacing."""
    return pacing.estimate_send_schedule(Dataset(spark, data_dir).send_queue)


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent, failed and unfinished envelopes per run."""
    data = Dataset(spark, data_dir)
    return outcomes.summary(data.send_queue, data.delivery_log)


def delivery_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the messages that a restarted sender still has to deliver."""
    data = Dataset(spark, data_dir)
    return outcomes.write_remaining_messages(
        data.send_queue, data.delivery_log, new_folder(spark, "remaining-messages")
    )


def unreachable_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leaders with repeated delivery failures since their last delivered report."""
    data = Dataset(spark, data_dir)
    return outcomes.find_unreachable_recipients(data.send_queue, data.delivery_log)
