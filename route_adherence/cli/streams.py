"""The command that runs a streaming job."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from route_adherence.cli.arguments import Commands
from route_adherence.dataset import Dataset
from route_adherence.sources import files
from route_adherence.streaming import (
    confirmations,
    corrections,
    dedup,
    figures,
    sessions,
)
from route_adherence.streaming.runner import FILES_PER_BATCH, read_feed

JOBS = (
    "areas",
    "collaborators",
    "alerts",
    "dedup",
    "sessions",
    "corrections",
    "confirmations",
)


def register(commands: Commands) -> None:
    """Register the streaming subcommand."""
    stream = commands.add("stream", _run_stream)
    stream.add_argument("job", choices=JOBS)
    stream.add_argument(
        "--feeds",
        required=True,
        help="the folder in which files arrive, in one subfolder per table",
    )
    stream.add_argument("--target", required=True)
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; default: catch up and end",
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream.add_argument(
        "--close-after-days",
        type=int,
        help="for collaborators and alerts: forget older periods",
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Update the target table from a file stream, resuming from the last checkpoint."""

    def read_stream(table: str) -> DataFrame:
        return read_feed(
            spark, table, files.join_path(args.feeds, table), args.files_per_batch
        )

    data = Dataset(spark, args.data)
    target = args.target
    interval = args.every
    close_after = (
        None if args.close_after_days is None else timedelta(days=args.close_after_days)
    )
    match args.job:
        case "areas":
            job = figures.area_adherence(
                read_stream("visits"), data, target, every=interval
            )
        case "collaborators":
            job = figures.collaborator_months(
                read_stream("visits"),
                data,
                target,
                every=interval,
                close_after=close_after,
            )
        case "alerts":
            job = figures.missed_visit_alerts(
                read_stream("visits"),
                data,
                target,
                every=interval,
                close_after=close_after,
            )
        case "dedup":
            job = dedup.unique_visits(read_stream("visits"), target, every=interval)
        case "sessions":
            job = sessions.field_sessions(
                read_stream("visits"), target, data.rules, every=interval
            )
        case "corrections":
            job = corrections.corrected_adherence(
                read_stream("visit_changes"), data, target, every=interval
            )
        case _:
            job = confirmations.delivery_confirmations(
                read_stream("send_queue"),
                read_stream("delivery_log"),
                target,
                every=interval,
            )
    job.query.awaitTermination()
