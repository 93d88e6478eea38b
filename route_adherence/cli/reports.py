"""Commands that produce envelopes for the sender."""

from __future__ import annotations

from argparse import Namespace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from route_adherence.cli.arguments import Commands
from route_adherence.dataset import Dataset
from route_adherence.delivery.outcomes import write_remaining_messages
from route_adherence.delivery.queue import enqueue_run
from route_adherence.plans.backfill import DATES_PER_BATCH, backfill
from route_adherence.plans.daily_run import outbox_table, run_daily
from route_adherence.reporting.outbox import preview
from route_adherence.reporting.periods import collect_run_dates


def register(commands: Commands) -> None:
    """Register the reporting subcommands."""
    run_parser = commands.add("run", _run_daily_reports)
    run_parser.add_argument(
        "--outbox", help="where envelopes are stored; not needed for a preview"
    )
    run_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        default=date.today(),
        help="the run date; default: today",
    )
    run_parser.add_argument(
        "--directors-only",
        action="store_true",
        help="address only the directors' Monday report",
    )
    run_parser.add_argument(
        "--preview", action="store_true", help="print the messages and store nothing"
    )
    run_parser.add_argument(
        "--preview-to",
        help="a preview that is written to this new Parquet folder instead of printed",
    )
    run_parser.add_argument(
        "--override-phone", help="address everything to this number"
    )

    backfill_parser = commands.add("backfill", _backfill)
    backfill_parser.add_argument("--outbox", required=True)
    backfill_parser.add_argument(
        "--name",
        default="backfill",
        help="the same name resumes; a new one starts afresh",
    )
    backfill_parser.add_argument("--dates-per-batch", type=int, default=DATES_PER_BATCH)
    backfill_parser.add_argument(
        "--max-batches", type=int, help="pause after this many batches"
    )

    queue_parser = commands.add("queue", _enqueue_reports, reads_data=False)
    queue_parser.add_argument("--outbox", required=True)
    queue_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        default=date.today(),
        help="the run date; default: today",
    )
    queue_parser.add_argument(
        "--target", required=True, help="the location of the table send_queue"
    )

    commands.add("resume-delivery", _resume_delivery).add_argument(
        "--target", required=True
    )


def _run_daily_reports(spark: SparkSession, args: Namespace) -> int:
    """Build one day's reports and write them to the outbox."""
    data = Dataset(spark, args.data)
    is_preview = args.preview or bool(args.preview_to) or data.rules.preview_only
    if not (args.outbox or is_preview):
        args.reject("give --outbox, --preview or --preview-to")
    result = run_daily(
        data,
        args.date,
        args.outbox,
        directors_only=args.directors_only,
        preview=is_preview,
        override_phone=args.override_phone,
    )
    if args.preview_to:
        preview(result.envelopes).write.parquet(args.preview_to)
    elif is_preview:
        _print_messages(result.envelopes)
    for leader in result.skipped.orderBy("recipient").toLocalIterator():
        print(
            f"Skipped {leader.recipient} ({leader.area}): the area had no collaborator in the period."
        )
    return result.exit_status


def _backfill(spark: SparkSession, args: Namespace) -> int:
    """Backfill reports for every date in the run_dates table."""
    data = Dataset(spark, args.data)
    batch_options = {
        "dates_per_batch": args.dates_per_batch,
        "max_batches": args.max_batches,
    }
    return backfill(
        data,
        collect_run_dates(data.run_dates),
        args.outbox,
        name=args.name,
        **batch_options,
    ).exit_status


def _enqueue_reports(spark: SparkSession, args: Namespace) -> None:
    """Add one day's envelopes to the send queue, where their delivery can be tracked."""
    if enqueue_run(
        outbox_table(spark, args.outbox), args.date, args.target, datetime.now()
    ):
        print(f"Queued the envelopes of {args.date}.")
    else:
        print(f"Nothing to do: {args.date} is queued already or has no envelopes.")


def _resume_delivery(spark: SparkSession, args: Namespace) -> None:
    """Write the queued messages that have not been delivered yet."""
    data = Dataset(spark, args.data)
    write_remaining_messages(data.send_queue, data.delivery_log, args.target)


def _print_messages(envelopes: DataFrame) -> None:
    for row in preview(envelopes).orderBy("seq", "message_no").toLocalIterator():
        print(
            f"=== {row.seq} of {row.total}, message {row.message_no}: {row.kind} {row.recipient} {row.phone}"
        )
        print(row.message)
