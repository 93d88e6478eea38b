"""Commands that ingest source data into tables."""

from __future__ import annotations

from argparse import Namespace
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from route_adherence.cli.arguments import Commands, pair
from route_adherence.dataset import Dataset
from route_adherence.ingest import (
    corrections,
    daily_counts,
    exports,
    extract,
    landing,
    snapshot,
)
from route_adherence.sources.database import Database
from route_adherence.sources.schemas import SCHEMAS


def register(commands: Commands) -> None:
    """Register the ingestion subcommands."""
    extract_table = commands.add("extract", _extract, reads_data=False)
    extract_table.add_argument(
        "name", choices=list(SCHEMAS), help="the declared table to fill"
    )
    source_group = extract_table.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--table")
    source_group.add_argument("--query")
    extract_table.add_argument(
        "--split-by",
        help="a number, date or time column over which to spread the connections",
    )
    extract_table.add_argument(
        "--column",
        type=pair,
        action="append",
        default=[],
        help="DECLARED_NAME=DATABASE_NAME",
    )

    extract_all = commands.add("extract-all", _extract_all, reads_data=False)
    extract_all.add_argument(
        "--sources",
        type=Path,
        required=True,
        help="a TOML file with one section per table",
    )

    export = commands.add("ingest-export", _ingest_export, reads_data=False)
    export.add_argument("--export", required=True, help="the folder of text files")
    export.add_argument(
        "--crlf",
        action="store_true",
        help="records end in a carriage return and a line feed",
    )

    land = commands.add("land", _land)
    land.add_argument("--quarantine", required=True)
    land.add_argument(
        "--since",
        type=date.fromisoformat,
        help="replace only the days from this one on",
    )

    merge = commands.add("merge-changes", _merge_changes)
    merge.add_argument(
        "--create",
        action="store_true",
        help="first store the uncorrected visits as the target",
    )

    refresh = commands.add("refresh-counts", _refresh_counts)
    refresh.add_argument(
        "--load",
        help="take all visits as one load of this name, instead of loads by arrival",
    )
    refresh.add_argument(
        "--today",
        type=date.fromisoformat,
        default=date.today(),
        help="rows synced from then on wait",
    )

    for parser in (
        extract_table,
        extract_all,
        export,
        commands.add("snapshot", _snapshot),
        land,
        merge,
        refresh,
    ):
        parser.add_argument("--target", required=True)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract a table from the database configured by the ROUTE_ADHERENCE_DB_* environment variables."""
    source = {
        "table": args.table,
        "query": args.query,
        "split_by": args.split_by,
        "source_columns": dict(args.column),
    }
    extracted = extract.extract_table(
        spark, Database.from_environment(), args.name, args.target, **source
    )
    print(f"Extracted {extracted.count()} rows.")


def _extract_all(spark: SparkSession, args: Namespace) -> None:
    """Extract all database tables listed in the sources file to a data directory."""
    if not args.sources.is_file():
        args.reject(f"there is no file {args.sources}")
    sources = extract.parse_sources(args.sources.read_text(encoding="utf-8"))
    for name, extracted in extract.extract_sources(
        spark, Database.from_environment(), sources, args.target
    ).items():
        print(f"Extracted {extracted.count()} rows of {name}.")


def _ingest_export(spark: SparkSession, args: Namespace) -> None:
    """Ingest semicolon-delimited visit exports into a typed table."""
    ingested = exports.ingest_export(
        spark, args.export, args.target, line_end="\r\n" if args.crlf else "\n"
    )
    print(
        f"Stored {ingested.visits.count()} visits and quarantined {ingested.quarantine.count()} records."
    )


def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the validated source tables to a new data directory and profile them."""
    profile = snapshot.profile_tables(
        snapshot.take_snapshot(Dataset(spark, args.data), args.target)
    )
    profile.orderBy("table_name", "column_name").show(
        sum(map(len, SCHEMAS.values())), truncate=False
    )


def _land(spark: SparkSession, args: Namespace) -> None:
    """Write valid visits partitioned by date and quarantine invalid ones."""
    landed = landing.land_visits(
        Dataset(spark, args.data).visits, args.target, args.quarantine, since=args.since
    )
    date_filter = (
        f"visit_date IS NULL OR visit_date >= DATE '{args.since}'"
        if args.since
        else "true"
    )
    accepted_count, rejected_count = (df.filter(date_filter).count() for df in landed)
    print(f"Stored {accepted_count} visits and quarantined {rejected_count}.")


def _merge_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge back-office changes into the target visits table."""
    data = Dataset(spark, args.data)
    changes = data.visit_changes
    if args.create:
        corrections.write_visits(data.visits, args.target)
    corrections.merge_changes(changes, args.target)


def _refresh_counts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the daily counts from new loads and loads with additional rows."""
    data = Dataset(spark, args.data)
    table = daily_counts.counts_table(spark, args.target)
    if args.load:
        daily_counts.apply_load(table, args.load, data.eligible)
    else:
        daily_counts.refresh(table, data.eligible, today=args.today)
