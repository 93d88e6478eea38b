"""Tests for CLI commands not covered elsewhere and for invalid arguments."""

import inspect
import pkgutil
import re
from datetime import timedelta

import pytest

from route_adherence.cli import main
from tests.support import bag, change, configured, make_visit, write_tables
from tests.worked_example import ENVELOPES, MONDAY

JANUARY_ARGS = ["--start=2026-01-01", "--end=2026-01-19"]


def test_adherence_filters_by_area(example_dir, capsys):
    assert (
        main(
            ["adherence", "--data", example_dir, *JANUARY_ARGS, "--only", "area=Filial"]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "|Filial|3   |4      |75.00|" in stdout and "Trad" not in stdout


def test_reports_can_read_merged_table(tmp_path, capsys):
    changes = [change(1, "D", 1), change(2, "I", 3, checkin=None)]
    data_dir = write_tables(
        tmp_path / "data", visits=[make_visit(1), make_visit(2)], visit_changes=changes
    )
    assert (
        main(
            [
                "merge-changes",
                "--data",
                data_dir,
                "--target",
                f"{tmp_path}/merged",
                "--create",
            ]
        )
        == 0
    )
    table_override = f"--conf=spark.route_adherence.table.visits={tmp_path}/merged"
    assert (
        main(
            [
                "adherence",
                "--data",
                data_dir,
                table_override,
                *JANUARY_ARGS,
                "--by=overall",
            ]
        )
        == 0
    )
    assert "|1   |2      |50.00|" in capsys.readouterr().out


def test_refresh_counts_is_idempotent_per_load_name(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", visits=[make_visit()])
    for load_name in ("monday", "monday", "tuesday"):
        assert (
            main(
                [
                    "refresh-counts",
                    "--data",
                    data_dir,
                    "--target",
                    f"{tmp_path}/counts",
                    "--load",
                    load_name,
                ]
            )
            == 0
        )
    assert bag(
        spark.read.parquet(f"{tmp_path}/counts").select("planned", "loads")
    ) == bag([(2, 2)])


def test_watched_units_can_be_set_in_spark_conf(spark, example_dir, capsys):
    with configured(spark, {"spark.route_adherence.watchedChains": "Rede Sol, Outra"}):
        assert (
            main(["adherence", "--data", example_dir, *JANUARY_ARGS, "--by=unit"]) == 0
        )
    assert re.findall(r"^\|(.+?) *\|", capsys.readouterr().out, re.MULTILINE) == [
        "unit",
        "Rede Sol",
    ]


def test_preview_can_be_written_to_directory(spark, example_dir, tmp_path, capsys):
    assert (
        main(
            [
                "run",
                "--data",
                example_dir,
                "--date",
                str(MONDAY),
                "--preview-to",
                f"{tmp_path}/preview",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/preview").count() == len(ENVELOPES)
    assert "===" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("call", "job", "arguments"),
    [
        (
            "backfill --outbox O --name again --dates-per-batch 3 --max-batches 2",
            "cli.reports.backfill",
            {"outbox": "O", "name": "again", "dates_per_batch": 3, "max_batches": 2},
        ),
        (
            "extract chains --query Q --split-by ID --column chain_code=ID --target T",
            "ingest.extract.extract_table",
            {
                "name": "chains",
                "target": "T",
                "query": "Q",
                "split_by": "ID",
                "source_columns": {"chain_code": "ID"},
            },
        ),
        (
            "ingest-export --export E --crlf --target T",
            "ingest.exports.ingest_export",
            {"line_end": "\r\n"},
        ),
        (
            "stream dedup --feeds F --target T --files-per-batch 7",
            "cli.streams.read_feed",
            {"files_per_batch": 7},
        ),
        (
            "stream dedup --feeds F --target T --every 1h",
            "streaming.dedup.unique_visits",
            {"every": "1h"},
        ),
        (
            "stream alerts --feeds F --target T --close-after-days 9",
            "streaming.figures.missed_visit_alerts",
            {"close_after": timedelta(days=9)},
        ),
    ],
)
def test_cli_options_are_passed_to_job(example_dir, monkeypatch, call, job, arguments):
    signature = inspect.signature(pkgutil.resolve_name(f"route_adherence.{job}"))

    def raise_with_call_args(*args, **kwargs):
        raise InterruptedError(signature.bind(*args, **kwargs).arguments)

    monkeypatch.setenv("ROUTE_ADHERENCE_DB_URL", "jdbc:never-opened")
    monkeypatch.setattr("route_adherence.cli.streams.read_feed", lambda *_: None)
    monkeypatch.setattr(f"route_adherence.{job}", raise_with_call_args)
    with pytest.raises(InterruptedError) as exc_info:
        main(
            [
                *call.split(),
                *(["--data", example_dir] if call.startswith("backfill") else []),
            ]
        )
    assert {name: exc_info.value.args[0].get(name) for name in arguments} == arguments


@pytest.mark.parametrize(
    ("call", "complaint"),
    [
        (["run"], "give --outbox"),
        (
            ["query", "roster_audit", "--option", "area=Trad"],
            "roster_audit takes: none",
        ),
        (["query", "missed_visit_risk", "--option", "cutoff=soon"], "takes: cutoff"),
        (["adherence", *JANUARY_ARGS, "--only", "unit=x"], "has no key unit"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    example_dir, capsys, call, complaint
):
    with pytest.raises(SystemExit, match="2"):
        main([*call, "--data", example_dir])
    assert complaint in capsys.readouterr().err
