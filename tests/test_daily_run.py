"""End-to-end tests for the daily run and backfill, mostly through the CLI."""

import re

import pytest

from route_adherence import Dataset, Rules
from route_adherence.cli import main
from route_adherence.plans import backfill as backfilling
from route_adherence.plans.daily_run import outbox_table, run_daily
from route_adherence.sources.readers import create_local_df
from tests.support import bag, configured, make_dataset, day, write_rows, write_tables
from tests.worked_example import ENVELOPES, MONDAY, TABLES, TRAD_TEXT

SUNDAY = day("2026-01-18")
TUESDAY = day("2026-01-20")

# Synthetic envelopes representing the output of earlier runs.
OTHER_DATE_ENVELOPE = (day("2025-06-02"), 1, "diretoria", "Iara", "+1", ["antigo"])
STALE_ENVELOPE = (MONDAY, 9, "lider_area", "Edu", "+1", ["antigo"])


@pytest.fixture
def outbox(spark, tmp_path):
    table = outbox_table(spark, str(tmp_path / "outbox"))
    table.overwrite(
        create_local_df(spark, [OTHER_DATE_ENVELOPE, STALE_ENVELOPE], table.schema)
    )
    return table


def run(data_dir, outbox, run_date, *options):
    return main(
        [
            "run",
            "--data",
            data_dir,
            "--outbox",
            outbox.path,
            "--date",
            str(run_date),
            *options,
        ]
    )


def test_run_overwrites_only_its_date_and_reports_skipped_leaders(
    example_dir, outbox, capsys
):
    assert run(example_dir, outbox, MONDAY) == 0
    assert bag(outbox.read()) == bag([OTHER_DATE_ENVELOPE, *ENVELOPES])
    assert capsys.readouterr().out.startswith("Skipped Edu (Centro Norte)")


def test_directors_only_preserves_other_envelopes(example_dir, outbox):
    assert run(example_dir, outbox, MONDAY, "--directors-only") == 0
    assert bag(outbox.read([MONDAY])) == bag(
        [(MONDAY, 1, *ENVELOPES[1][2:]), (MONDAY, 2, *STALE_ENVELOPE[2:])]
    )

    assert run(example_dir, outbox, MONDAY) == 0
    assert (
        run(example_dir, outbox, MONDAY, "--directors-only", "--override-phone", "+999")
        == 0
    )
    redirected_envelope = (*ENVELOPES[1][:4], "+999", ENVELOPES[1][5])
    assert bag(outbox.read()) == bag(
        [OTHER_DATE_ENVELOPE, ENVELOPES[0], redirected_envelope, *ENVELOPES[2:]]
    )


def test_writes_one_file_per_date_without_broadcast_joins(
    example_dir, outbox, at_scale, spark
):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert run(example_dir, outbox, MONDAY) == 0
    assert (
        bag(outbox.read([MONDAY])) == bag(ENVELOPES)
        and len(outbox.read([MONDAY]).inputFiles()) == 1
    )


def test_staging_config_forces_preview_and_overrides_phone(
    spark, example_dir, outbox, capsys
):
    with configured(
        spark,
        {
            "spark.route_adherence.previewOnly": "true",
            "spark.route_adherence.overridePhone": "+9",
        },
    ):
        assert run(example_dir, outbox, MONDAY) == 0
    assert capsys.readouterr().out.count(" +9\n") == 6
    assert bag(outbox.read()) == bag([OTHER_DATE_ENVELOPE, STALE_ENVELOPE])


def test_preview_prints_all_messages_without_writing_outbox(
    example_dir, outbox, capsys
):
    assert (
        run(example_dir, outbox, MONDAY, "--preview", "--override-phone", "+999") == 0
    )
    stdout = capsys.readouterr().out
    assert (
        f"=== 4 of 6, message 1: LIDER_AREA Bruno +999\n{TRAD_TEXT}" in stdout
        and stdout.count("+999") == 6
    )
    assert bag(outbox.read()) == bag([OTHER_DATE_ENVELOPE, STALE_ENVELOPE])


@pytest.mark.parametrize(
    ("run_date", "options"), [(SUNDAY, []), (TUESDAY, ["--directors-only"])]
)
def test_run_without_scheduled_reports_is_noop(outbox, tmp_path, run_date, options):
    assert run(str(tmp_path / "no such folder"), outbox, run_date, *options) == 0
    assert bag(outbox.read()) == bag([OTHER_DATE_ENVELOPE, STALE_ENVELOPE])


def test_run_fails_on_empty_roster(outbox, tmp_path):
    assert (
        run(
            write_tables(tmp_path / "data", **(TABLES | {"area_map": []})),
            outbox,
            MONDAY,
        )
        == 1
    )
    assert bag(outbox.read()) == bag([OTHER_DATE_ENVELOPE, STALE_ENVELOPE])


def test_run_fails_on_missing_table_and_logs_its_name(outbox, tmp_path, caplog):
    data_dir = write_tables(tmp_path / "data", **TABLES)
    (tmp_path / "data" / "chains.parquet").unlink()
    assert run(data_dir, outbox, MONDAY) == 2
    assert "table chains is missing" in caplog.text


def test_rerun_without_recipients_clears_its_date(spark, outbox):
    result = run_daily(
        make_dataset(spark, area_map=[("Edu", "Norte")]), MONDAY, outbox.path
    )
    assert (result.exit_status, bag(result.skipped)) == (
        0,
        bag([(MONDAY, "Edu", "Norte")]),
    )
    assert bag(outbox.read()) == bag([OTHER_DATE_ENVELOPE])


def test_queue_is_idempotent_per_date_and_leaves_messages_pending(
    spark, outbox, tmp_path
):
    data_dir = tmp_path / "data"
    queue_args = [
        "queue",
        "--outbox",
        outbox.path,
        "--target",
        f"{data_dir}/send_queue.parquet",
        "--date",
    ]
    assert [main([*queue_args, str(run_date)]) for run_date in (MONDAY, TUESDAY)] == [
        0,
        0,
    ]
    outbox.overwrite(
        create_local_df(
            spark, [*ENVELOPES, (TUESDAY, *STALE_ENVELOPE[1:])], outbox.schema
        )
    )
    assert [main([*queue_args, str(run_date)]) for run_date in (MONDAY, TUESDAY)] == [
        0,
        0,
    ]

    write_rows(data_dir / "delivery_log.parquet", "delivery_log", [])
    assert (
        main(
            ["resume-delivery", "--data", str(data_dir), "--target", f"{tmp_path}/todo"]
        )
        == 0
    )
    pending_df = spark.read.parquet(f"{tmp_path}/todo").select("run_date", "message")
    assert bag(pending_df) == bag([(MONDAY, "antigo"), (TUESDAY, "antigo")])


def test_long_report_is_split_across_consecutive_envelopes(spark, example_dir):
    dataset = Dataset(spark, example_dir, rules=Rules(entries_per_message=1))
    envelopes = iter(
        run_daily(dataset, MONDAY, preview=True).envelopes.orderBy("seq").collect()
    )
    for _, _, kind, recipient, phone, (full_text,) in ENVELOPES:
        title = full_text.splitlines()[0]
        overflow = re.findall(r"\n\n- .*\n.*", full_text.split("🏪")[0])[1:]
        continuations = [
            f"{title}\n\n\nContinuação (parte {part}){entry}\n"
            for part, entry in enumerate(overflow, 2)
        ]
        for message in [full_text.replace("".join(overflow), ""), *continuations]:
            assert next(envelopes)[3:] == (kind, recipient, phone, [message])
    assert next(envelopes, None) is None


def test_backfill_resumes_after_crash(
    spark, example_dir, outbox, tmp_path, monkeypatch
):
    dataset, batches = Dataset(spark, example_dir), []

    def crash_after_writing_second_batch(dataset, batch, path):
        result = run_daily(dataset, batch, path)
        batches.append(batch)
        if len(batches) == 2:
            raise ConnectionError
        return result

    monkeypatch.setattr(backfilling, "run_daily", crash_after_writing_second_batch)
    dates = [TUESDAY, MONDAY, SUNDAY, MONDAY]
    with pytest.raises(ConnectionError):
        backfilling.backfill(dataset, dates, outbox.path, dates_per_batch=2)
    for _ in range(2):
        assert backfilling.backfill(dataset, dates, outbox.path, dates_per_batch=2) == (
            [],
            0,
        )

    assert batches == [[SUNDAY, MONDAY], [TUESDAY], [TUESDAY]]
    tuesday_envelopes = (
        run_daily(dataset, TUESDAY, preview=True).envelopes.drop("total").collect()
    )
    assert bag(outbox.read()) == bag(
        [OTHER_DATE_ENVELOPE, *ENVELOPES, *tuesday_envelopes]
    )
