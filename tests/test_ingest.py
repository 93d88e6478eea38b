"""Tests for data sources, stored tables and ingestion jobs."""

import uuid
from types import SimpleNamespace

import pytest

from route_adherence import Dataset
from route_adherence.cli import main
from route_adherence.ingest import corrections, daily_counts, exports
from route_adherence.sources import files, scratch
from route_adherence.sources.dated_table import DatedTable
from route_adherence.sources.readers import SourceError, create_local_df
from route_adherence.sources.schemas import SCHEMAS, SOURCE_TABLES, VISIT_CONTENT_FIELDS
from route_adherence.sources.writers import write_table
from tests.support import (
    Visit,
    bag,
    change,
    configured,
    make_dataset,
    day,
    make_visit,
    write_tables,
)
from tests.worked_example import TABLES

# Synthetic values that expose quoting, encoding and null-handling bugs.
EDGE_CASE_VISITS = [
    make_visit(
        1,
        "2026-03-08 00:30:00.000123",
        "Manual ",
        "",
        " Érica\t",
        " ",
        '1 - "A"; b\nc\r\nd\re\\',
        "2026-03-08",
    ),
    make_visit(2, None, "", None, "#😀", "NULL", '"'),
    make_visit(None, "1969-12-31 23:59:59.5", None, "Não", '""', "\\N", "ç" * 40_000),
    *[make_visit(900)] * 2,
    Visit(*[None] * 8),
]

SOURCES_TOML = """
[visits]
query = "SELECT * FROM v WHERE ID >= {lowest_id}"
split_by = "ID"
columns.visit_id = "ID"

[chains]
table = "v"
columns.chain_code = "ID"
columns.chain_name = "{name_column}"
"""


def export_text(rows, line_end="\n"):
    def format_field(value):
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return "".join(
        ";".join(map(format_field, row)) + line_end
        for row in [SCHEMAS["visits"].names, *rows]
    )


@pytest.fixture
def crash_while_publishing(monkeypatch):
    """Return a function that injects one failure at the worst point: after a commit has emptied its partitions."""

    def inject_failure():
        original_publish = DatedTable._publish

        def failing_publish(table, folders, df):
            monkeypatch.undo()
            original_publish(table, folders, df.limit(0))
            raise ConnectionError

        monkeypatch.setattr(DatedTable, "_publish", failing_publish)

    return inject_failure


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_export_round_trips_and_malformed_records_are_quarantined(
    spark, tmp_path, line_end
):
    # Deliberately malformed records: invalid ID, invalid timestamp, too few fields and too many fields.
    malformed = [
        ("x", *make_visit()[1:]),
        (1, "yesterday", *make_visit()[2:]),
        (1, None),
        (*make_visit(), "more"),
    ]
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "a.csv").write_bytes(
        export_text(malformed + EDGE_CASE_VISITS, line_end).encode("utf-8-sig")
    )
    (tmp_path / "export" / "b.csv").write_bytes(export_text([], line_end).encode())
    ingested = exports.ingest_export(
        spark, f"{tmp_path}/export", f"{tmp_path}/typed", line_end=line_end
    )
    assert bag(ingested.visits) == bag(EDGE_CASE_VISITS)
    quarantined = ingested.quarantine.collect()
    assert [row.source_file[-5:] for row in quarantined] == ["a.csv"] * 4
    assert any("yesterday" in row.raw_record for row in quarantined)


def test_export_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        export_text([make_visit()]).replace("collaborator", "someone"), encoding="utf-8"
    )
    with pytest.raises(Exception, match="header does not conform"):
        exports.ingest_export(spark, f"{tmp_path}/a.csv", f"{tmp_path}/typed")


def test_snapshot_matches_source_after_rerun(spark, example_dir, tmp_path):
    for _ in range(2):
        assert main(["snapshot", "--data", example_dir, "--target", str(tmp_path)]) == 0
    snapshot = Dataset(spark, str(tmp_path))
    assert all(bag(snapshot.table(name)) == bag(TABLES[name]) for name in SOURCE_TABLES)


def test_snapshot_fails_before_writing_on_schema_mismatch(
    spark, example_dir, tmp_path, caplog
):
    spark.sql("SELECT '1' AS chain_code").write.parquet(f"{tmp_path}/chains")
    with configured(
        spark, {"spark.route_adherence.table.chains": f"{tmp_path}/chains"}
    ):
        assert (
            main(
                ["snapshot", "--data", example_dir, "--target", f"{tmp_path}/snapshot"]
            )
            == 2
        )
    assert (
        "column chain_code is string, not bigint; column chain_name is missing"
        in caplog.text
    )
    assert not (tmp_path / "snapshot").exists()


def test_write_table_refuses_to_overwrite_input_or_unrelated_files(spark, tmp_path):
    df = spark.range(3)
    write_table(df, f"{tmp_path}/a table")
    with pytest.raises(FileExistsError, match="is an input"):
        write_table(spark.read.parquet(f"{tmp_path}/a table"), f"{tmp_path}/a table")
    with pytest.raises(FileExistsError, match="holds a table, which is not part"):
        write_table(df, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/a table").count() == 3


def test_landing_is_idempotent_and_preserves_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", visits=EDGE_CASE_VISITS)
    for _ in range(2):
        assert (
            main(
                [
                    "land",
                    "--data",
                    data_dir,
                    "--target",
                    f"{tmp_path}/ok",
                    "--quarantine",
                    f"{tmp_path}/bad",
                ]
            )
            == 0
        )
    accepted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("ok", "bad")
    )
    assert bag(accepted_df.select(*Visit._fields)) + bag(
        rejected_df.select(*Visit._fields)
    ) == bag(EDGE_CASE_VISITS)
    assert bag(rejected_df.select("reason")) == bag(
        [("no_visit_ts",)] * 2 + [("unknown_flag",)]
    )


def test_incremental_landing_preserves_older_partitions(spark, tmp_path, capsys):
    old_valid = make_visit(1, "2026-01-09")
    old_invalid = make_visit(2, "2026-01-09", flag="N")
    undated = make_visit(3, None)
    initial = [
        old_valid,
        old_invalid,
        undated,
        make_visit(4, "2026-01-10"),
        make_visit(5, "2026-01-11", flag=""),
    ]
    recent = [make_visit(5, "2026-01-11"), make_visit(6, "2026-01-12")]
    land_args = [
        "land",
        "--target",
        f"{tmp_path}/ok",
        "--quarantine",
        f"{tmp_path}/bad",
    ]
    assert (
        main([*land_args, "--data", write_tables(tmp_path / "all", visits=initial)])
        == 0
    )
    files_before = files.list_names(spark, f"{tmp_path}/ok/visit_date=2026-01-09")

    extract_dir = write_tables(
        tmp_path / "recent", visits=[make_visit(7, "2026-01-09"), *recent]
    )
    assert main([*land_args, "--data", extract_dir, "--since", "2026-01-10"]) == 0
    accepted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{name}").select(*Visit._fields)
        for name in ("ok", "bad")
    )
    assert (bag(accepted_df), bag(rejected_df)) == (
        bag([old_valid, *recent]),
        bag([old_invalid, undated]),
    )
    assert (
        files.list_names(spark, f"{tmp_path}/ok/visit_date=2026-01-09") == files_before
    )
    assert capsys.readouterr().out.endswith("Stored 2 visits and quarantined 1.\n")


def merge(spark, path, *changes):
    corrections.merge_changes(
        make_dataset(spark, visit_changes=changes).visit_changes, path
    )
    return bag(
        corrections.corrected_visits(spark, path).select(
            *VISIT_CONTENT_FIELDS, "change_id"
        )
    )


def test_late_and_replayed_changes_do_not_overwrite_newer_changes(spark, tmp_path):
    path = str(tmp_path / "visits")
    unchanged_visit = make_visit(None, "2026-01-01")
    initial = [
        make_visit(1, "2026-01-05"),
        make_visit(1, None),
        make_visit(2),
        make_visit(3),
        unchanged_visit,
    ]
    corrections.write_visits(make_dataset(spark, visits=initial).visits, path)
    files_before = files.list_names(spark, f"{path}/visit_date=2026-01-01")
    newer = [
        change(11, "U", 1, at="2026-02-01"),
        change(12, "D", 2),
        change(13, "U", 3, who="Rui"),
        change(14, "D", 4),
    ]
    older = [change(1, "D", 1), change(2, "U", 2), change(3, "D", 3), change(4, "I", 4)]
    expected = bag(
        [
            (*make_visit(1, "2026-02-01")[:7], 11),
            (*make_visit(3, who="Rui")[:7], 13),
            unchanged_visit,
        ]
    )
    assert [
        merge(spark, path, *changes) for changes in (newer, older, older + newer)
    ] == [expected] * 3
    assert files.list_names(spark, f"{path}/visit_date=2026-01-01") == files_before


def test_partially_merged_table_fails_validation_until_merge_is_retried(
    spark, tmp_path, crash_while_publishing
):
    path = str(tmp_path / "visits")
    corrections.write_visits(
        make_dataset(spark, visits=[make_visit(1), make_visit(2)]).visits, path
    )
    crash_while_publishing()
    with pytest.raises(ConnectionError):
        merge(spark, path, change(1, "D", 1))
    with configured(spark, {"spark.route_adherence.table.visits": path}):
        with pytest.raises(SourceError, match="table visits is half changed"):
            Dataset(spark).verify("visits")
        assert merge(spark, path, change(1, "D", 1)) == bag([make_visit(2)])
        Dataset(spark).verify("visits")


def test_loads_are_applied_exactly_once(spark, tmp_path, crash_while_publishing):
    table = daily_counts.counts_table(spark, str(tmp_path / "counts"))
    first_df = make_dataset(
        spark, visits=[make_visit(), make_visit(at="2026-01-02", boss=None)]
    ).eligible
    second_df = make_dataset(
        spark, visits=[make_visit(checkin=None), make_visit(None)]
    ).eligible
    daily_counts.apply_load(table, "2026/01", first_df)
    crash_while_publishing()
    with pytest.raises(ConnectionError):
        daily_counts.apply_load(table, "2026/02", second_df)
    for load_name, load_df in [
        ("2026/01", first_df),
        ("2026/02", second_df),
        ("2026/02", second_df),
    ]:
        daily_counts.apply_load(table, load_name, load_df)
    expected = [(day("2026-01-17"), "Ana", 2, 2, 2), (day("2026-01-02"), None, 1, 1, 1)]
    assert bag(daily_counts.read_counts(table)) == bag(expected)


def test_mid_month_refresh_does_not_lose_later_arrivals(spark, tmp_path):
    table = daily_counts.counts_table(spark, str(tmp_path / "counts"))
    sync_times = [
        None,
        "2026-01-17 11:00",
        "2026-01-18 05:00",
        "2026-01-18 09:00",
        "2026-01-31",
        "2026-02-01",
    ]
    for today, num_synced, expected_count, num_loads in [
        ("2026-01-18", 3, 2, 2),
        ("2026-02-02", 6, 6, 3),
        ("2026-03-01", 6, 6, 3),
    ]:
        visits = [make_visit(synced=synced) for synced in sync_times[:num_synced]]
        daily_counts.refresh(
            table, make_dataset(spark, visits=visits).eligible, today=day(today)
        )
        assert bag(daily_counts.read_counts(table)) == bag(
            [(day("2026-01-17"), "Ana", expected_count, expected_count, num_loads)]
        )


def test_daily_cli_refreshes_match_full_recompute_up_to_cutoff(spark, tmp_path):
    table = daily_counts.counts_table(spark, str(tmp_path / "counts"))
    visits = []
    for run_number, today in enumerate(["2026-01-18", "2026-01-19", "2026-01-20"], 1):
        visits += [
            make_visit(),
            make_visit(checkin=None, synced=f"{today} 05:00"),
            make_visit(synced="2025-12-31 23:00"),
        ]
        data_dir = write_tables(tmp_path / today, visits=visits)
        refresh_args = [
            "refresh-counts",
            "--data",
            data_dir,
            "--target",
            table.path,
            "--today",
            today,
        ]
        assert main(refresh_args) == 0
        expected = (
            day("2026-01-17"),
            "Ana",
            2 * run_number,
            3 * run_number - 1,
            min(run_number + 1, 3),
        )
        assert bag(daily_counts.read_counts(table)) == bag([expected])
    state_before = table.applied(), table.read().inputFiles()
    assert main(refresh_args) == 0
    assert (table.applied(), table.read().inputFiles()) == state_before


def test_counts_with_null_parts_are_rejected_and_left_unchanged(spark, tmp_path):
    table = daily_counts.counts_table(spark, str(tmp_path / "counts"))
    row = (day("2026-01-17"), "Ana", 5, 5, 1)
    table.overwrite(create_local_df(spark, [(*row, None)], table.schema))
    with pytest.raises(Exception, match="lack their parts"):
        daily_counts.apply_load(
            table, "next", make_dataset(spark, visits=[make_visit()]).eligible
        )
    assert bag(daily_counts.read_counts(table)) == bag([row])


def test_refresh_preserves_dates_missing_from_input(
    spark, tmp_path, crash_while_publishing
):
    table = daily_counts.counts_table(spark, str(tmp_path / "counts"))
    initial_df = make_dataset(
        spark,
        visits=[
            make_visit(at="2026-01-02"),
            make_visit(),
            make_visit(synced="2026-01-17 11:00"),
        ],
    ).eligible
    recent_df = make_dataset(
        spark,
        visits=[make_visit(), make_visit(), make_visit(synced="2026-01-18 11:00")],
    ).eligible
    daily_counts.refresh(table, initial_df)
    crash_while_publishing()
    with pytest.raises(ConnectionError):
        daily_counts.refresh(table, recent_df)
    daily_counts.refresh(table, recent_df)
    expected = [
        (day("2026-01-02"), "Ana", 1, 1, 1),
        (day("2026-01-17"), "Ana", 4, 4, 2),
    ]
    assert bag(daily_counts.read_counts(table)) == bag(expected)


def test_resume_delivery_drops_delivered_messages_on_rerun(spark, tmp_path):
    # Synthetic envelope and delivery attempt.
    queue = [
        (1, day("2026-01-05"), make_visit().visit_ts, "diretoria", "Iara", "+1", ["a"])
    ]
    for log, remaining in [
        ([], 1),
        ([(1, 1, 1, make_visit().visit_ts, True, None)], 0),
    ]:
        data_dir = write_tables(
            tmp_path / f"data-{remaining}", send_queue=queue, delivery_log=log
        )
        assert (
            main(
                ["resume-delivery", "--data", data_dir, "--target", f"{tmp_path}/todo"]
            )
            == 0
        )
        assert (
            spark.read.schema("message string").parquet(f"{tmp_path}/todo").count()
            == remaining
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = scratch.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)


def test_scope_cleans_up_only_data_materialized_inside_it(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scope():
        (scoped_path,) = scratch.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert outer_df.count() == 3 and not files.exists(spark, scoped_path)


def test_only_materialized_dataframes_can_be_dropped(spark):
    materialized_df = scratch.materialize(spark.range(0, 3, 1, 1))
    (path,) = materialized_df.inputFiles()
    with pytest.raises(KeyError):
        scratch.drop_materialized(spark.read.parquet(path))
    scratch.drop_materialized(materialized_df)
    assert not files.exists(spark, path)


def test_small_job_writes_few_files_despite_many_shuffle_partitions(spark):
    with configured(
        spark, {"spark.sql.shuffle.partitions": "10000"}
    ), scratch.steps_of_about(1000):
        materialized_df, row_count = scratch.materialize_with_count(
            spark.range(0, 1000, 1, 200)
        )
        assert scratch.materialize_with_count(materialized_df.filter("id < 0"))[1] == 0
    assert (
        row_count == 1000
        and len(materialized_df.inputFiles()) == spark.sparkContext.defaultParallelism
    )
