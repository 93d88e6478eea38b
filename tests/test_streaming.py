"""Test the streaming jobs with out-of-order input, restarts and replayed micro-batches."""

from datetime import timedelta
from decimal import Decimal
from itertools import count

import pytest

from route_adherence.cli import main
from route_adherence.sources import ranged_table
from route_adherence.streaming import (
    confirmations,
    corrections,
    dedup,
    figures,
    sessions,
)
from route_adherence.streaming.runner import read_feed
from tests.support import (
    bag,
    change,
    parse_timestamp,
    make_dataset,
    day,
    make_visit,
    write_rows,
)

JANUARY = day("2026-01-01")
FEBRUARY = day("2026-02-01")


class StreamingHarness:
    """Manage file sources and checkpoints for streaming tests, with one input file per micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.path = str(folder / "table")
        self._numbers = count()

    def arrive(self, table, *batches):
        for rows in batches:
            staging_path = self.folder / table / "_upload"
            write_rows(staging_path, table, rows)
            staging_path.rename(
                staging_path.with_name(f"{next(self._numbers)}.parquet")
            )

    def feed(self, table):
        (self.folder / table).mkdir(exist_ok=True)
        return read_feed(self.spark, table, str(self.folder / table), files_per_batch=1)

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
        commits_dir = self.folder / "table" / "_checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.fixture
def harness(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def test_area_adherence(spark, harness):
    dataset = make_dataset(
        spark, area_map=[("Ana", " Sul"), ("Ana", "Sul")], holidays=[(JANUARY,)]
    )

    def run():
        return bag(
            figures.area_adherence(
                harness.feed("visits"), dataset, harness.path
            ).finish()
        )

    harness.arrive(
        "visits",
        [make_visit(at="2026-01-01"), make_visit(flag="Sim")],
        [make_visit(), make_visit(None, boss=None)],
    )
    run()
    harness.forget_last_commit()
    harness.arrive("visits", [make_visit(checkin=None)])
    assert run() == bag(
        [
            ("Sul", day("2026-01-17"), 2, 4, 50),
            ("Não Identificada", day("2026-01-17"), 1, 0, None),
        ]
    )


def test_stream_with_trigger_interval_stays_active(harness):
    stream = dedup.unique_visits(
        harness.feed("visits"), harness.path, every="200 milliseconds"
    )
    try:
        for visit_id in (1, 2):
            harness.arrive("visits", [make_visit(visit_id)])
            stream.query.processAllAvailable()
            assert stream.query.isActive and stream.read().count() == visit_id
    finally:
        stream.query.stop()


def test_collaborator_months(spark, harness):
    def run():
        return bag(
            figures.collaborator_months(
                harness.feed("visits"), make_dataset(spark), harness.path
            ).finish()
        )

    harness.arrive(
        "visits",
        [
            make_visit(who=" Bia"),
            make_visit(at="2026-02-20", checkin=None),
            make_visit(who=" "),
        ],
    )
    run()
    harness.forget_last_commit()
    harness.arrive(
        "visits",
        [make_visit(at="2026-01-02"), make_visit(at="2026-01-30", checkin="GPS")],
    )
    january_row = (
        "Bia",
        JANUARY,
        2,
        3,
        Decimal("66.67"),
        "❌",
        parse_timestamp("2026-01-17 10:00"),
    )
    assert run() == bag([january_row, ("Bia", FEBRUARY, 0, 1, 0, "❌", None)])


def test_closed_month_is_evicted_from_state_but_kept_in_table(spark, harness):
    for visit_dates in (
        ["2026-01-17", "2026-05-01"],
        ["2026-05-02"],
        ["2026-01-18", "2026-04-30"],
    ):
        harness.arrive(
            "visits", [make_visit(at=visit_date) for visit_date in visit_dates]
        )
        feed = harness.feed("visits")
        stream = figures.collaborator_months(
            feed, make_dataset(spark), harness.path, close_after=timedelta(days=10)
        )
        result_df = stream.finish()
    assert {row.month_start.month: row.done for row in result_df.collect()} == {
        1: 1,
        4: 1,
        5: 2,
    }
    assert stream.query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_late_rows_retract_alert(spark, harness):
    def run():
        return bag(
            figures.missed_visit_alerts(
                harness.feed("visits"), make_dataset(spark), harness.path
            ).finish()
        )

    harness.arrive(
        "visits",
        [
            make_visit(at=f"2026-03-08 {time}", checkin=None)
            for time in ("00:30", "01:00", "01:59:59")
        ],
    )
    assert run() == bag(
        [
            ("Ana", parse_timestamp("2026-03-07 23:00"), 3, 3),
            ("Ana", parse_timestamp("2026-03-08 00:00"), 3, 3),
        ]
    )
    harness.forget_last_commit()
    harness.arrive(
        "visits",
        [make_visit(at="2026-03-07 23:00")] * 7
        + [make_visit(at="2026-03-08 02:00")] * 6,
    )
    assert run() == bag([("Ana", parse_timestamp("2026-03-08 00:00"), 9, 3)])


def test_duplicates_are_dropped_regardless_of_delay(harness):
    def run():
        return bag(dedup.unique_visits(harness.feed("visits"), harness.path).finish())

    null_ts_visit = make_visit(2, None, None)
    null_id_visit = make_visit(None)
    harness.arrive(
        "visits",
        [make_visit(), make_visit(), null_ts_visit],
        [null_id_visit, null_id_visit, make_visit(3)],
    )
    run()
    harness.forget_last_commit()
    harness.arrive(
        "visits",
        [
            make_visit(synced="2027-01-01"),
            make_visit(who="bia"),
            null_ts_visit,
            null_id_visit,
        ],
    )
    assert run() == bag(
        row[:7]
        for row in [
            make_visit(),
            make_visit(3),
            make_visit(who="bia"),
            null_ts_visit,
            *[null_id_visit] * 3,
        ]
    )


def test_landed_files_in_date_partition_are_compacted(harness, monkeypatch):
    monkeypatch.setattr(dedup, "COMPACT_EVERY_BATCHES", 4)
    harness.arrive("visits", *[[make_visit(visit_id)] for visit_id in range(4)])
    landed_df = dedup.unique_visits(harness.feed("visits"), harness.path).finish()
    assert (landed_df.count(), len(landed_df.inputFiles())) == (4, 2)


def test_late_checkin_merges_sessions_including_multi_day_session(harness):
    def run():
        return bag(
            sessions.field_sessions(harness.feed("visits"), harness.path).finish()
        )

    multi_day_visits = [
        make_visit(at=parse_timestamp("2026-01-11 01:00") + timedelta(hours=hours))
        for hours in range(0, 101, 2)
    ]
    harness.arrive("visits", [make_visit(at="2026-01-10 21:00"), *multi_day_visits])
    assert len(run()) == 2
    harness.forget_last_commit()
    bridging_visit = make_visit(at="2026-01-10 23:00")
    isolated_visit = make_visit(at="2026-01-10 18:59:59.999999")
    harness.arrive("visits", [bridging_visit, isolated_visit, make_visit(checkin=None)])
    assert run() == bag(
        [
            (
                "Bia",
                parse_timestamp("2026-01-10 18:59:59.999999"),
                parse_timestamp("2026-01-10 18:59:59.999999"),
                1,
            ),
            (
                "Bia",
                parse_timestamp("2026-01-10 21:00"),
                parse_timestamp("2026-01-15 05:00"),
                53,
            ),
        ]
    )


@pytest.mark.parametrize("carry_every", [corrections.CARRY_EVERY_BATCHES, 1])
def test_corrections_retract_previous_visit_counts(
    spark, harness, monkeypatch, carry_every
):
    monkeypatch.setattr(corrections, "CARRY_EVERY_BATCHES", carry_every)
    dataset = make_dataset(
        spark,
        visits=[
            make_visit(1),
            make_visit(1, boss="Caio"),
            make_visit(2, checkin=None),
            make_visit(3),
            make_visit(None),
        ],
    )

    def run():
        return bag(
            corrections.corrected_adherence(
                harness.feed("visit_changes"), dataset, harness.path
            ).finish()
        )

    assert run() == bag([("Ana", JANUARY, 3, 3, 100), ("Caio", JANUARY, 1, 1, 100)])
    harness.arrive(
        "visit_changes",
        [change(5, "U", 1, at="2026-02-03"), change(6, "D", 2), change(7, "D", 3)],
    )
    run()
    harness.forget_last_commit()
    stale = change(1, "U", 2)
    duplicate = change(5, "U", 1, at="2026-02-03")
    update_after_delete = change(8, "U", 3, checkin="GPS")
    off_route = change(9, "I", 4, flag="Sim")
    harness.arrive("visit_changes", [stale, duplicate, update_after_delete, off_route])
    assert run() == bag([("Ana", JANUARY, 1, 1, 100), ("Ana", FEBRUARY, 1, 1, 100)])
    harness.forget_last_commit()
    harness.arrive("visit_changes", [stale, change(10, "D", 1), change(11, "U", 3)])
    assert run() == bag([("Ana", JANUARY, 2, 1, 200)])


def corrupt_parquet_files(folders):
    """Deliberately corrupt the Parquet files in these folders, so that reading any of them fails."""
    paths = [path for folder in folders for path in folder.glob("*.parquet")]
    assert paths
    for path in paths:
        path.write_bytes(b"unreadable")


def test_corrections_skip_ledger_partitions_between_changed_ids(
    spark, harness, monkeypatch
):
    monkeypatch.setattr(ranged_table, "ROWS_PER_RANGE", 10)
    dataset = make_dataset(
        spark, visits=[make_visit(visit_id) for visit_id in range(100)]
    )

    def run():
        return bag(
            corrections.corrected_adherence(
                harness.feed("visit_changes"), dataset, harness.path
            ).finish()
        )

    run()
    corrupt_parquet_files(
        (harness.folder / "table" / "_ledger" / "opening").glob("id_range=[1-8]")
    )
    harness.arrive(
        "visit_changes",
        [change(1, "U", 3, checkin=None), change(2, "D", 97), change(3, "I", 2**62)],
    )
    assert run() == bag([("Ana", JANUARY, 99, 100, 99)])


def test_unmatched_attempt_stays_pending_without_rescanning_old_partitions(
    spark, harness
):
    def run():
        feeds = harness.feed("send_queue"), harness.feed("delivery_log")
        return confirmations.delivery_confirmations(*feeds, harness.path).finish()

    # Synthetic envelopes and delivery attempts.
    def make_envelope(envelope_id, date):
        return (
            envelope_id,
            day(date),
            parse_timestamp(f"{date} 06:00"),
            "diretoria",
            "Iara",
            "+1",
            ["a"],
        )

    def make_attempt(envelope_id, date):
        return (
            envelope_id,
            envelope_id,
            1,
            parse_timestamp(f"{date} 07:00"),
            True,
            None,
        )

    harness.arrive(
        "send_queue",
        [
            make_envelope(1, "2026-01-01"),
            make_envelope(3, "2026-01-01"),
            make_envelope(9, "2026-01-03"),
        ],
    )
    harness.arrive("delivery_log", [make_attempt(2, "2026-01-04")])
    run()
    corrupt_parquet_files([harness.folder / "table" / "run_date=2026-01-01"])
    harness.arrive(
        "delivery_log", [make_attempt(0, "2026-01-03"), make_attempt(9, "2026-01-03")]
    )
    run()
    harness.arrive("send_queue", [make_envelope(2, "2026-01-04")])
    recent_df = run().filter("run_date > '2026-01-01'")
    assert bag(recent_df.select("envelope_id", "overdue")) == bag(
        [(9, False), (2, False)]
    )


def test_attempts_may_arrive_before_their_envelope(harness):
    def run():
        feeds = harness.feed("send_queue"), harness.feed("delivery_log")
        return bag(confirmations.delivery_confirmations(*feeds, harness.path).finish())

    def make_attempt(message_no, time, ok=True):
        return (
            hash((message_no, time)),
            1,
            message_no,
            parse_timestamp(f"2026-01-01 {time}"),
            ok,
            None,
        )

    harness.arrive(
        "delivery_log",
        [
            make_attempt(1, "05:59"),
            make_attempt(1, "08:00"),
            make_attempt(2, "09:00"),
            make_attempt(9, "07:00"),
        ],
    )
    assert not run()
    # Synthetic envelope.
    harness.arrive(
        "send_queue",
        [
            (
                1,
                JANUARY,
                parse_timestamp("2026-01-01 06:00"),
                "diretoria",
                "Iara",
                "+1",
                ["a", "b", "c"],
            )
        ],
    )
    run()
    harness.forget_last_commit()
    harness.arrive(
        "delivery_log",
        [
            make_attempt(1, "06:00"),
            make_attempt(3, "09:00:01"),
            make_attempt(3, "07:00", ok=False),
        ],
    )
    assert run() == bag(
        [
            (1, 1, JANUARY, parse_timestamp("2026-01-01 06:00"), False),
            (1, 2, JANUARY, parse_timestamp("2026-01-01 09:00"), False),
            (1, 3, JANUARY, None, True),
        ]
    )


@pytest.mark.parametrize(
    ("job", "column", "values"),
    [
        ("areas", "area", ["Trad"]),
        ("collaborators", "planned", [4]),
        ("alerts", "missed", [3, 3, 3]),
        ("dedup", "checkin_type", ["Manual", None]),
        ("sessions", "checkins", [1]),
        ("corrections", "supervisor", ["Ana", "Ana", "Bruno", "Caio", "Dora"]),
        ("confirmations", "overdue", [True]),
    ],
)
def test_cli_runs_streaming_jobs(spark, harness, example_dir, job, column, values):
    harness.arrive("visits", [make_visit(), *[make_visit(checkin=None)] * 3])
    harness.arrive("visit_changes", [change(1, "D", 8)])
    # Synthetic envelope.
    harness.arrive(
        "send_queue",
        [
            (
                1,
                JANUARY,
                parse_timestamp("2026-01-01 06:00"),
                "diretoria",
                "Iara",
                "+1",
                ["a"],
            )
        ],
    )
    harness.arrive("delivery_log", [])
    assert (
        main(
            [
                "stream",
                job,
                "--data",
                example_dir,
                "--feeds",
                str(harness.folder),
                "--target",
                harness.path,
            ]
        )
        == 0
    )
    assert bag(spark.read.parquet(harness.path).select(column)) == bag(zip(values))
