"""Tests for delivery from outbox to queue to outcomes, using synthetic data with hand-computed results."""

from route_adherence.delivery import outcomes, pacing, queue
from tests.support import bag, parse_timestamp, make_dataset, day, make_df
from tests.worked_example import ENVELOPES, MONDAY

MORNING = parse_timestamp("2026-01-19 06:00")


def envelope(envelope_id, messages, phone="+1", run_date=MONDAY):
    return (envelope_id, run_date, MORNING, "lider_area", "Ana", phone, messages)


def attempts(*results):
    return [
        (
            attempt_id,
            envelope_id,
            message_no,
            MORNING,
            succeeded,
            f"erro {attempt_id}" if succeeded is False else None,
        )
        for attempt_id, (envelope_id, message_no, succeeded) in enumerate(results)
    ]


def test_queues_outbox_and_summarizes_outcomes(spark):
    schema_ddl = "run_date date, seq int, kind string, recipient string, phone string, messages array<string>"
    queue_df = queue.to_queue_rows(make_df(spark, ENVELOPES, schema_ddl), MORNING)
    ordered_rows = queue_df.orderBy("envelope_id").collect()
    assert [(row.recipient, row.queued_ts) for row in ordered_rows] == [
        (row[3], MORNING) for row in ENVELOPES
    ]
    log_rows = attempts(
        *[(row.envelope_id, 1, row.recipient != "Caio") for row in ordered_rows[:5]]
    )
    assert bag(
        outcomes.summary(
            queue_df, make_dataset(spark, delivery_log=log_rows).delivery_log
        )
    ) == bag([(MONDAY, 6, 4, 1, 1)])


def test_successful_retry_clears_failure_and_only_undelivered_messages_remain(spark):
    log_rows = attempts(
        (1, 1, False),
        (1, 1, True),
        (2, 1, True),
        (2, 2, False),
        (2, 2, False),
        (2, 2, None),
        (3, 1, False),
    )
    dataset = make_dataset(
        spark,
        send_queue=[envelope(1, ["a"]), envelope(2, ["b", "c", "d"]), envelope(3, [])],
        delivery_log=log_rows * 2,
    )
    assert bag(outcomes.summary(dataset.send_queue, dataset.delivery_log)) == bag(
        [(MONDAY, 3, 2, 1, 0)]
    )
    remaining_df = outcomes.remaining_messages(dataset.send_queue, dataset.delivery_log)
    expected = [(1, "c", 3, "erro 4"), (2, "d", 0, None)]
    assert bag(
        remaining_df.select("position", "message", "attempts", "last_error")
    ) == bag(expected)


def test_pending_envelopes_do_not_reset_consecutive_failures(spark):
    envelopes = [envelope(n, ["a"], run_date=day(f"2026-01-0{n}")) for n in range(1, 6)]
    log_rows = attempts((1, 1, False), (2, 1, True), (3, 1, False), (5, 1, False))
    dataset = make_dataset(spark, send_queue=envelopes, delivery_log=log_rows)
    expected = [("Ana", "+1", 2, day("2026-01-03"), day("2026-01-02"))]
    assert bag(
        outcomes.find_unreachable_recipients(dataset.send_queue, dataset.delivery_log)
    ) == bag(expected)


def test_send_schedule_accumulates_pacing_delays(spark):
    dataset = make_dataset(
        spark,
        send_queue=[
            envelope(1, ["a", "b"]),
            envelope(2, []),
            envelope(3, ["c"], phone="+2"),
        ],
    )
    pacing_config = pacing.Pacing(
        start_up=1000, per_message=100, within_envelope=10, same_phone=1, other_phone=2
    )
    schedule_df = pacing.estimate_send_schedule(
        dataset.send_queue, pacing_config
    ).select("envelope_id", "starts_after", "ends_after")
    assert bag(schedule_df) == bag([(1, 1000, 1210), (2, 1211, 1211), (3, 1213, 1313)])
