"""Edge-case tests for the analyses, using small sets of visits with hand-computed results."""

from decimal import Decimal

import pytest

from route_adherence.quality import checkins, names
from route_adherence.stores import labels, routes, service
from route_adherence.trends import areas, collaborators, supervisors
from tests.support import bag, make_dataset, day, make_visit


def january(number):
    return day(f"2026-01-{number:02}")


def january_visit(number, **values):
    return make_visit(at=f"{january(number)} 10:00", **values)


def missed_on(number, **values):
    return january_visit(number, checkin=None, **values)


def test_low_streak_spans_days_off_and_ends_at_exactly_70_percent(spark):
    threshold_visits = [january_visit(10)] * 7 + [missed_on(10)] * 3
    visits = [
        *map(missed_on, (2, 5, 9)),
        january_visit(6, visit_id=None),
        *threshold_visits,
        *map(missed_on, (12, 13)),
    ]
    actual = collaborators.find_low_streaks(make_dataset(spark, visits=visits).eligible)
    assert bag(actual) == bag([("Bia", january(2), january(9), 3, 0, 3, False)])


def test_supervisor_history_ignores_outlier_row_and_starts_new_period_on_return(spark):
    visits = [
        january_visit(2),
        january_visit(3),
        january_visit(3),
        january_visit(3, boss="Abel"),
        january_visit(9, boss=" Caio"),
        january_visit(20),
    ]
    assert bag(
        supervisors.build_supervisor_history(
            make_dataset(spark, visits=visits).classified
        )
    ) == bag(
        [
            ("Bia", january(2), january(9), "Ana", 2),
            ("Bia", january(9), january(20), "Caio", 1),
            ("Bia", january(20), None, "Ana", 1),
        ]
    )


def test_tied_supervisors_share_rank_and_changes_are_null_after_missing_week(spark):
    visits = [
        january_visit(5),
        january_visit(5, boss="Caio"),
        missed_on(5, boss="Dora"),
        january_visit(12, boss="Dora"),
        january_visit(19),
    ]
    ranking_df = supervisors.weekly_ranking(make_dataset(spark, visits=visits).eligible)
    assert bag(
        ranking_df.select("supervisor", "place", "pct_change", "place_change")
    ) == bag(
        [
            *[("Ana", 1, None, None)] * 2,
            ("Caio", 1, None, None),
            ("Dora", 3, None, None),
            ("Dora", 1, 100, -2),
        ]
    )


def test_rolling_adherence_sums_counts_over_calendar_days(spark):
    dataset = make_dataset(
        spark, visits=[missed_on(1), january_visit(2), *[missed_on(8)] * 2]
    )
    latest_row = (
        areas.rolling_adherence(dataset.eligible, dataset.area_map)
        .orderBy("visit_date")
        .collect()[-1]
    )
    assert (latest_row.pct, latest_row.pct_7, latest_row.pct_28) == (
        0,
        Decimal("33.33"),
        25,
    )


def test_anomaly_baseline_uses_only_preceding_days(spark):
    dataset = make_dataset(
        spark,
        visits=[january_visit(2)] * 40
        + [missed_on(2)] * 10
        + [missed_on(30)] * 4
        + [missed_on(31)] * 9,
    )
    (anomaly,) = areas.detect_anomalies(dataset.eligible, dataset.area_map).collect()
    assert (anomaly.visit_date, anomaly.baseline, anomaly.z) == (
        january(30),
        0.8,
        pytest.approx(-4),
    )


def test_any_checkin_within_seven_days_recovers_missed_visit(spark):
    visits = [
        missed_on(1),
        missed_on(2),
        missed_on(3),
        missed_on(9),
        january_visit(9, flag="Sim"),
        missed_on(20, flag="Sim"),
    ]
    dataset = make_dataset(spark, visits=visits, holidays=[(january(3),)])
    expected = [(1, january(1), 1, None, None), (1, january(2), 1, january(9), 7)]
    assert bag(
        service.find_recovery_visits(dataset.classified, dataset.holidays)
    ) == bag(expected)


def test_route_stability_requires_two_consecutive_weeks(spark):
    visits = [
        january_visit(5, store="1"),
        january_visit(11, store="2"),
        january_visit(12, store="2"),
        january_visit(13, store="2"),
        january_visit(14, store="3"),
        january_visit(26),
    ]
    assert bag(routes.stability(make_dataset(spark, visits=visits).eligible)) == bag(
        [("Bia", january(12), 1, 1, 1, 1 / 3)]
    )


def test_store_matching_both_label_parts_counts_as_one_candidate(spark):
    stores = [
        "5 - Sol-Norte",
        "5 - norte",
        "6 - Lua",
        "7 - LUA",
        " sol-Norte ",
        "x - lua",
        "Mar",
    ]
    actual = labels.link_uncoded_labels(
        make_dataset(spark, visits=[make_visit(store=store) for store in stores]).visits
    )
    assert bag(actual) == bag(
        [(" sol-Norte ", 1, 1, 5), ("x - lua", 1, 2, None), ("Mar", 1, 0, None)]
    )


def test_checkins_within_three_minutes_are_rapid_unless_at_same_store(spark):
    stops = [
        ("00:00:00", "9"),
        ("10:00:00", "1"),
        ("10:01:00", "1"),
        ("10:04:00", "2"),
        ("10:07:00.000001", "3"),
    ]
    visits = [
        make_visit(at=f"2026-01-17 {time}", store=store) for time, store in stops * 2
    ]
    assert bag(
        checkins.find_rapid_checkins(make_dataset(spark, visits=visits).classified)
    ) == bag([("Bia", january(17), 4, 1)])


def test_name_variants_match_ignoring_case_accents_and_whitespace(spark):
    name_variants = ["Érica Sá", "Érica Sá", "ÉRICA  SA\t", "Erika Sá", " ", "\t"]
    actual = names.find_collaborator_variants(
        make_dataset(
            spark, visits=[make_visit(who=name) for name in name_variants]
        ).visits
    )
    assert bag(actual.drop("collaborator")) == bag(
        [("erica sa", count, 2, "Érica Sá") for count in (2, 1)]
    )
