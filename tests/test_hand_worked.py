"""Test queries on small synthetic inputs against manually calculated results."""

from decimal import Decimal

import pytest

from route_adherence.catalog import discover_queries
from tests.support import bag, change, parse_timestamp, day, make_visit, write_tables

JAN = day("2026-01-01")
FEB = day("2026-02-01")
APR = day("2026-04-01")
SATURDAY = day("2026-01-17")
MONDAY = day("2026-01-19")
TUESDAY = day("2026-01-20")
UNKNOWN = "Não Identificada"


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, expected, **tables):
        assert bag(
            discover_queries()[query_name](spark, write_tables(tmp_path, **tables))
        ) == bag(expected)

    return assert_query_result


def make_planned_visits(done, planned, **overrides):
    """Build ``planned`` visits, of which ``done`` are completed. The date defaults to Saturday 17 January."""
    return [make_visit(**overrides)] * done + [
        make_visit(checkin=None, **overrides)
    ] * (planned - done)


def envelope(envelope_id, phone="+1", messages=(), run_date=MONDAY):
    return (
        envelope_id,
        run_date,
        parse_timestamp("2026-01-19 06:00"),
        "lider_area",
        "Ana",
        phone,
        list(messages),
    )


def test_preview_is_truncated_after_400_code_points(check):
    texts = ["😀" * 400, "😀" * 401, " a\n", " a\n", None]
    previews = ["😀" * 400, "😀" * 400 + "...", " a\n", " a\n", None]
    expected = [
        (1, position, MONDAY, "LIDER_AREA", "Ana", "+1", 5, text)
        for position, text in enumerate(previews, 1)
    ]
    check(
        "send_queue_preview",
        expected,
        send_queue=[envelope(1, messages=texts), envelope(2)],
    )


def test_series_ends_when_phone_or_date_changes(check):
    queue = [
        envelope(9),
        envelope(1),
        envelope(2),
        envelope(4, ""),
        envelope(5, ""),
        envelope(3, run_date=TUESDAY),
    ]
    expected = [
        (1, MONDAY, 1, 5, "+1", False),
        (2, MONDAY, 2, 5, "+1", True),
        (4, MONDAY, 3, 5, "", False),
        (5, MONDAY, 4, 5, "", True),
        (9, MONDAY, 5, 5, "+1", True),
        (3, TUESDAY, 1, 1, "+1", True),
    ]
    check("send_queue_sequence", expected, send_queue=queue)


def test_funnel_excludes_visit_by_first_matching_reason(check):
    visits = [
        make_visit(at=None, flag="Sim"),
        make_visit(at="2026-01-01", flag=""),
        make_visit(at="2026-01-01"),
        make_visit(None),
    ]
    expected = [("Ana", None, 1, 1, 0, 0, 0, 0, 0), ("Ana", JAN, 6, 0, 1, 1, 4, 2, 3)]
    check(
        "eligibility_funnel",
        expected,
        visits=visits + make_planned_visits(1, 3),
        holidays=[(JAN,), (JAN,)],
    )


def test_reconciliation_attributes_excess_to_duplicate_area_rows(check):
    visits = [
        *make_planned_visits(1, 2),
        make_visit(None),
        make_visit(boss="Caio"),
        make_visit(boss=None),
        make_visit(boss="ana"),
    ]
    area_map = [
        ("Ana", "Sul"),
        ("Ana", "Sul"),
        ("Ana", None),
        ("Caio", "Sul"),
        (None, "Sul"),
    ]
    check(
        "area_total_reconciliation",
        [(SATURDAY, 5, 2, 2, 4, 9)],
        visits=visits,
        area_map=area_map,
    )


def test_visits_synced_at_midnight_on_run_date_are_late(check):
    visits = [
        make_visit(),
        make_visit(checkin=None, synced="2026-01-18 23:59:59"),
        *make_planned_visits(2, 2, synced="2026-01-19"),
    ]
    visits.append(make_visit(at="2026-01-18", checkin=None, synced="2026-01-25"))
    expected = [(MONDAY, period, 3, 4, 75, 1, 2, 50, 25) for period in ("day", "week")]
    expected += [
        (MONDAY, "month", 3, 5, 60, 1, 2, 50, 10),
        (TUESDAY, "month", 3, 5, 60, 3, 4, 75, -15),
    ]
    expected += [(TUESDAY, "day", 0, 0, None, 0, 0, None, None)]
    check(
        "late_visit_restatement",
        expected,
        visits=visits,
        run_dates=[(MONDAY,), (TUESDAY,), (day("2026-01-18"),)],
    )


def test_duplicates_differing_only_in_sync_time_count_as_one_version(check):
    visits = [
        make_visit(synced="2026-01-18"),
        make_visit(synced="2026-01-20"),
        make_visit(checkin=None),
    ]
    visits += [
        make_visit(2, None),
        make_visit(2, None),
        make_visit(3),
        make_visit(None),
        make_visit(None),
    ]
    expected = [
        (1, 3, 2, True, parse_timestamp("2026-01-18"), parse_timestamp("2026-01-20")),
        (2, 2, 1, False, None, None),
    ]
    check("repeated_visit_ids", expected, visits=visits)


def test_deduplication_keeps_latest_record_before_eligibility_filter(check):
    visits = [
        make_visit(1),
        make_visit(1, checkin=None, synced="2026-01-18"),
        make_visit(None),
    ]
    visits += [
        make_visit(2, synced="2026-01-18"),
        make_visit(2, flag="Sim", synced="2026-01-19"),
    ]
    visits += [
        make_visit(3, checkin=None),
        make_visit(3),
        make_visit(4, checkin="GPS"),
        make_visit(4),
    ]
    check(
        "deduplicated_adherence", [("Ana", JAN, 1, 3, Decimal("33.33"))], visits=visits
    )


def test_roster_audit_reports_each_issue(check):
    issues = {
        "Ana": ["several_area_rows", "shared_phone"],
        "Caio": ["no_area", "several_phones", "bad_phone", "shared_phone"],
        "Dora": ["no_phone", "no_visits"],
    }
    phones = [
        ("Ana", "(00) 90000-0001"),
        ("Ana", "+5500900000001"),
        ("Caio", "00900000001"),
        ("Caio", "12"),
    ]
    check(
        "roster_audit",
        [(name, issue) for name in issues for issue in issues[name]],
        area_map=[
            ("Ana", "Sul"),
            ("Ana", "Sul"),
            ("Caio", "\t"),
            ("Dora", "Sul"),
            ("Edu", "Sul"),
            (None, None),
        ],
        leader_phones=[
            *phones,
            ("Dora", "n/a"),
            ("Edu", "0030000002"),
            ("Unlisted", "0030000002"),
        ],
        visits=[
            make_visit(),
            make_visit(boss="Caio", at=None),
            make_visit(boss="dora"),
            make_visit(boss="Edu"),
        ],
    )


def test_watch_list_names_require_exact_match(check):
    check(
        "watch_list_audit",
        [
            ("group", "Alfa", 1, 1, 2),
            ("chain", "Sol", 1, 0, 1),
            ("chain", "Alfa", 0, 0, 0),
        ],
        watch_list=[
            ("Alfa", "group"),
            ("Alfa", "group"),
            ("Sol", "chain"),
            ("Alfa", "chain"),
        ],
        customer_groups=[
            (1, "Alfa"),
            (1, "Alfa"),
            (1, "alfa"),
            (2, " ALFA"),
            (None, "Alfa"),
        ],
        customers=[(99999, 7), (3, None)],
        chains=[(7, "Sol"), (7, "Sol"), (None, "Sol")],
        visits=[
            make_visit(),
            make_visit(flag="Sim"),
            make_visit(store="2"),
            make_visit(store="no code"),
        ],
    )


def test_corrections_reassign_visit_and_update_outcome(check):
    changes = [
        change(1, "D", 1),
        change(2, "U", 1),
        change(3, "U", 2, boss="Caio"),
        change(4, "D", 3),
    ]
    visits = [
        make_visit(1, checkin=None),
        make_visit(2),
        make_visit(3, checkin=None),
        make_visit(4, checkin=None),
    ]
    expected = [
        ("Ana", JAN, 1, 4, 1, 2, 25, 50, 25),
        ("Caio", JAN, 0, 0, 1, 1, None, 100, None),
    ]
    check("correction_impact", expected, visits=visits, visit_changes=changes)


def test_rollup_total_counts_each_visit_once(check):
    expected = [
        (JAN, "total", None, None, None, 2, 3, Decimal("66.67")),
        (JAN, "area", "Sul", None, None, 2, 4, 50),
        (JAN, "supervisor", "Sul", "Ana", None, 2, 4, 50),
        (JAN, "collaborator", "Sul", "Ana", "Bia", 2, 2, 100),
        (JAN, "collaborator", "Sul", "Ana", None, 0, 2, 0),
        (JAN, "area", UNKNOWN, None, None, 1, 1, 100),
        (JAN, "supervisor", UNKNOWN, None, None, 1, 1, 100),
        (JAN, "collaborator", UNKNOWN, None, " Bia", 1, 1, 100),
    ]
    visits = [
        make_visit(),
        make_visit(who=None, checkin=None),
        make_visit(who=" Bia", boss=None),
    ]
    check(
        "adherence_rollup",
        expected,
        visits=visits,
        area_map=[("Ana", "Sul"), ("Ana", " Sul")],
    )


def test_adherence_change_decomposes_into_rate_and_mix(check):
    visits = (
        make_planned_visits(1, 2)
        + make_planned_visits(2, 2, boss=None)
        + make_planned_visits(3, 4, at="2026-02-03")
        + make_planned_visits(0, 1, at="2026-02-03", boss=None)
    )
    expected = [
        (FEB, "Sul", 0.75, 0.8, 20.0, 15.0),
        (FEB, UNKNOWN, 0.0, 0.2, -20.0, -30.0),
    ]
    check(
        "adherence_change_drivers",
        expected,
        visits=[*visits, make_visit(at="2026-04-01")],
        area_map=[("Ana", "Sul")],
    )


def test_bands_are_compared_with_previous_calendar_month(check):
    visits = (
        make_planned_visits(7, 10)
        + make_planned_visits(8, 10, who="Lia")
        + make_planned_visits(9, 10, who="Bia ", at="2026-02-03")
    )
    visits += [
        *make_planned_visits(0, 1, at="2026-04-01"),
        make_visit(None, "2026-02-03", who="Lia"),
        make_visit(who=" "),
    ]
    check(
        "adherence_band_moves",
        [(JAN, "none", "🟡", 2), (FEB, "🟡", "✅", 1), (APR, "none", "❌", 1)],
        visits=visits,
    )


def test_bottom_five_ranking_requires_ten_planned_visits(check):
    counts = {
        "Few": (0, 9),
        "a": (5, 10),
        "Z": (5, 10),
        "Busy": (10, 20),
        "Low": (1, 10),
        "E": (6, 10),
        "F": (7, 10),
    }
    visits = [
        row for name in counts for row in make_planned_visits(*counts[name], who=name)
    ]
    ranked = [
        ("Low", 1, 10, 10),
        ("Busy", 10, 20, 50),
        ("Z", 5, 10, 50),
        ("a", 5, 10, 50),
        ("E", 6, 10, 60),
    ]
    expected = [(JAN, UNKNOWN, rank, *row) for rank, row in enumerate(ranked, 1)]
    check("lowest_collaborators_by_area", expected, visits=visits)


def test_cohort_is_assigned_by_first_eligible_visit(check):
    visits = [
        make_visit(at="2026-01-02", flag="Sim"),
        make_visit(at="2026-01-18"),
        *make_planned_visits(1, 2, at="2026-01-26"),
    ]
    visits += [
        *make_planned_visits(0, 3, at="2026-01-12", who="Lia"),
        make_visit(at="2026-01-19", who="Rui"),
    ]
    expected = [
        (day("2026-01-12"), 0, 2, 1, 4, 25),
        (day("2026-01-12"), 2, 1, 1, 2, 50),
        (MONDAY, 0, 1, 1, 1, 100),
    ]
    check("starter_cohort_adherence", expected, visits=visits)


def test_hour_is_null_at_exact_midnight(check):
    visits = [
        make_visit(at="2026-01-19"),
        make_visit(at="2026-01-19 00:00:00.000001", checkin="GPS"),
    ]
    visits += [
        make_visit(at="2026-01-18 23:59", checkin="Manual e GPS"),
        make_visit(at="2026-01-18 23:00"),
    ]
    expected = [(0, None, 1, 1, 100, 0), (0, 0, 0, 1, 0, 0), (6, 23, 2, 2, 100, 1)]
    check("weekday_hour_adherence", expected, visits=visits)


def test_store_labels_join_to_customer_master_by_code(check):
    visits = [
        make_visit(store=label)
        for label in (" 007-A-B", " 007-A-B", "+7-x", "102", None, "1e3-x")
    ]
    expected = [(" 007-A-B", 7, 2, True), ("+7-x", 7, 1, True), ("102", 102, 1, False)]
    expected += [(None, 99999, 1, True), ("1e3-x", 99999, 1, True)]
    check(
        "visit_customer_codes",
        expected,
        visits=visits,
        customers=[(7, 1), (7, 2), (99999, None)],
    )


def test_store_directory_uses_latest_non_empty_name(check):
    visits = [
        make_visit(at="2026-01-05", store="1 - Antiga"),
        make_visit(store="1-a"),
        make_visit(store="1 - Z - 2 "),
    ]
    visits += [
        make_visit(at="2026-01-20", store="1 - "),
        make_visit(at=None, store="1-a"),
        make_visit(at=None, store="2"),
    ]
    expected = [
        (1, "Z - 2", 3, 5, day("2026-01-05"), TUESDAY),
        (2, None, 0, 1, None, None),
    ]
    check(
        "store_directory", expected, visits=[*visits, make_visit(store="no code - x")]
    )


def test_monthly_store_adherence_counts_distinct_service_days(check):
    visits = [
        *make_planned_visits(2, 2),
        make_visit(at="2026-01-05"),
        make_visit(at="2026-01-20", checkin=None),
        *make_planned_visits(0, 1, store=None),
    ]
    check(
        "adherence_by_store",
        [(1, JAN, 3, 4, 75, 2, SATURDAY), (99999, JAN, 0, 1, 0, 0, None)],
        visits=visits,
    )


def test_only_missed_visits_after_last_service_are_open(check):
    visits = [
        make_visit(at="2026-01-02"),
        make_visit(at="2026-01-14"),
        *make_planned_visits(2, 3),
        *make_planned_visits(0, 2, at="2026-01-20"),
    ]
    visits += [
        *make_planned_visits(0, 3, store="2"),
        make_visit(store="3"),
        make_visit(store=None),
    ]
    expected = [
        (1, 3, SATURDAY, 12, 2),
        (2, 0, None, None, 3),
        (3, 1, SATURDAY, None, 0),
    ]
    check("store_service_gaps", expected, visits=visits)


def test_pareto_accumulates_missed_visits_in_descending_order(check):
    visits = (
        make_planned_visits(0, 1, store="9")
        + make_planned_visits(1, 3, store="7")
        + make_planned_visits(1, 1, store="3")
        + make_planned_visits(0, 5, store="x")
    )
    expected = [(7, 2, 1, 2, 0.5), (2, 1, 2, 3, 0.75), (9, 1, 3, 4, 1.0)]
    check(
        "missed_visit_pareto",
        expected,
        visits=[*visits, make_visit(None, checkin="GPS", store="2")],
    )


def test_joins_fan_out_on_duplicate_area_customer_and_chain_rows(check):
    check(
        "area_chain_adherence",
        [("Sul", "Sol", 8, 16, 50), (UNKNOWN, "Sol", 4, 4, 100)],
        visits=[
            *make_planned_visits(1, 2),
            make_visit(boss=None),
            make_visit(store="2"),
            make_visit(store="3"),
        ],
        area_map=[("Ana", "Sul")] * 2,
        customers=[(1, 7), (1, 7), (2, 8), (3, None)],
        chains=[(7, "Sol"), (7, " Sol"), (8, " "), (None, "Lua")],
    )


def test_chain_coverage_includes_every_month_with_any_visit(check):
    check(
        "chain_coverage",
        [(7, JAN, 3, 2, 1, 1), (7, APR, 3, 0, 0, 3)],
        visits=[
            *make_planned_visits(2, 3),
            *make_planned_visits(0, 1, store="2"),
            make_visit(store="3", flag="Sim"),
            make_visit(at="2026-04-01", store="x"),
        ],
        customers=[(1, 7), (1, 7), (2, 7), (3, 7), (99999, 7), (None, 8), (4, None)],
    )


def test_off_route_substitution_is_counted_per_day(check):
    visits = (
        make_planned_visits(0, 1)
        + make_planned_visits(3, 4, flag="SIM ")
        + make_planned_visits(0, 2, at="2026-01-20")
        + make_planned_visits(0, 5, flag="N")
    )
    check(
        "off_route_substitution",
        [("Bia", JAN, 3, 3, 1)],
        visits=visits + make_planned_visits(0, 1, who="Lia", flag="Sim"),
    )


def test_every_range_has_overall_row_and_excludes_end_date(check):
    keys_by_grain = {
        "overall": (None, None, None, None),
        "area": ("Sul", None, None, None),
        "leader": ("Sul", "Ana", None, None),
        "leader_collaborator": (None, "Ana", "Bia", None),
        "area_collaborator": ("Sul", None, "Bia", None),
        "unit": (None, None, None, "Alfa"),
        "group": (None, None, None, "Alfa"),
    }
    expected = [(1, grain, *keys_by_grain[grain], 1, 2, 50) for grain in keys_by_grain]
    expected += [(2, grain, *keys_by_grain[grain], 3, 4, 75) for grain in keys_by_grain]
    check(
        "adherence_between",
        expected
        + [
            (range_id, "overall", None, None, None, None, 0, 0, None)
            for range_id in (3, 4)
        ],
        date_ranges=[
            (1, SATURDAY, MONDAY),
            (2, day("0001-01-01"), day("2200-01-01")),
            (3, FEB, APR),
            (4, FEB, JAN),
        ],
        visits=make_planned_visits(1, 2) + make_planned_visits(2, 2, at="2026-01-19"),
        area_map=[("Ana", "Sul")],
        customer_groups=[(1, "Alfa")],
        watch_list=[("Alfa", "group")],
    )


def test_only_weekday_regulars_without_synced_visits_are_silent(check):
    regulars = ("Quiet", "Late", "Elsewhere", "Present")
    visits = [
        make_visit(at=date, who=name)
        for name in regulars
        for date in ("2026-01-10", "2025-12-27")
    ]
    visits += [
        make_visit(who="Late", synced="2026-01-19"),
        make_visit(who=" Elsewhere", boss=None, flag="Sim"),
    ]
    visits += [
        make_visit(who="Present", synced="2026-01-18 23:59"),
        *make_planned_visits(2, 2, at="2026-01-10", who="Once"),
    ]
    visits += [make_visit(at="2026-01-03", who="Once", synced="2026-01-19")]
    expected = [(MONDAY, "Sul", "Quiet", 4, 2), (MONDAY, "Sul", "Late", 4, 2)]
    check(
        "silent_collaborators",
        expected,
        visits=visits,
        area_map=[("Ana", "Sul")] * 2,
        run_dates=[(MONDAY,)] * 2,
    )
