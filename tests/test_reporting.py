"""Test report output for the worked example and variations of it."""

import re
from decimal import Decimal

import pytest

from route_adherence import Dataset
from route_adherence.ingest.landing import land_visits
from route_adherence.reporting import calendar, queries
from route_adherence.reporting.ranges import adherence_between
from tests.support import bag, configured, make_dataset, day, make_df, physical_plan
from tests.worked_example import MONDAY, TABLES

JANUARY = day("2026-01-01"), MONDAY
UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


def example(spark, rules=None, **overrides):
    return make_dataset(spark, rules, **(TABLES | overrides))


def month_counts(dataset, by):
    return {
        row[:-3]: (row.done, row.planned)
        for row in adherence_between(dataset, *JANUARY, by).collect()
    }


def test_calendar_handles_month_boundaries(spark):
    expected = [
        ("2026-01-19", "2026-01-17", "2026-01-01", "2026-01-12", "2026-01-18"),
        ("2026-01-01", "2025-12-31", "2025-12-01", "2025-12-29", "2026-01-04"),
        ("2026-01-05", "2026-01-03", "2026-01-01", "2025-12-29", "2026-01-04"),
        ("2026-02-02", "2026-01-31", "2026-01-01", "2026-01-26", "2026-02-01"),
        ("2024-03-01", "2024-02-29", "2024-02-01", "2024-02-26", "2024-03-03"),
    ]
    runs_df = calendar.reporting_calendar(
        make_df(spark, [(day(row[0]),) for row in expected] * 2, "run_date date")
    )
    result_df = runs_df.select(
        "run_date", "ref_date", "month_start", "week_start", "week_end"
    )
    assert bag(result_df) == bag([map(day, row) for row in expected])


def test_overall_adherence_metrics(spark, example_dir):
    expected = [
        ("day", 4, 6, Decimal("66.67")),
        ("week", 7, 8, Decimal("87.50")),
        ("month", 9, 11, Decimal("81.82")),
    ]
    assert bag(queries.adherence_overall(spark, example_dir).drop("run_date")) == bag(
        expected
    )


@pytest.mark.parametrize(
    ("by", "key", "counts", "rows"),
    [
        ("overall", (), (9, 11), 1),
        ("area", ("Não Identificada",), (1, 1), 4),
        ("leader", ("Bruno", "Trad"), (3, 2), 5),
        ("leader_collaborator", ("Fantasma", "Rui"), (1, 1), 6),
        ("area_collaborator", ("Trad", "Zeca"), (2, 1), 5),
        ("unit", ("Grupo Beta",), (1, 1), 3),
        ("group", ("Grupo Alfa",), (3, 5), 2),
        ("chain", ("Rede Sol",), (5, 7), 1),
    ],
)
def test_date_range_adherence_at_every_grain(spark, example_dir, by, key, counts, rows):
    actual = month_counts(Dataset(spark, example_dir), by)
    assert (actual[key], len(actual)) == (counts, rows)


def test_date_range_without_visits_returns_overall_row(spark, example_dir):
    result_df = adherence_between(
        Dataset(spark, example_dir), day("2020-01-01"), day("2020-02-01"), "overall"
    )
    assert bag(result_df) == bag([(0, 0, None)])


@pytest.mark.parametrize(
    ("query", "column", "value"),
    [
        (queries.adherence_by_area, "area", "Não Identificada"),
        (queries.adherence_by_area_collaborator, "area", "Trad"),
        (queries.adherence_by_leader, "supervisor", "Bruno"),
        (queries.adherence_by_leader_collaborator, "supervisor", "Bruno"),
    ],
)
def test_filter_argument_matches_filtering_full_result(
    spark, example_dir, query, column, value
):
    filtered = bag(query(spark, example_dir, **{column: value}).drop("position"))
    assert filtered and filtered == bag(
        query(spark, example_dir).filter(f"{column} = '{value}'").drop("position")
    )


def test_duplicate_area_mapping_doubles_area_counts_but_not_overall_counts(spark):
    dataset = example(spark, area_map=[*TABLES["area_map"], ("Caio", "Filial")])
    assert (
        month_counts(dataset, "area")["Filial",],
        month_counts(dataset, "overall")[()],
    ) == ((6, 8), (9, 11))


def test_chain_and_group_with_same_name_aggregate_into_one_unit(spark):
    dataset = example(
        spark,
        chains=[(1, "Grupo Alfa")],
        watch_list=[("Grupo Alfa", "group"), ("Grupo Alfa", "chain")],
    )
    assert month_counts(dataset, "unit") == {("Grupo Alfa",): (8, 12)}
    assert month_counts(dataset, "group") == {("Grupo Alfa",): (3, 5)}


def test_backfill_scans_visits_once_with_date_filter_pushdown(spark, sample_dir):
    with configured(spark, UNTRUNCATED_PLAN_CONF):
        plan = physical_plan(queries.adherence_by_area_collaborator(spark, sample_dir))
    (scan,) = [line for line in plan.splitlines() if "visits.parquet" in line]
    assert (
        "GreaterThanOrEqual(visit_ts,2025-11-01" in scan
        and "LessThan(visit_ts,2026-03-02" in scan
    )
    assert "store_label" not in scan
    assert plan.count("Exchange hashpartitioning") == 2
    assert not any(node in plan for node in ("Python", "Cartesian", "NestedLoop"))


def test_reports_prune_date_partitions_of_landed_table(spark, example_dir, tmp_path):
    land_visits(
        Dataset(spark, example_dir).visits,
        f"{tmp_path}/landed",
        f"{tmp_path}/quarantine",
    )
    with configured(
        spark,
        {
            "spark.route_adherence.table.visits": f"{tmp_path}/landed",
            **UNTRUNCATED_PLAN_CONF,
        },
    ):
        result_df = adherence_between(Dataset(spark, example_dir), *JANUARY, "overall")
        assert (
            ">= 2026-01-01"
            in physical_plan(result_df)
            .split("landed], PartitionFilters")[1]
            .split("PushedFilters")[0]
        )
        assert result_df.first()[:2] == (9, 11)
        units_df = adherence_between(Dataset(spark, example_dir), *JANUARY, "unit")
        assert "store_label" not in physical_plan(units_df)
    assert bag(units_df) == bag(
        adherence_between(Dataset(spark, example_dir), *JANUARY, "unit")
    )
