"""Test that a merge shuffles changed visits and copies unchanged visits without a shuffle."""

from collections import Counter

import pytest

from route_adherence.ingest import corrections
from route_adherence.operators import key_filter
from route_adherence.operators.merges import upsert
from route_adherence.sizing import session_with_partition_size
from route_adherence.sources import dated_table
from route_adherence.sources.dated_table import DatedTable
from route_adherence.sources.schemas import DATE, LONG, VISIT_CONTENT_FIELDS, schema
from tests.support import (
    bag,
    change,
    configured,
    make_dataset,
    make_df,
    physical_plan,
    make_visit,
    session_with_conf,
)


def test_unchanged_visits_are_not_joined_or_shuffled(
    spark, tmp_path, at_scale, monkeypatch
):
    path = str(tmp_path / "visits")
    visits = [make_visit(visit_id) for visit_id in [*range(1000), 5, None]]
    corrections.write_visits(make_dataset(spark, visits=visits).visits, path)
    join_row_counts = []
    publish_plans = []
    original_lookup = corrections.lookup
    original_publish = DatedTable._publish

    def lookup_spy(facts, *args, **kwargs):
        join_row_counts.append(facts.count())
        return original_lookup(facts, *args, **kwargs)

    def publish_spy(table, folders, df):
        publish_plans.append(physical_plan(df))
        original_publish(table, folders, df)

    monkeypatch.setattr(corrections, "lookup", lookup_spy)
    monkeypatch.setattr(DatedTable, "_publish", publish_spy)
    changes = [change(1, "D", 0), change(2, "U", 1, who="Rui")]
    corrections.merge_changes(
        make_dataset(spark, visit_changes=changes).visit_changes, path
    )

    assert max(join_row_counts) < 20
    assert ["Exchange" in plan for plan in publish_plans] == [False]
    merged_df = corrections.corrected_visits(spark, path).select(
        *VISIT_CONTENT_FIELDS, "change_id"
    )
    assert bag(merged_df) == bag([(*make_visit(1, who="Rui")[:7], 2), *visits[2:]])


def test_commit_compacts_small_files_within_date_partition(spark, tmp_path, at_scale):
    table = DatedTable(spark, str(tmp_path / "table"), schema(id=LONG, day=DATE), "day")
    table.commit(
        "load",
        ["2026-01-05"],
        spark.range(0, 90, 1, 9).selectExpr("id", "date'2026-01-05' AS day"),
    )
    assert (table.read().count(), len(table.read().inputFiles())) == (90, 1)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_large_month_partition_is_written_by_multiple_tasks(
    spark, tmp_path, at_scale, monkeypatch, adaptive
):
    monkeypatch.setattr(dated_table, "_STAGED_SPLIT_BYTES", 32 << 10)
    table = DatedTable(
        spark, str(tmp_path / "table"), schema(id=LONG, month=DATE), "month"
    )
    df = spark.range(0, 40_000, 1, 20).selectExpr("id", "date'2026-01-01' AS month")
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": adaptive,
            "spark.sql.files.minPartitionNum": "20",
        },
    ):
        upsert(table, "load", df, ["id", "month"])

    rows_per_file = bag(table.read().selectExpr("input_file_name()"))
    assert max(rows_per_file.values()) <= 10_000
    assert bag(table.read()) == bag(df)


@pytest.mark.parametrize(
    "max_words", [1, key_filter.MAX_WORDS], ids=["saturated", "roomy"]
)
def test_key_filter_splits_rows_without_false_negatives(spark, monkeypatch, max_words):
    monkeypatch.setattr(key_filter, "MAX_WORDS", max_words)
    df = make_df(spark, [(key,) for key in [*range(-1000, 1000), 0, None]], "id long")
    id_filter = key_filter.KeyFilter(spark.range(-1000, 1000, 10), "id")
    candidates = bag(id_filter.candidates(df))
    non_candidates = bag(id_filter.others(df))
    assert candidates + non_candidates == bag(df)
    assert bag(df.filter("id % 10 = 0")) - candidates == Counter()
    assert (None,) in non_candidates


def test_partition_size_override_preserves_original_session_and_other_config(spark):
    properties = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.files.maxPartitionBytes": "999",
    }
    session = session_with_conf(spark, properties)
    assert [
        session_with_partition_size(session, 5).conf.get(name) for name in properties
    ] == ["Asia/Tokyo", "5"]
    assert {name: session.conf.get(name) for name in properties} == properties


@pytest.mark.parametrize(("advised", "expected"), [("1k", "1024"), ("1g", "4096")])
def test_partition_size_override_only_lowers_advisory_partition_size(
    spark, advised, expected
):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session = session_with_conf(spark, {conf_key: advised})
    assert (
        session_with_partition_size(session, 4096).conf.get(conf_key),
        session.conf.get(conf_key),
    ) == (expected, advised)
