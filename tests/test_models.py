"""Test the models against exact solutions and held-out visits."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from route_adherence import Dataset
from route_adherence.models import queries, rebalancing, segments, stand_ins
from route_adherence.models.risk import RiskModel
from route_adherence.sources import scratch
from tests.brute_force import group_by_key
from tests.support import bag, parse_timestamp, make_dataset, select, make_visit

STORE_VISITS_FILTER = "WHERE person IS NOT NULL AND customer_code <> 99999"


def test_effects_match_exact_ridge_solution(spark, any_dir):
    columns = "person, customer_code, count(*), count(*) FILTER (is_done)"
    pair_counts = select(
        any_dir, columns, "counted_visits", f"{STORE_VISITS_FILTER} GROUP BY ALL"
    )
    feature_index = {
        name: idx
        for idx, name in enumerate({name for pair in pair_counts for name in pair[:2]})
    }
    mean = sum(pair[3] for pair in pair_counts) / sum(pair[2] for pair in pair_counts)
    gram = np.zeros((len(feature_index), len(feature_index)))
    residual_sums = np.zeros(len(feature_index))
    for person, store, visits, done in pair_counts:
        indices = [feature_index[person], feature_index[store]]
        gram[np.ix_(indices, indices)] += visits
        residual_sums[indices] += done - visits * mean
    exact_rates = mean + np.linalg.solve(
        gram + 10 * np.eye(len(feature_index)), residual_sums
    )

    actual = queries.collaborator_store_effects(spark, any_dir).collect()
    assert sorted(row.collaborator for row in actual) == sorted(
        {pair[0] for pair in pair_counts}
    )
    for row in actual:
        idx = feature_index[row.collaborator]
        assert (row.visit_count, row.raw_rate) == pytest.approx(
            (gram[idx, idx], mean + residual_sums[idx] / gram[idx, idx])
        )
        assert row.adjusted_rate == pytest.approx(exact_rates[idx], rel=0.005)


def test_risk_ranks_held_out_visits_and_is_calibrated(spark, sample_dir):
    scored_df = queries.missed_visit_risk(spark, sample_dir)
    columns = "visit_id, visit_ts, collaborator, NOT is_done"
    holdout_rows = select(
        sample_dir, columns, "counted_visits", "WHERE visit_date >= '2026-02-01'"
    )
    assert bag(scored_df.drop("risk")) == bag(holdout_rows)
    scores = scored_df.select("missed", "risk").toPandas()
    num_missed = scores.missed.sum()
    num_done = (~scores.missed).sum()
    assert (
        scores.risk.rank()[scores.missed].sum() - num_missed * (num_missed + 1) / 2
    ) / (num_missed * num_done) > 0.7
    assert scores.risk.mean() == pytest.approx(scores.missed.mean(), abs=0.02)


def test_risk_avoids_target_leakage_and_handles_unseen_categories(
    spark, at_scale, tmp_path
):
    history = (
        [make_visit(who="Bia")] * 30
        + [make_visit(who="Rui", checkin=None)] * 20
        + [make_visit(who="Rui")] * 10
    )
    cold_start_visit = make_visit(4, who=None, boss=None, store=None)
    upcoming = [
        make_visit(1),
        make_visit(2, checkin=None, synced="2030-01-01"),
        make_visit(3, who="Rui"),
        cold_start_visit,
    ]
    model = RiskModel.train(make_dataset(spark, visits=history).eligible, str(tmp_path))
    risk = dict(
        model.score(make_dataset(spark, visits=upcoming).eligible, "visit_id").collect()
    )
    assert 0 < risk[1] == risk[2] < risk[4] < risk[3] < 1


def test_risk_defaults_to_one_half_without_training_data(spark, tmp_path):
    model = RiskModel.train(make_dataset(spark).eligible, str(tmp_path))
    assert model.score(
        make_dataset(spark, visits=[make_visit()]).eligible
    ).first().risk == pytest.approx(0.5)


def test_forecast_outperforms_global_rate_baseline(spark, sample_dir):
    forecasts = queries.area_adherence_forecast(spark, sample_dir).collect()
    holdout_filter = "WHERE visit_date >= '2026-02-16' AND planned > 0"
    holdout_rows = select(
        sample_dir,
        "area, visit_date, planned, done",
        "area_daily_counts",
        holdout_filter,
    )
    assert bag(row[:4] for row in forecasts) == bag(holdout_rows)
    ((baseline_rate,),) = select(
        sample_dir,
        "sum(done) / sum(planned)",
        "area_daily_counts",
        "WHERE visit_date < '2026-02-16'",
    )
    absolute_error = sum(abs(row.forecast_done - row.done) for row in forecasts)
    assert absolute_error < 0.9 * sum(
        abs(row.planned * baseline_rate - row.done) for row in forecasts
    )


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    conditions = ["is_done", "checkin_type = 'Manual e GPS'", "route_flag = 'sim'"]
    share_exprs = ", ".join(
        f"count(*) FILTER ({condition}) / count(*)" for condition in conditions
    )
    min_visits_clause = "WHERE person IS NOT NULL GROUP BY person HAVING count(*) >= 20"
    expected = select(
        sample_dir, f"person, {share_exprs}", "classified_visits", min_visits_clause
    )
    segments_df = queries.collaborator_segments(spark, sample_dir)
    assert bag(segments_df.drop("segment")) == bag(expected)
    features = segments_df.drop("collaborator").toPandas().set_index("segment")
    within_cluster_sse = (
        (features - features.groupby("segment").transform("mean")).pow(2).sum().sum()
    )
    assert within_cluster_sse < 0.4 * (features - features.mean()).pow(2).sum().sum()
    assert features.groupby(
        "segment"
    ).done_share.mean().sort_values().index.tolist() == [0, 1, 2, 3]


def test_clustering_handles_fewer_distinct_points_than_segments(spark):
    visits = [
        make_visit(who="Bia"),
        make_visit(who="Lia"),
        make_visit(who="Rui", checkin=None),
        make_visit(who=None),
    ] * 20
    segments_df = segments.cluster_collaborators(
        make_dataset(spark, visits=visits).classified
    )
    assert dict(segments_df.select("collaborator", "segment").collect()) == {
        "Rui": 0,
        "Bia": 1,
        "Lia": 1,
    }


@pytest.mark.parametrize("crowd", [2, 6])
def test_stand_ins_match_brute_force_regardless_of_hot_store_threshold(
    spark, any_dir, crowd
):
    eligible_df = Dataset(spark, any_dir).eligible
    routes, familiarity = (
        df.collect() for df in stand_ins.compute_familiarity(eligible_df)
    )
    scores_by_store = group_by_key(
        (store, (person, score)) for person, store, score in familiarity
    )
    expected = []
    for absent_person, stores in group_by_key(routes).items():
        scores = group_by_key(
            candidate
            for store in stores
            for candidate in scores_by_store[store]
            if candidate[0] != absent_person
        )
        for rank, person in enumerate(
            sorted(scores, key=lambda person: (-sum(scores[person]), person))[:3], 1
        ):
            coverage = sum(scores[person]) / (len(stores) * stand_ins.FAMILIARITY_SCALE)
            expected.append(
                (
                    absent_person,
                    rank,
                    person,
                    len(stores),
                    len(scores[person]),
                    coverage,
                )
            )
    assert expected and bag(
        stand_ins.recommend_stand_ins(eligible_df, crowd=crowd)
    ) == bag(expected)


def test_stand_in_search_scales_linearly_with_two_hot_stores(
    spark, at_scale, monkeypatch
):
    scratch_dirs = []
    original_new_folder = scratch.new_folder
    monkeypatch.setattr(
        scratch,
        "new_folder",
        lambda *args: scratch_dirs.append(original_new_folder(*args))
        or scratch_dirs[-1],
    )

    def measure_max_intermediate_rows(num_people):
        rng = random.Random(0)
        visits = [
            make_visit(
                at=f"2026-01-{day_of_month:02}", who=f"p{person}", store=str(store)
            )
            for person in range(num_people)
            for store in (1, 2, 10 + person // 40)
            for day_of_month in rng.sample(range(1, 15), 4)
        ]
        scratch_dirs.clear()
        assert (
            stand_ins.recommend_stand_ins(
                make_dataset(spark, visits=visits).eligible
            ).count()
            == 3 * num_people
        )
        return max(spark.read.parquet(path).count() for path in scratch_dirs)

    assert (
        measure_max_intermediate_rows(2000)
        < 2.5 * measure_max_intermediate_rows(1000)
        < 2.5 * 30 * 1000
    )


def test_future_timestamp_outlier_does_not_mark_everyone_inactive(spark):
    route_visits = [
        make_visit(at=f"2026-01-{day_of_month}") for day_of_month in range(10, 14)
    ] * 50
    other_visits = [
        make_visit(at="2026-01-12", who="Lia"),
        make_visit(at="2025-11-12", who="Gone"),
        make_visit(at="2099-01-01", store="2"),
    ]
    stand_ins_df = stand_ins.recommend_stand_ins(
        make_dataset(spark, visits=route_visits + other_visits).eligible
    )
    assert bag(stand_ins_df.select("collaborator", "stand_in")) == bag([("Bia", "Lia")])


def test_recommended_stand_ins_visit_route_in_holdout_period(spark, sample_dir):
    train_df = Dataset(spark, sample_dir).eligible.where(
        col("visit_date") < "2026-02-01"
    )
    holdout_filter = f"{STORE_VISITS_FILTER} AND visit_date >= '2026-02-01'"
    holdout_stores = group_by_key(
        select(sample_dir, "person, customer_code", "counted_visits", holdout_filter)
    )
    recommendations = stand_ins.recommend_stand_ins(train_df, count=1).collect()
    hits = [
        bool(set(holdout_stores[row.collaborator]) & set(holdout_stores[row.stand_in]))
        for row in recommendations
    ]
    baseline_hits = [
        bool(
            set(holdout_stores[row.collaborator]) & set(holdout_stores[other.stand_in])
        )
        for row in recommendations
        for other in recommendations
    ]
    assert np.mean(hits) > 0.6 and np.mean(hits) > 5 * np.mean(baseline_hits)


def test_rebalancing_reduces_load_imbalance_and_preserves_all_stores(spark, any_dir):
    planned_clause = f"{STORE_VISITS_FILTER} AND visit_id IS NOT NULL GROUP BY ALL"
    rebalanced_df = queries.route_rebalancing(spark, any_dir)
    expected_loads = select(
        any_dir, "area, customer_code, count(*)", "area_visits", planned_clause
    )
    assert bag(rebalanced_df.select("area", "customer_code", "planned")) == bag(
        expected_loads
    )
    stores = rebalanced_df.toPandas()
    imbalance_before = imbalance_after = 0
    for _, area in stores.groupby("area"):
        loads_before = area[~area.has_left].groupby("collaborator").weekly_load.sum()
        loads_after = area.groupby("new_collaborator").weekly_load.sum()
        if loads_before.empty:
            assert not area.moved.any()
            continue
        assert (
            loads_after.index.equals(loads_before.index)
            and loads_before.min() <= loads_after.min() + 1e-9
        )
        if not area.has_left.any():
            assert (
                loads_after.max() <= loads_before.max() + 1e-9
                and loads_after.pow(2).sum() <= loads_before.pow(2).sum() + 1e-9
            )
        imbalance_before += (loads_before - loads_before.mean()).abs().sum()
        imbalance_after += (loads_after - loads_after.mean()).abs().sum()
    assert (
        imbalance_after < 0.5 * imbalance_before
        and stores[~stores.has_left].moved.mean() < 0.25
    )
    assert stores.moved.equals(stores.collaborator != stores.new_collaborator)


def count_rebalanced_assignments(spark, visits):
    dataset = make_dataset(spark, visits=visits)
    return Counter(
        row.new_collaborator
        for row in rebalancing.rebalance(dataset.eligible, dataset.area_map).collect()
    )


def weekly_route(collaborator, stores, weeks):
    mondays = [parse_timestamp("2025-12-01") + timedelta(weeks=week) for week in weeks]
    return [
        make_visit(at=monday, who=collaborator, store=str(store))
        for monday in mondays
        for store in stores
    ]


def test_rebalancing_reassigns_stores_from_overloaded_and_inactive_collaborators(
    spark, either_scale
):
    visits = weekly_route("Bia", range(9), range(8)) + weekly_route(
        "Gone", [22], range(4)
    )
    visits += weekly_route("Lia", [20], range(8)) + weekly_route("Rui", [21], range(8))
    assert count_rebalanced_assignments(spark, visits) == {"Bia": 4, "Lia": 4, "Rui": 4}


def test_new_collaborator_with_full_route_gets_no_extra_stores(spark):
    visits = weekly_route("Bia", range(6), range(10)) + weekly_route(
        "New", range(10, 16), [9]
    )
    assert count_rebalanced_assignments(spark, visits) == {"Bia": 6, "New": 6}
