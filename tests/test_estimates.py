"""Tests that each estimate is within its documented error bound of the exact result."""

import math
from collections import Counter

import numpy as np
import pytest

from route_adherence import Dataset
from route_adherence.estimates import frequent_misses, queries, sampling
from tests.brute_force import group_by_key
from tests.support import bag, select


def test_approx_store_reach_is_within_error_bound(spark, any_dir):
    clauses = (
        "WHERE is_done AND customer_code <> 99999 GROUP BY CUBE (area, month_start)"
    )
    count_rows = select(
        any_dir,
        "area, month_start, count(DISTINCT customer_code)",
        "area_visits",
        clauses,
    )
    exact_counts = {row[:2]: row[2] for row in count_rows}
    estimates = {
        row[:2]: row.stores_served
        for row in queries.approx_store_reach(spark, any_dir).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_approx_sync_delay_quantiles_are_within_rank_error(spark, any_dir):
    clauses = (
        "RIGHT JOIN visits USING (supervisor) WHERE delay IS NOT NULL ORDER BY delay"
    )
    columns = "coalesce(area, 'Não Identificada'), (epoch_us(synced_ts) - epoch_us(visit_ts)) / 1e6 AS delay"
    delays = group_by_key(select(any_dir, columns, "labelled_areas", clauses))
    actual = queries.approx_sync_delay_quantiles(spark, any_dir).collect()
    assert bag(row[:2] for row in actual) == bag(
        (area, len(values)) for area, values in delays.items()
    )
    for area, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.003) * count))
            max_rank = min(count, math.ceil((quantile + 0.003) * count))
            assert delays[area][min_rank - 1] <= estimate <= delays[area][max_rank - 1]


def assert_frequent(actual, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row.customer_code: row.missed for row in actual}
    assert {row.total_missed for row in actual} == {total} and len(estimates) == len(
        actual
    )
    assert {
        code for code, missed in exact_counts.items() if missed >= 0.0004 * total
    } <= estimates.keys()
    assert all(exact_counts[code] >= 0.0002 * total for code in estimates)
    assert estimates == pytest.approx(
        {code: exact_counts[code] for code in estimates}, abs=0.0001 * total
    )


def test_most_missed_stores_are_within_error_bound(spark, any_dir):
    exact_counts = dict(select(any_dir, "customer_code, missed", "missed_visit_pareto"))
    assert_frequent(
        queries.approx_most_missed_stores(spark, any_dir).collect(), exact_counts
    )


def test_most_missed_stores_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = (
        "if(id % 3 = 0, bigint(3000 / (id % 2999 + 1)), 1000000 + id) AS customer_code"
    )
    missed_df = spark.range(0, 900_000, 1, 4).selectExpr(code_expr, "false AS is_done")
    exact_counts = Counter(missed_df.toArrow()["customer_code"].to_pylist())
    assert_frequent(
        frequent_misses.estimate_most_missed_stores(missed_df).collect(), exact_counts
    )


def test_audit_sample_covers_all_strata_and_is_unbiased_and_deterministic(
    spark, any_dir
):
    clauses = "WHERE checkin_type = 'Manual' AND supervisor IS NOT NULL AND visit_id IS NOT NULL ORDER BY visit_id"
    rows = select(
        any_dir, "DISTINCT supervisor, month_start, visit_id", "counted_visits", clauses
    )
    strata = group_by_key((row[:2], row[2]) for row in rows)
    sample = queries.manual_checkin_audit_sample(spark, any_dir).collect()
    assert Counter(row[:2] for row in set(sample)) == {
        stratum: min(5, len(ids)) for stratum, ids in strata.items()
    }
    assert all(row.population == len(strata[row[:2]]) for row in sample)
    ranks = [
        (strata[row[:2]].index(row.visit_id) + 0.5) / row.population for row in sample
    ]
    assert np.mean(ranks) == pytest.approx(0.5, abs=1 / math.sqrt(len(ranks)))
    eligible_df = Dataset(spark, any_dir).eligible
    assert bag(
        sampling.draw_audit_sample(eligible_df.union(eligible_df).repartition(7))
    ) == bag(sample)


@pytest.mark.parametrize("block_size", [sampling.BLOCK_SIZE, 30, 1])
def test_confidence_intervals_match_reference_bootstrap(
    spark, any_dir, monkeypatch, block_size
):
    monkeypatch.setattr(sampling, "BLOCK_SIZE", block_size)
    clauses = "WHERE visit_id IS NOT NULL GROUP BY area, collaborator ORDER BY ALL"
    counts = group_by_key(
        select(
            any_dir,
            "area, [count(*) FILTER (is_done), count(*)]",
            "area_visits",
            clauses,
        )
    )
    actual = queries.area_adherence_intervals(spark, any_dir).collect()
    assert sorted(row.area for row in actual) == sorted(counts)
    for row in actual:
        done, planned = np.array(counts[row.area]).T
        resample_indices = np.random.default_rng(0).integers(
            len(done), size=(20_000, len(done))
        )
        rates = done[resample_indices].sum(axis=1) / planned[resample_indices].sum(
            axis=1
        )
        bounds = np.quantile(rates, [0.005, 0.06, 0.94, 0.995], method="inverted_cdf")
        assert (row.collaborators, row.rate) == (len(done), done.sum() / planned.sum())
        assert bounds[0] <= row.low <= bounds[1] and bounds[2] <= row.high <= bounds[3]
