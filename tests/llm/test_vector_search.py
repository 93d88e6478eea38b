"""Tests for approximate and exact vector search, Hilbert keys and bit-sliced arithmetic against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from route_adherence.llm import top_k
from route_adherence.llm.bit_slices import (
    to_bitmaps,
    to_slices,
    top_rows,
    values_at,
    weighted_sum,
)
from route_adherence.llm.hilbert import hilbert_keys
from route_adherence.llm.neighbours import CurveSearchConfig, find_nearest_neighbours
from route_adherence.llm.queries import approximate_neighbours, exact_top_matches
from route_adherence.llm.top_k import build_index
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import bag, make_df

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
    (None, [9.0, 9.0]),
]


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbours = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_indices = [
            n for n in np.lexsort((ids, -scores))[: k + 1] if ids[n] != query_id
        ][:k]
        neighbours += [
            (query_id, rank, int(ids[n]), scores[n].item())
            for rank, n in enumerate(top_indices, 1)
        ]
    return neighbours


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()


def test_sample_neighbours_have_exact_scores_and_high_recall(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in table(sample_dir, "embeddings")
    }
    actual = sorted(approximate_neighbours(spark, sample_dir).collect())
    expected = brute_force_neighbours(vectors, [n for n in vectors if n % 20 == 0], 20)
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert all(
        row.score
        == np.cumsum(np.multiply(vectors[row.query_id], vectors[row.vec_id]))[-1]
        for row in actual
    )
    assert recall(actual, expected) >= 0.95


def test_recall_is_high_for_non_probe_queries(spark):
    rng = np.random.default_rng(0)
    vectors = dict(
        enumerate(
            (rng.standard_normal((4000, 32)) * rng.uniform(0.2, 3, (4000, 1))).tolist()
        )
    )
    df = embeddings(spark, vectors.items())
    actual = find_nearest_neighbours(
        df, df.filter("vec_id % 8 = 0"), 10, CurveSearchConfig(probes=40, block=300)
    ).collect()
    assert recall(actual, brute_force_neighbours(vectors, range(0, 4000, 8), 10)) >= 0.9


def test_small_window_gives_high_recall_on_low_rank_data(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((6000, 4)) @ rng.standard_normal((4, 32))
    vectors = dict(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    df = embeddings(spark, vectors.items())
    actual = find_nearest_neighbours(
        df, df.filter("vec_id % 40 = 0"), 10, CurveSearchConfig(window=12)
    ).collect()
    assert (
        recall(actual, brute_force_neighbours(vectors, range(0, 6000, 40), 10)) >= 0.95
    )


def test_identical_vectors_break_ties_by_smallest_id(spark, at_scale):
    df = embeddings(spark, [(n, [0.6, 0.8]) for n in range(300)])
    actual = find_nearest_neighbours(
        df, df, 3, CurveSearchConfig(curves=2, window=1, block=50)
    )
    assert bag(actual) == bag(
        brute_force_neighbours(dict.fromkeys(range(300), [0.6, 0.8]), range(300), 3)
    )


def test_nearest_neighbours_handles_edge_case_inputs(spark):
    zero_vectors = [(4, [0.0, -0.0]), (5, [])]
    df = embeddings(
        spark,
        [
            *[(1, [1.0, 2.0])] * 2,
            (2, [3.0]),
            (3, [-1.0, 0.5]),
            *zero_vectors,
            *INVALID_VECTORS,
        ],
    )
    expected = brute_force_neighbours(
        {1: [1.0, 2.0], 2: [3.0, 0.0], 3: [-1.0, 0.5]}, [1, 2, 3], 20
    )
    assert bag(find_nearest_neighbours(df, df, 20)) == bag(expected)
    assert (
        find_nearest_neighbours(
            df.filter("vec_id = 1"), df.filter("vec_id = 1"), 20
        ).count()
        == 0
    )
    assert (
        find_nearest_neighbours(df.limit(0), df, 20).count()
        == find_nearest_neighbours(df, df.limit(0), 20).count()
        == 0
    )


@pytest.mark.parametrize("largest", [0, 1, 7, 300, 2**53])
def test_bitmap_arithmetic_is_exact(largest):
    rng = np.random.default_rng(largest)
    columns = rng.integers(0, largest + 1, (9, 131))
    weights = rng.integers(-largest, largest + 1, 9)
    sum_slices, offset = weighted_sum(to_slices(columns.astype(np.uint64)), weights)
    expected_sums = (weights.astype(object) @ columns.astype(object)).tolist()
    assert [
        value - offset for value in values_at(sum_slices, np.arange(131))
    ] == expected_sums
    for k in (1, 5, 200):
        expected_rows = sorted(
            range(1, 131), key=lambda row: (-expected_sums[row], row)
        )[:k]
        assert sorted(
            top_rows(sum_slices, to_bitmaps(np.arange(131) > 0), k)
        ) == sorted(expected_rows)


def test_exact_top_matches_equal_brute_force_on_sample_data(spark, sample_dir):
    rows = table(sample_dir, "embeddings")
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in rows
    }
    expected = brute_force_neighbours(vectors, [n for n in vectors if n % 50 == 0], 5)
    assert bag(exact_top_matches(spark, sample_dir)) == bag(expected)


def test_exact_search_breaks_ties_across_blocks_and_batches(spark, monkeypatch):
    monkeypatch.setattr(top_k, "MAX_BATCH_QUERIES", 16)
    vectors = dict(
        enumerate(np.random.default_rng(2).integers(-1, 2, (500, 3)).tolist(), -250)
    )
    df = embeddings(spark, vectors.items())
    actual = build_index(df, 1, block_components=200).search(
        df.filter("vec_id % 10 = 0"), 7
    )
    assert bag(actual) == bag(brute_force_neighbours(vectors, range(-250, 250, 10), 7))


def test_exact_search_handles_edge_case_inputs(spark):
    df = embeddings(
        spark, [*[(1, [0.5, -0.001])] * 2, (2, [1.0]), (3, []), *INVALID_VECTORS]
    )
    expected = brute_force_neighbours(
        {1: [128, -1], 2: [256, 0], 3: [0, 0]}, [1, 2, 3], 5
    )
    assert bag(build_index(df, 256).search(df, 5)) == bag(expected)
    assert build_index(df.limit(0), 256).search(df, 5).count() == 0
    assert build_index(df, 256).search(df.limit(0), 5).count() == 0


def test_scores_overflowing_long_are_ranked_and_returned_as_null(spark):
    df = embeddings(spark, [(1, [1e10]), (2, [2e10]), (3, [3e38]), (4, [1.0])])
    actual = build_index(df, 1).search(df.filter("vec_id = 1"), 5)
    assert bag(actual) == bag([(1, 1, 3, None), (1, 2, 2, None), (1, 3, 4, 10**10)])
