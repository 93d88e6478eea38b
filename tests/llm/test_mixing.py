"""Test source targets, flow allocation and document sampling against simple reference implementations."""

import random
from collections import Counter
from itertools import cycle, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from route_adherence.llm.flow import route
from route_adherence.llm.mixing import plan_mix
from route_adherence.llm.queries import source_mix
from tests.llm.corpus import table, with_conflicting_columns, split_words
from tests.support import bag, make_df

COLUMNS = "doc_id long, tags array<string>, words long"


def redistribute_budget(sizes, weights, budget):
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: (budget - sum(capped.values())) * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                name: 2 * sizes[name]
                for name in uncapped
                if shares[name] > 2 * sizes[name]
            }
        ):
            return capped | shares
        capped |= newly_capped


def planned(spark, rows, weights, **options):
    docs_df = with_conflicting_columns(make_df(spark, rows, COLUMNS))
    weights = make_df(spark, weights, "source string, weight double")
    return docs_df, plan_mix(docs_df, col("tags"), col("words"), weights, **options)


@pytest.mark.parametrize("seed", range(30))
def test_route_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    arcs = rng.sample(list(product(range(3), range(3))), 5)
    quotas = {source: rng.randint(0, 6) for source in range(3)}

    def score_flow(flow):
        pool_totals, source_totals = Counter(), Counter()
        for (pool, source), amount in flow.items():
            pool_totals[pool] += amount
            source_totals[source] += amount
        within_capacity = max(pool_totals.values()) <= 4 and all(
            source_totals[source] <= quotas[source] for source in source_totals
        )
        return (
            within_capacity and min(flow.values()) >= 0,
            pool_totals.total(),
            -sum(amount**2 for amount in pool_totals.values()),
        )

    best_score = max(
        score_flow(dict(zip(arcs, amounts))) for amounts in product(range(5), repeat=5)
    )
    assert score_flow(route(dict.fromkeys(range(3), 2), quotas, arcs, 2)) == best_score


def test_default_mix_with_skewed_and_null_sources(
    spark, either_scale, sample_dir, tmp_path
):
    source_overrides = {0: "hot", 1: "hot", 2: "hot", 3: None, 4: "Éire"}
    rows = [
        (d["doc_id"], d["text"], source_overrides.get(d["doc_id"] % 9, d["source"]))
        for d in table(sample_dir, "documents")
    ]
    rows += [(-1, None, "hot"), (-2, " ", "silent")]
    make_df(spark, rows, "doc_id long, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = source_mix(spark, str(tmp_path)).collect()

    assert bag((row.doc_id, row.size) for row in actual) == bag(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    sizes = Counter()
    for row in actual:
        sizes[row.source] += row.size
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    for source, target in redistribute_budget(
        sizes, weights, 1.5 * sizes.total()
    ).items():
        source_rows = [row for row in actual if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        copy_counts = {row.copies for row in source_rows if row.size}
        assert copy_counts <= {0, 1} or copy_counts <= {1, 2}


def test_assigns_multi_source_documents_to_minimize_repetition(spark):
    doc_tags = [["web"]] * 200 + [["web", "news"]] * 100 + [["news", "news"]] * 100
    docs_df, plan = planned(
        spark,
        [(n, tags, 10) for n, tags in enumerate(doc_tags)],
        [("web", 1.0), ("news", 1.0)],
    )
    assigned_df = plan.credit(docs_df, col("tags")).select("tags", "taken_for")
    assert bag(assigned_df) == bag([(tags, tags[-1:]) for tags in doc_tags])
    assert bag(plan.apply(docs_df, col("tags"))) == bag(docs_df)


def test_sources_miss_targets_when_shared_documents_are_insufficient(spark):
    docs_df, plan = planned(
        spark,
        [(n, ["a", "b"], 10) for n in range(10)],
        [("a", 1.0), ("b", 1.0)],
        volume=3,
    )
    assert tuple(plan.sources.agg(F.sum("target"), F.sum("routed")).first()) == (
        300,
        200,
    )
    assert plan.apply(docs_df, col("tags")).count() == 20


def test_sampling_depends_on_seed_not_row_order(spark):
    def sample_doc_ids(rows, seed):
        docs_df, plan = planned(spark, rows, [("a", 1.0)], volume=0.5, seed=seed)
        return bag(plan.apply(docs_df, col("tags")).select("doc_id"))

    rows = [(n, ["a"], 1) for n in range(20_000)]
    baseline = sample_doc_ids(rows, 1)
    assert baseline.total() == 10_000
    assert baseline == sample_doc_ids(rows[::-1], 1) != sample_doc_ids(rows, 2)


def test_handles_nulls_duplicates_and_unweighted_sources(spark):
    rows = [
        (1, None, 5),
        (2, [], 5),
        (3, ["unweighed"], 5),
        (4, ["mute"], None),
        (None, [None], 5),
    ]
    rows += [(6, ["a"], 5)] * 2
    weights = [
        (None, 1.0),
        ("a", 1.0),
        ("a", 1.0),
        ("mute", 1.0),
        ("absent", 9.0),
        ("unweighed", None),
    ]
    docs_df, plan = planned(spark, rows, weights)
    assert bag(plan.apply(docs_df, col("tags")).select("doc_id")) == bag(
        [(None,)] * 2 + [(6,)] * 4
    )


def test_empty_input(spark):
    docs_df, plan = planned(spark, [], [("a", 1.0)])
    assert plan.apply(docs_df, col("tags")).count() == plan.sources.count() == 0
