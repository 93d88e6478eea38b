"""Compare the shared operators with brute-force implementations on skewed inputs."""

import random
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from route_adherence.operators import fuzzy, hierarchy, overlap
from route_adherence.operators.components import components
from route_adherence.operators.joins import lookup
from route_adherence.operators.ordering import OrderedGroups, top_per_group
from tests import brute_force
from tests.support import bag, configured, make_df, physical_plan

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def max_partition_rows(df):
    return max(
        Counter(
            row.task
            for row in df.select("*", spark_partition_id().alias("task")).collect()
        ).values()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, at_scale, how):
    rows = [(1, "copy")] * 40 + [(None, "none")] * 40 + [(key, "x") for key in range(9)]
    fact_df = make_df(spark, rows, "k long, v string")
    dim_df = make_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (50, "e")], "k int, d string"
    )
    assert bag(lookup(fact_df, dim_df, "k", how)) == bag(fact_df.join(dim_df, "k", how))


@pytest.mark.parametrize("hot", [1, None])
def test_lookup_distributes_duplicate_rows_across_partitions(spark, at_scale, hot):
    fact_df = make_df(spark, [(hot,)] * 900 + [(key,) for key in range(100)], "k long")
    with configured(spark, NO_COALESCE_CONF):
        assert (
            max_partition_rows(lookup(fact_df, spark.range(100).toDF("k"), "k", "left"))
            < 500
        )


def test_lookup_broadcasts_only_below_threshold(spark):
    fact_df = spark.range(10)
    assert "BroadcastHashJoin" in physical_plan(
        lookup(fact_df, spark.range(10), "id", "left_semi")
    )
    assert "BroadcastHashJoin" not in physical_plan(
        lookup(fact_df, spark.range(10**9), "id", "left_semi")
    )


@pytest.mark.parametrize("group", [["g"], []])
def test_ordered_groups_match_brute_force(spark, either_scale, group):
    choice = random.Random(1).choice
    groups = ["hot"] * 5 + [None] * 5 + list("abc")
    rows = [
        (choice(groups), key, choice([1, 2, 9]), choice(["x", None]))
        for key in range(200)
    ]
    ordered = OrderedGroups(
        make_df(spark, rows, "g string, k int, n int, t string"),
        group,
        [-col("n"), "k"],
    )
    result = (
        ordered.position("p")
        .running_sum("r", "n")
        .total("s", "n")
        .previous("before", "t")
        .following("after", "t")
    )

    expected = []
    for group_rows in brute_force.group_by_key(
        (row[0] if group else 0, row) for row in rows
    ).values():
        group_rows.sort(key=lambda row: (-row[2], row[1]))
        running_sums = list(accumulate(row[2] for row in group_rows))
        texts = [None, *[(row[3],) for row in group_rows], None]
        for i, row in enumerate(group_rows):
            expected.append(
                (*row, i + 1, running_sums[i], running_sums[-1], texts[i], texts[i + 2])
            )
    assert bag(result.rows()) == bag(expected)


def test_row_numbering_splits_skewed_group_across_partitions(spark, at_scale):
    df = spark.range(1000).selectExpr("id < 900 AS hot", "id")
    with configured(spark, NO_COALESCE_CONF):
        assert (
            max_partition_rows(OrderedGroups(df, ["hot"], ["id"]).position("p").rows())
            < 500
        )


def test_salted_lookup_and_row_numbering_recover_from_shuffle_output_loss(
    spark, at_scale
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def iterate_with_shuffle_loss(df):
        """Fetch one partition at a time, dropping map outputs so that each task reads a recomputed shuffle."""
        for row in df.toLocalIterator():
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            yield row

    df = spark.range(200).selectExpr("id < 150 AS hot", "id")
    with configured(spark, NO_COALESCE_CONF):
        joined_df = lookup(
            df.repartition(3),
            make_df(spark, [(True,), (False,)], "hot boolean"),
            "hot",
            stored=True,
        )
        assert bag(iterate_with_shuffle_loss(joined_df)) == bag(df)
        numbered_df = OrderedGroups(df, [], ["id"]).position("p").rows()
        assert bag(iterate_with_shuffle_loss(numbered_df)) == bag(
            df.selectExpr("*", "id + 1")
        )


def test_top_per_group_limits_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id % 2 AS g", "id")
    top_df = top_per_group(df, ["g"], [desc("id")], 2)
    assert "Partial" in physical_plan(top_df).split("Exchange")[1]
    assert bag(top_df) == bag([(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])


def test_connected_components_with_long_chain_hub_and_isolated_nodes(spark, at_scale):
    chain = [(node, link) for link in range(60) for node in (link, link + 1)]
    hub = [(node, 1000) for node in range(100, 200)]
    memberships = chain + chain[:5] + hub + [(300, 2000), (301, None), (302, None)]
    actual = components(make_df(spark, memberships, "node long, link long")).collect()
    members = brute_force.group_by_key((component, node) for node, component in actual)
    assert len(actual) == len({node for node, _ in memberships})
    assert {frozenset(nodes) for nodes in members.values()} == set(
        brute_force.connected_sets(memberships).values()
    )


def make_cyclic_hierarchy():
    parents = (
        {0: None, 500: None}
        | {node: node - 1 for node in range(1, 21)}
        | dict.fromkeys(range(100, 160), 3)
    )
    parents |= {200: 201, 201: 200} | {
        300 + step: 300 + (step + 1) % 7 for step in range(7)
    }
    return parents | {400: 303} | {node: node - 1 for node in range(401, 410)}


def test_roots_and_depths_with_cycles(spark, at_scale):
    parents = make_cyclic_hierarchy()
    paths = {node: brute_force.path_to_root(parents, node) for node in parents}
    expected = [
        (n, path[-1], len(path) - 1) if parents[path[-1]] is None else (n, None, None)
        for n, path in paths.items()
    ]
    assert bag(
        hierarchy.find_roots(make_df(spark, parents.items(), "node long, parent long"))
    ) == bag(expected)


def test_subtree_sums_count_each_node_once_with_cycles(spark):
    parents = make_cyclic_hierarchy()
    paths = {node: brute_force.path_to_root(parents, node) for node in parents}
    expected = [
        (
            node,
            sum(start + 1 for start, path in paths.items() if node in path),
            parents[paths[node][-1]] == node,
        )
        for node in parents
    ]
    nodes_df = make_df(spark, parents.items(), "node long, parent long").selectExpr(
        "*", "node + 1 AS n"
    )
    assert bag(hierarchy.subtree_sums(nodes_df, ["n"])) == bag(expected)


def test_fuzzy_matching_finds_all_pairs_for_short_and_long_strings(spark):
    rng = random.Random(3)

    def add_typos(word):
        for _ in range(rng.randrange(4)):
            pos = rng.choice(
                [0, len(word), rng.randrange(len(word) + 1), len(word) // 3]
            )
            word = (
                word[:pos]
                + rng.choice(["", "é", "😀"])
                + word[pos + rng.randrange(2) :]
            )
        return word

    lengths = [
        1,
        2,
        3,
        5,
        20,
        *range(fuzzy.LONG_TEXT_THRESHOLD - 3, fuzzy.LONG_TEXT_THRESHOLD + 5),
        150,
    ]
    candidates = {
        "".join(rng.choices("abç ", k=length)) for length in lengths for _ in range(2)
    }
    texts = {add_typos(word) for word in sorted(candidates) for _ in range(8)}
    candidate_pairs = [
        (left, right)
        for left in texts
        for right in candidates
        if abs(len(left) - len(right)) <= 2
    ]
    expected = [
        (*pair, distance)
        for pair in candidate_pairs
        if (distance := brute_force.edit_distance(*pair)) <= 2
    ]
    matches_df = fuzzy.find_fuzzy_matches(
        make_df(spark, zip(texts), "text string"),
        make_df(spark, zip(candidates), "candidate string"),
    )
    assert bag(matches_df) == bag(expected)


def test_overlapping_owners_with_item_and_owner_skew(spark, either_scale, monkeypatch):
    monkeypatch.setattr(overlap, "OWNERS_PER_BLOCK", 4)
    rng = random.Random(5)
    items = {
        owner: {0, 99 if owner % 3 else 0, *rng.sample(range(1, 60), rng.randrange(7))}
        for owner in range(40)
    }
    items[40] = set(range(1, 50))
    expected = [
        (a, b, len(items[a] & items[b]), len(items[a]), len(items[b]))
        for a, b in combinations(items, 2)
        if len(items[a] & items[b]) >= 2
    ]
    links_df = make_df(
        spark,
        [(owner, item) for owner in items for item in items[owner]],
        "owner long, item long",
    )
    assert bag(overlap.find_overlapping_owners(links_df)) == bag(expected)


def test_item_shared_by_all_owners_does_not_cause_join_explosion(spark):
    # Enumerating all pairs of these owners, or of the large owner's items, would produce 20 billion rows.
    owners_df = spark.range(200_000).selectExpr(
        "id AS owner", "explode(array(-1, id div 2)) AS item"
    )
    large_owner_df = spark.range(200_000).selectExpr("-1L AS owner", "id AS item")
    assert (
        overlap.find_overlapping_owners(owners_df.union(large_owner_df)).count()
        == 100_000
    )
