"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import string
from fractions import Fraction
from itertools import combinations

import pytest

from route_adherence.llm import set_join
from route_adherence.llm.minhash import drop_near_duplicates, group_near_duplicates
from route_adherence.llm.queries import near_duplicates
from tests.llm.corpus import documents, random_words, table, split_words
from tests.support import bag

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(texts, width, threshold):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(ASCII_LOWER))
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
    clusters, min_jaccard = {doc_id: doc_id for doc_id in texts}, Fraction(
        str(threshold)
    )
    for a, b in combinations(texts, 2):
        overlap = (
            0
            if clusters[a] == clusters[b] or shingles[a].isdisjoint(shingles[b])
            else len(shingles[a] & shingles[b])
        )
        if overlap and overlap >= min_jaccard * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_id, max_id = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in clusters.items()
    ]


def assert_matches_brute_force(spark, texts, width=3, threshold=0.85):
    actual_df = group_near_duplicates(
        documents(spark, texts), shingle_words=width, threshold=threshold
    )
    expected = brute_force_clusters(dict(enumerate(texts)), width, threshold)
    assert bag(actual_df.drop("n_rows")) == bag(expected)
    return expected


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], random_words(rng.random(), 1)])
    return " ".join(words)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}
    assert bag(near_duplicates(spark, sample_dir)) == bag(
        brute_force_clusters(texts, 3, 0.85)
    )


def test_edge_case_texts_transitive_matches_and_threshold_boundary(spark):
    words = random_words(1, 22)
    long_doc = random_words(2, 60_000)
    chain = random_words(3, 400)
    texts = [
        None,
        "",
        " \t\n",
        "Hi",
        "hI\x0b",
        "a b",
        "A\fB",
        "b a",
        "É",
        "é",
        "a b",
        "x x x x",
        "x x x",
    ]
    texts += [" ".join(words), " ".join(words[:19]), " ".join(words[4:])]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[:-3000]),
        " ".join(long_doc[:30_000] + random_words(4, 30_000)),
    ]
    texts += [" ".join(chain[start : start + 200]) for start in range(200, -1, -10)]
    cluster_ids = [row[2] for row in assert_matches_brute_force(spark, texts)]
    assert cluster_ids[:19] == [
        0,
        1,
        2,
        3,
        3,
        5,
        5,
        7,
        8,
        9,
        10,
        11,
        11,
        13,
        13,
        15,
        16,
        16,
        18,
    ]
    assert set(cluster_ids[19:]) == {19}


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.85), (5, 0.8)])
def test_dense_clusters_near_threshold_match_brute_force(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(set_join, "BLOCK_VALUES", 3000)
    rng = random.Random(width)
    shared_prefix = random_words(5, 120)
    variants = [
        apply_random_edits(random_words(6, 150), rng, 4).split() for _ in range(3)
    ]
    texts = [
        apply_random_edits(rng.choice(variants), rng, rng.randint(1, 5))
        for _ in range(260)
    ]
    texts += [
        " ".join(shared_prefix + random_words(100 + n, rng.randint(3, 40)))
        for n in range(120)
    ]
    num_clusters = sum(
        row[3] for row in assert_matches_brute_force(spark, texts, width, threshold)
    )
    assert 20 < num_clusters < 300


def test_dense_clusters_match_brute_force_at_scale(spark, at_scale):
    rng = random.Random(7)
    assert_matches_brute_force(
        spark,
        [apply_random_edits(random_words(8, 100), rng, n % 4) for n in range(60)]
        + ["same text"] * 30,
    )


def test_comparison_count_is_linear_in_cluster_size(spark, monkeypatch):
    pair_counts = []
    original_with_values = set_join.with_values

    def with_values_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_with_values(pairs_df, *args)

    monkeypatch.setattr(set_join, "with_values", with_values_spy)
    rng = random.Random(9)
    texts = [apply_random_edits(random_words(10, 200), rng, 1) for _ in range(1500)]
    assert group_near_duplicates(documents(spark, texts)).filter("kept").count() == 1
    assert sum(pair_counts) < 5 * len(texts)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(random_words(11, 50))
    rows = [
        (5, text),
        (2, text.upper()),
        (2, text.upper()),
        (None, text),
        (None, text),
        (7, None),
        (8, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert bag(deduplicated_df) == bag(documents(spark, [rows[1], *rows[3:]]))


def test_id_with_multiple_texts_merges_their_clusters(spark):
    actual_df = group_near_duplicates(
        documents(spark, [(1, "a"), (2, "b c d e f g"), (3, "a"), (3, "b c d e f g")])
    )
    assert bag(actual_df) == bag(
        [(1, 1, 1, True, 1), (2, 2, 1, False, 1), (3, 2, 1, False, 2)]
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_rejects_sketch_size_too_small_for_threshold(spark):
    with pytest.raises(ValueError, match="would miss pairs"):
        group_near_duplicates(documents(spark, []), threshold=0.5, sketch_size=8)
