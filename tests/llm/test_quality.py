"""Test that the quality model generalizes to held-out documents."""

import random
from pathlib import Path

import numpy as np
import pytest

from route_adherence.llm import recipes
from route_adherence.llm.frames import read_corpus_table
from route_adherence.llm.ordinal import fit_cumulative_link
from route_adherence.llm.quality import fit_quality_model
from route_adherence.llm.text_features import SparseFeatures
from tests.llm.corpus import documents, random_words
from tests.support import bag, make_df

RATINGS_SCHEMA = "doc_id long, grade long"


def graded_text(doc_id, grade):
    """Generate synthetic text with fewer positive words and more spam words as the grade drops from 5 to 1."""
    words = (
        random_words(doc_id, 40)
        + ["superb"] * (3 * grade - 3)
        + ["CLICK!!"] * (15 - 3 * grade)
    )
    return " ".join(random.Random(doc_id).sample(words, len(words)))


def test_classifies_held_out_sample_documents(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs_df = read_corpus_table(spark, data_dir, "documents")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    scored_df = recipes.fit_labelled_quality_model(
        docs_df, labels_df.where("doc_id % 4 != 0")
    ).rate(docs_df, recipes.CLEAN)
    held_out = scored_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id").toPandas()
    assert held_out.query("quality == 1 and toxic == 0").kept.mean() > 0.99
    assert held_out.query("quality == 0").kept.mean() < 0.02
    assert held_out.query("quality == 1 and toxic == 1").kept.mean() < 0.15


def test_filters_most_toxic_documents_with_small_training_set(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs_df = read_corpus_table(spark, data_dir, "documents")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    model = recipes.fit_labelled_quality_model(
        docs_df, labels_df.where("doc_id % 10 = 0")
    )
    scored_df = model.rate(docs_df, recipes.CLEAN, recipes.MIN_CLEAN_PROBABILITY)
    held_out = scored_df.join(labels_df.where("doc_id % 10 != 0"), "doc_id").toPandas()
    assert held_out.query("quality == 1 and toxic == 0").kept.mean() > 0.995
    assert held_out.query("quality == 1 and toxic == 1").kept.mean() < 0.2


@pytest.mark.parametrize("seed", range(5))
def test_fit_is_numerically_stable(seed):
    rng = np.random.default_rng(seed)
    ranks = np.arange(300) % 3
    # Features range from common to rare, and each feature's frequency varies by grade.
    feature_mask = (
        rng.random((300, 2000))
        < (20 / np.arange(1, 2001) * rng.uniform(0.2, 1.8, (3, 2000)))[ranks]
    )

    def fit_weights(row_order):
        _, buckets = np.nonzero(feature_mask[row_order])
        row_offsets = np.concatenate(
            [[0], np.cumsum(feature_mask[row_order].sum(axis=1))]
        )
        values = (1 / np.sqrt(1 + buckets)).astype(np.float32)
        return fit_cumulative_link(
            SparseFeatures(buckets, values, row_offsets), ranks[row_order], 1e-4
        )[0]

    # Row order only affects floating-point rounding in the sums.
    assert (
        np.abs(fit_weights(np.arange(300)) - fit_weights(rng.permutation(300))).max()
        < 1e-4
    )


def test_generalizes_to_unseen_words_with_known_stem(spark):
    texts = [
        " ".join([*random_words(n, 30), f"{'sunshine' if n % 2 else 'rubbish'}{n}"])
        for n in range(80)
    ]
    docs_df = documents(spark, texts)
    model = fit_quality_model(
        docs_df, make_df(spark, [(n, n % 2) for n in range(60)], RATINGS_SCHEMA)
    )
    predictions_df = model.rate(docs_df.where("doc_id >= 60"), min_grade=1).select(
        "doc_id", "kept"
    )
    assert bag(predictions_df) == bag([(n, n % 2 == 1) for n in range(60, 80)])


def test_ordinal_model_predicts_five_grades(spark):
    grades = {doc_id: doc_id % 5 + 1 for doc_id in range(400)}
    docs_df = documents(spark, [graded_text(*pair) for pair in grades.items()])
    model = fit_quality_model(
        docs_df, make_df(spark, list(grades.items())[:300], RATINGS_SCHEMA)
    )
    assert model.grades == (1, 2, 3, 4, 5) and list(model.thresholds) == sorted(
        model.thresholds
    )
    for row in model.rate(docs_df.where("doc_id >= 300"), min_grade=4).collect():
        assert round(row.expected_grade) == grades[row.doc_id]
        assert row.kept == (row.tail_probability >= 0.5) == (grades[row.doc_id] >= 4)
    assert bag(model.select(docs_df, min_grade=4)) == bag(
        docs_df.where("doc_id % 5 >= 3")
    )


@pytest.mark.parametrize("bound", [{"max_docs": 30}, {"max_entries": 1300}])
def test_training_sample_is_bounded_and_independent_of_partitioning(spark, bound):
    docs_df = documents(
        spark, [graded_text(doc_id, doc_id % 2 + 1) for doc_id in range(200)]
    )
    ratings_df = make_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)], RATINGS_SCHEMA
    )
    model = fit_quality_model(docs_df, ratings_df, **bound)
    assert 1000 < np.count_nonzero(model.weights) < 1400
    assert np.array_equal(
        model.weights,
        fit_quality_model(
            docs_df.repartition(5), ratings_df.coalesce(1), **bound
        ).weights,
    )


def test_handles_edge_case_documents_and_ratings(spark):
    rows = [(n, graded_text(n, 1 + 4 * (n % 2))) for n in range(40)]
    edge_case_rows = [
        (50, None),
        (51, ""),
        (None, rows[1][1]),
        rows[1],
        (52, f"{rows[1][1]} " * 20_000),
    ]
    ratings = [(n, n % 2) for n in range(40)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (99, 7),
        (50, 0),
    ]
    model = fit_quality_model(
        documents(spark, rows + edge_case_rows), make_df(spark, ratings, RATINGS_SCHEMA)
    )
    assert model.grades == (0, 1)
    predictions_df = model.rate(documents(spark, edge_case_rows), 1).select(
        "doc_id", "kept"
    )
    assert bag(predictions_df) == bag(
        [(50, False), (51, False), (None, True), (1, True), (52, True)]
    )
    assert model.rate(documents(spark, []), 1).count() == 0


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([], (None, None, True)),
        ([(0, 2)], (2.0, 1.0, True)),
        ([(0, 0)], (0.0, 0.0, False)),
    ],
)
def test_handles_fewer_than_two_distinct_grades(spark, ratings, expected):
    docs_df = documents(spark, ["some text"])
    assert bag(
        fit_quality_model(docs_df, make_df(spark, ratings, RATINGS_SCHEMA)).rate(
            docs_df, 1
        )
    ) == bag([(0, 0.0, *expected)])
