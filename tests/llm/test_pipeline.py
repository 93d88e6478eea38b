"""Test each pipeline stage on the sample corpus and on edge-case rows. All credentials are fake."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, raise_error, size

import corpus_pipeline
from route_adherence.llm.frames import read_corpus_table
from route_adherence.llm.secret_scan import scan
from route_adherence.sources.scratch import materialize
from tests.llm.corpus import table, with_conflicting_columns, split_words
from tests.llm.test_bpe import WORD_BPE, tokenize_unchunked
from tests.llm.test_minhash import brute_force_clusters
from tests.support import bag, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs_df, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs_df, data_dir))
        )
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return results


def test_stage_outputs_on_sample_corpus(spark, sample_dir):
    results = run_stages(
        spark, read_corpus_table(spark, sample_dir, "documents"), sample_dir
    )
    filtered, deduplicated, redacted = (
        {row.doc_id: row.text for row in result.collect()} for result in results[:3]
    )

    labels = table(sample_dir, "labels")
    clean_retained = [
        label["doc_id"] in filtered
        for label in labels
        if label["quality"] and not label["toxic"]
    ]
    unclean_retained = [
        label["doc_id"] in filtered
        for label in labels
        if label["toxic"] or not label["quality"]
    ]
    assert sum(clean_retained) > 0.99 * len(clean_retained) and sum(
        unclean_retained
    ) < 0.05 * len(unclean_retained)

    assert deduplicated.keys() == {
        doc_id
        for doc_id, _, _, is_canonical in brute_force_clusters(filtered, 5, 0.8)
        if is_canonical
    }

    ids_with_secrets = {
        row.doc_id for row in scan(results[1]).filter(size("secrets") > 0).collect()
    }
    assert redacted.keys() == deduplicated.keys()
    assert ids_with_secrets and ids_with_secrets == {
        doc_id for doc_id in deduplicated if redacted[doc_id] != deduplicated[doc_id]
    }
    assert scan(results[2]).filter(size("secrets") > 0).isEmpty()
    assert results[2].filter("n_chars != length(text)").isEmpty()

    copy_counts = Counter(row.doc_id for row in results[3].collect())
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in redacted.items()}
    assert set(copy_counts.values()) == {1, 2}
    assert sum(
        word_counts[doc_id] for doc_id in copy_counts.elements()
    ) == pytest.approx(1.5 * sum(word_counts.values()), rel=0.02)

    tokens = dict(
        zip(
            redacted,
            (ids for ids, _ in tokenize_unchunked(WORD_BPE, redacted.values())),
        )
    )
    expected = [
        (doc_id, tokens[doc_id], len(tokens[doc_id]))
        for doc_id in copy_counts.elements()
    ]
    assert (
        bag(results[4]) == bag(corpus_pipeline.run(spark, sample_dir)) == bag(expected)
    )


def test_resumes_from_failed_stage(spark, sample_dir, tmp_path, monkeypatch):
    input_counts = []

    def halve_or_fail(spark, docs_df, sf_dir):
        input_counts.append(docs_df.count())
        return docs_df.filter(
            raise_error("lost").isNull()
            if len(input_counts) == 2
            else col("doc_id") < input_counts[-1] / 2
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", halve_or_fail), ("second", halve_or_fail)]
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    assert corpus_pipeline.run(spark, sample_dir, str(tmp_path)).count() == 250
    assert input_counts == [1000, 500, 500]


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    make_df(
        spark, [(1, None, None)], "doc_id long, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        *[(3, "my password: hunter22 ok", None, None, None)] * 2,
        (None, "no id", "en", "b", 99),
        (5, "long " * 100_000, "en", "c", 500_000),
    ]
    results = run_stages(
        spark,
        with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA)),
        str(tmp_path),
    )
    expected = [(3, "my [SECRET] ok", None, None, 14), *rows[4:]]
    assert bag(results[2]) == bag(
        with_conflicting_columns(make_df(spark, expected, DOCUMENTS_SCHEMA))
    )
    assert bag(results[4].select("doc_id")) == bag([(3,), (3,), (None,), (None,), (5,)])


def test_empty_input(spark, sample_dir):
    assert all(
        result.isEmpty()
        for result in run_stages(
            spark, make_df(spark, [], DOCUMENTS_SCHEMA), sample_dir
        )
    )
