"""Test per-section token counts against a brute-force loop over all token-section pairs."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from route_adherence.llm.queries import line_token_counts
from route_adherence.llm.token_counts import (
    CrossingPolicy,
    count_tokens,
    concat_fields,
    line_sections,
    totals_by_name,
)
from route_adherence.llm.tokenizer import tokenizer_path
from tests.llm.corpus import documents, table, with_conflicting_columns
from tests.support import bag, make_df

BYTE_BPE = tokenizer_path("byte_bpe_50k.json")
COLUMNS = "doc_id long, text string, parts array<struct<name: string, start: long, end: long>>"


def brute_force_token_counts(tokenizer, text, sections, policy):
    spans = tokenizer.encode(text, add_special_tokens=False).offsets
    section_counts = [0.0] * len(sections)
    n_crossing = 0
    n_outside = 0
    for start, end in spans:
        overlaps = {
            n: min(end, section_end) - max(start, section_start)
            for n, (section_start, section_end) in enumerate(sections)
        }
        overlaps = {n: size for n, size in overlaps.items() if size > 0}
        n_crossing = n_crossing + (len(overlaps) > 1)
        n_outside = n_outside + (not overlaps)
        if policy is CrossingPolicy.PROPORTIONAL:
            for n, size in overlaps.items():
                section_counts[n] += size / sum(overlaps.values())
        elif overlaps:
            section_by_policy = {
                "first": min(overlaps),
                "last": max(overlaps),
                "majority": max(overlaps, key=overlaps.get),
            }
            section_counts[section_by_policy[policy.value]] += 1
    return len(spans), n_crossing, n_outside, pytest.approx(section_counts)


@pytest.mark.parametrize("rule", CrossingPolicy)
def test_random_sections_match_brute_force(spark, rule):
    rng, rows = random.Random(0), []
    for doc_id in range(60):
        text = "".join(
            rng.choices(
                [" information", " é", "😀", "\n\n", " the", "中", "."], k=doc_id
            )
        )
        boundaries = sorted(rng.randint(0, len(text)) for _ in range(doc_id))
        rows.append(
            (
                doc_id,
                text,
                [
                    ("s", *span)
                    for span in zip(boundaries, boundaries[1:])
                    if rng.random() < 0.8
                ],
            )
        )
    counts_df = count_tokens(
        with_conflicting_columns(make_df(spark, rows, COLUMNS)),
        BYTE_BPE,
        col("parts"),
        crossing=rule,
    )
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    for actual, (_, text, sections) in zip(
        sorted(counts_df.collect()), rows, strict=True
    ):
        expected = brute_force_token_counts(
            tokenizer, text, [section[1:] for section in sections], rule
        )
        assert (
            actual.n_tokens,
            actual.n_crossing,
            actual.n_outside,
            [s.tokens for s in actual.sections],
        ) == expected


def test_sections_are_sorted_clipped_and_made_disjoint(spark):
    sections = [
        ("late", 3, 99),
        None,
        ("open", None, 4),
        (None, -5, 7),
        ("inside", 1, 2),
        ("backwards", 13, 2),
    ]
    rows = [
        (None, "one two three", sections),
        (2, None, sections[:1]),
        (3, "one", None),
    ]
    actual_df = count_tokens(make_df(spark, rows, COLUMNS), BYTE_BPE, col("parts"))
    expected_sections = [
        (None, 0, 7, 2.0),
        ("inside", 7, 7, 0.0),
        ("late", 7, 13, 1.0),
        ("backwards", 13, 13, 0.0),
    ]
    assert bag(actual_df) == bag(
        [
            (None, 3, 0, 0, expected_sections),
            (2, 0, 0, 0, [("late", 0, 0, 0.0)]),
            (3, 1, 0, 1, []),
        ]
    )


def test_token_spanning_two_fields_is_counted_once(spark):
    records_df = make_df(
        spark,
        [(1, "in", None, "formation")] * 2,
        "doc_id long, head string, note string, body string",
    )
    text, sections = concat_fields(
        {name: col(name) for name in ("head", "note", "body")}, separator=""
    )
    counts_df = count_tokens(records_df.withColumn("text", text), BYTE_BPE, sections)
    assert bag(totals_by_name(counts_df)) == bag(
        [("head", 2, 0.0), ("note", 2, 0.0), ("body", 2, 2.0)]
    )


def test_line_token_counts_sum_to_document_totals(spark, sample_dir):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    totals_df = (
        line_token_counts(spark, sample_dir)
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum("line_tokens"))
    )
    expected_counts = {
        doc["doc_id"]: len(tokenizer.encode(doc["text"]))
        for doc in table(sample_dir, "documents")
    }
    assert bag(totals_df) == bag(
        [(doc_id, count, count) for doc_id, count in expected_counts.items()]
    )


def test_handles_long_text_and_empty_input(spark):
    lines = line_sections(col("text"))
    counts_df = count_tokens(documents(spark, ["one two\n" * 100_000]), BYTE_BPE, lines)
    assert bag(totals_by_name(counts_df)) == bag([("line", 100_000, 300_000.0)])
    assert count_tokens(documents(spark, []), BYTE_BPE, lines).count() == 0
