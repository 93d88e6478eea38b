"""Test that the shard lookup table is balanced and stable, and that rows are assigned according to it."""

import re
from collections import Counter

import pytest

from route_adherence.llm.queries import document_shards
from route_adherence.llm.sharding import (
    TABLE_SIZE,
    build_lookup_table,
    place,
    write_shards,
)
from tests.llm.corpus import documents, table
from tests.support import bag, physical_plan


def test_distributes_slots_evenly_or_by_weight():
    assert set(Counter(build_lookup_table(range(64))).values()) == {1024, 1025}
    assert Counter(build_lookup_table({7: 3, 2: 1}, 101)) == {7: 75, 2: 26}
    assert build_lookup_table([3, 1, 2], 101) == build_lookup_table([1, 2, 3], 101)


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(64))
    after = build_lookup_table(set(range(64)) - {17})
    assert (
        sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("shards", "size"),
    [([1], 100), ([1], 1), ([], 101), ({1: 0}, 101), (range(200), 101)],
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assigns_shards_from_lookup_table_without_udf_or_shuffle(spark, tmp_path):
    lookup_table = build_lookup_table(range(5), 101)
    docs_df = documents(
        spark,
        ["text"] * 99 + [(None, "a"), (None, None), (1, ""), (1, ""), (2, "x" * 10**6)],
    )
    sharded_df = place(docs_df, lookup_table)
    assert not re.search("Python|Arrow|hashpartitioning", physical_plan(sharded_df))
    rows = sharded_df.collect()
    assert all(row.shard == lookup_table[row.slot] for row in rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == 100
    assert bag(sharded_df.drop("slot", "shard")) == bag(docs_df.drop("slot", "shard"))
    assert bag(
        write_shards(
            place(docs_df.repartition(3), lookup_table), str(tmp_path / "shards")
        )
    ) == bag(rows)


def test_empty_input(spark, tmp_path):
    assert (
        write_shards(
            place(documents(spark, []), build_lookup_table([0], 2)),
            str(tmp_path / "shards"),
        ).count()
        == 0
    )


def test_writes_each_sample_document_exactly_once(spark, sample_dir):
    written_df = document_shards(spark, sample_dir).select("doc_id", "n_bytes")
    assert bag(written_df) == bag(
        [
            (doc["doc_id"], len(doc["text"].encode()))
            for doc in table(sample_dir, "documents")
        ]
    )
