"""Tests that text is sent to Python workers in small Arrow batches and processed with a single allocator."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

import corpus_pipeline
from route_adherence.llm.batches import BATCH_BYTES, limit_batch_size
from tests.support import session_with_conf

BATCH_PROPERTY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("chosen", [None, 100_000], ids=["default", "chosen"])
def test_encode_tokens_limits_arrow_batch_size(spark, chosen):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    session = session_with_conf(spark, {BATCH_PROPERTY: chosen} if chosen else {})
    docs_df = session.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 1000) AS text"
    )
    corpus_pipeline.encode_tokens(session, docs_df, "")
    max_batch_bytes = max(
        row.size for row in docs_df.mapInArrow(get_batch_sizes, "size long").collect()
    )
    assert max_batch_bytes == pytest.approx(chosen or BATCH_BYTES, abs=20_000)


def test_limit_batch_size_uses_system_allocator_then_restores_default():
    default_backend = pa.default_memory_pool().backend_name
    system_pool = pa.system_memory_pool()
    for chunk in limit_batch_size([pa.array(["Word " * 1000] * 1000)]):
        bytes_before = system_pool.bytes_allocated()
        lowercased = pc.ascii_lower(chunk)
        assert (
            system_pool.bytes_allocated() - bytes_before
            >= lowercased.buffers()[2].size
            > 0
        )
        del lowercased
    assert pa.default_memory_pool().backend_name == default_backend
