"""Test that query results can be recomputed after executor loss."""

from concurrent.futures import ThreadPoolExecutor

from route_adherence.llm import queries
from tests.support import bag

QUERIES = (
    queries.source_mix,
    queries.near_duplicates,
    queries.approximate_neighbours,
    queries.warc_captures,
    queries.quality_grades,
    queries.bpe_round_trip,
    queries.document_shards,
    queries.exact_top_matches,
)


def simulate_executor_loss(spark):
    """Drop executor-local state: all shuffle output and every cached or locally checkpointed block."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def test_recomputes_results_after_executor_loss(spark, sample_dir):
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda query: query(spark, sample_dir), QUERIES))
        before = list(pool.map(bag, results))
        simulate_executor_loss(spark)
        after = list(pool.map(bag, results))
    for query, original, recomputed in zip(QUERIES, before, after):
        assert original and original == recomputed, query.__name__
