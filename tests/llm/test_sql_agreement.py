"""Cross-check corpus queries that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from route_adherence.crosscheck import load_statement
from route_adherence.llm import queries
from tests.support import bag


@pytest.mark.parametrize("query", [queries.near_duplicates, queries.exact_top_matches])
def test_query_matches_duckdb(spark, sample_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    actual_df = query(spark, sample_dir)
    expected = connection.execute(load_statement(query.__name__))
    assert actual_df.columns == [column[0] for column in expected.description]
    assert bag(actual_df) == bag(expected.fetchall())
