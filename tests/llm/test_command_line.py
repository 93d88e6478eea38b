"""Test running a corpus query from the command line."""

from route_adherence.llm.__main__ import main
from tests.llm.corpus import table


def test_writes_query_result_to_parquet(spark, sample_dir, tmp_path):
    main(["secret_findings", "--data", sample_dir, "--output", f"{tmp_path}/found"])
    assert spark.read.parquet(f"{tmp_path}/found").count() == len(
        table(sample_dir, "documents")
    )
