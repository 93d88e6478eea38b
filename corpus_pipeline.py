"""Prepare training tokens from raw documents: filter, deduplicate, redact, mix and encode.

Each stage takes the session, the previous stage's output and the data directory. Its result is checkpointed
to Parquet and read back, so executor loss or an interrupted job recomputes at most one stage.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, length, size, struct, when

from route_adherence.llm import bpe, recipes
from route_adherence.llm.frames import read_corpus_table, configure_arrow_batch_size
from route_adherence.llm.minhash import drop_near_duplicates
from route_adherence.llm.mixing import word_count
from route_adherence.llm.secret_scan import redact
from route_adherence.llm.tokenizer import tokenizer_path
from route_adherence.session import build_session
from route_adherence.sources import files
from route_adherence.sources.scratch import new_folder, scope

_SUCCESS_MARKER = "_finished"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on ``labels`` and keep documents predicted clean. Drop documents with no words."""
    configure_arrow_batch_size(spark)
    model = recipes.fit_labelled_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return model.select(docs, recipes.CLEAN, recipes.MIN_CLEAN_PROBABILITY)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of documents with at least 80% similarity on five-word shingles."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Rows without secrets are unchanged."""
    row = col("row")
    redacted_text = col("redacted")
    redacted_row = row.withField("text", redacted_text).withField(
        "n_chars", length(redacted_text).cast("long")
    )
    scanned = docs.select(
        struct("*").alias("row"), redact(col("text")).alias("redacted")
    )
    return scanned.select(
        when(redacted_text != row["text"], redacted_row).otherwise(row).alias("row")
    ).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights of the standard mix."""
    doc_sizes = docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    return recipes.plan_standard_mix(doc_sizes).apply(docs, array("source"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, including upsampled copies, and return ``doc_id``, ``ids`` and ``n_tokens``."""
    configure_arrow_batch_size(spark)
    encoded = bpe.encode(docs, tokenizer_path(recipes.TRAINING_TOKENIZER))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage is checkpointed by name under ``output``, which defaults to a new directory in ``spark.checkpoint.dir``.
    Rerunning with the same ``output`` resumes after the last completed stage.
    """
    output = output or new_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = files.join_path(output, name)
        if not _list_completed_attempts(spark, folder):
            with scope():
                stage(spark, docs, sf_dir).write.parquet(
                    files.join_path(folder, attempt_id := uuid.uuid4().hex)
                )
            files.write_text(
                spark, files.join_path(folder, _SUCCESS_MARKER, attempt_id)
            )
        docs = spark.read.parquet(
            files.join_path(folder, _list_completed_attempts(spark, folder)[0])
        )
    return docs


def _list_completed_attempts(spark: SparkSession, folder: str) -> list[str]:
    """List completed attempt IDs. Attempts use separate directories, so partial output is never read or overwritten."""
    return sorted(files.list_names(spark, files.join_path(folder, _SUCCESS_MARKER)))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="where the stages store their results; the same one resumes",
    )
    args = parser.parse_args()
    n_docs, n_tokens = (
        run(build_session(), args.data, args.output)
        .agg(count("*"), F.sum("n_tokens"))
        .first()
    )
    print(
        f"Stored {n_tokens or 0} tokens of {n_docs} documents in {files.join_path(args.output, STAGES[-1][0])}."
    )


if __name__ == "__main__":
    main()
