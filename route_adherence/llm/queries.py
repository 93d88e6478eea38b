"""Predefined queries that run each corpus operator on its full input table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    lit,
    posexplode_outer,
    sha2,
    size,
    to_json,
    transform,
)

from route_adherence.llm import bpe, recipes, secret_scan, sharding, warc
from route_adherence.llm.capture_index import build_capture_index
from route_adherence.llm.frames import join_summary, read_corpus_table
from route_adherence.llm.minhash import group_near_duplicates
from route_adherence.llm.mixing import word_count
from route_adherence.llm.neighbours import find_nearest_neighbours
from route_adherence.llm.token_counts import count_tokens, line_sections
from route_adherence.llm.tokenizer import tokenizer_path
from route_adherence.llm.top_k import build_index
from route_adherence.sources.scratch import materialize, new_folder


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, with its source's size and target."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    plan = recipes.plan_standard_mix(doc_sizes)
    join_key = to_json(array("source")).alias("name")
    joined_df = join_summary(
        doc_sizes.select("*", join_key),
        plan.sources.select(join_key, "source_size", "target"),
        "name",
    )
    copies_df = plan.credit(joined_df, array("source")).withColumn(
        "copies", size("taken_for")
    )
    return copies_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using three-word shingles and an 85% similarity threshold."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return group_near_duplicates(docs, shingle_words=3, threshold=0.85).drop("n_rows")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return bpe.encode(
        docs, tokenizer_path(recipes.TRAINING_TOKENIZER), decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive and index all pages, returning each page's WARC record details and position in its URL's history."""
    archive_dir = new_folder(spark, "archives")
    # The pages table has no fetch timestamp.
    warc.write_archives(
        read_corpus_table(spark, sf_dir, "pages"), archive_dir, captured_at=lit(None)
    )
    return build_capture_index(spark, archive_dir).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
        "url_key",
        "position",
        "capture_no",
        "changed",
    )


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 64) -> DataFrame:
    """Write all documents to shards and read back each document's location from the written files."""
    assigned_df = sharding.place(
        read_corpus_table(spark, sf_dir, "documents"),
        sharding.build_lookup_table(range(shards)),
    )
    written_df = sharding.write_shards(assigned_df, new_folder(spark, "shards"))
    return written_df.selectExpr(
        "doc_id",
        "shard",
        "slot",
        "CAST(coalesce(octet_length(text), 0) AS long) AS n_bytes",
    )


def line_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-line token counts with document totals. A document without text gets one row with a null line."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    counts = count_tokens(
        docs, tokenizer_path(recipes.COUNTING_TOKENIZER), line_sections(col("text"))
    )
    return counts.select(
        "*", posexplode_outer("sections").alias("place", "line")
    ).selectExpr(
        "doc_id",
        "place + 1 AS line_no",
        "line.start AS line_start",
        "line.end AS line_end",
        "CAST(coalesce(line.tokens, 0) AS long) AS line_tokens",
        "n_tokens AS doc_tokens",
        "n_crossing AS doc_crossing_tokens",
    )


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether it passes the filter."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    model = recipes.fit_labelled_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return model.rate(docs, recipes.CLEAN, recipes.MIN_CLEAN_PROBABILITY)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a checksum of the pattern-based findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    pattern_kinds = [kind for kind in secret_scan.SECRET_KINDS if kind != "entropy"]
    return secret_scan.scan(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def approximate_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th vector, using Hilbert curves."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def exact_top_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th vector, with a quantization step of 1/256."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return build_index(vectors, 256).search(vectors.filter("vec_id % 50 = 0"), 5)
