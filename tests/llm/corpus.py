"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names the operators use internally. Input columns with these names must not affect the result.
CONFLICTING_COLUMNS = (
    "row value values node size count a b rank score key kept ids slot shard pattern draw ends content original "
    "block batch curve grade raw sections secrets fingerprint tree start taken_for redacted"
).split()


def documents(spark, texts):
    """Build a DataFrame from (doc_id, text) pairs or texts numbered from 0, and add the conflicting columns."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df):
    return df.select(
        "*",
        *[
            lit(f"own {name}").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed, count):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]
