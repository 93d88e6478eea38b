"""Approximate heavy hitters: find the stores with the most missed visits without exact per-store counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, spark_partition_id

from route_adherence.operators.eligibility import filter_coded_stores

# Number of intermediate groups used to merge per-partition sketches before the final merge.
MERGE_GROUPS = 64

# A frequent-items sketch tracking k items has a per-item error of at most _ERROR_FACTOR * total / k.
_ERROR_FACTOR = 3.5


def estimate_most_missed_stores(
    eligible: DataFrame, share: float = 0.0003, tolerance: float = 0.0001
) -> DataFrame:
    """Return stores estimated to account for at least ``share`` of all missed visits.

    Each estimate's error is at most ``tolerance`` times the total, so all stores at or above ``share + tolerance``
    are returned, and none below ``share - tolerance``. Only fixed-size sketches are shuffled.
    """
    if not 0 < tolerance < share:
        raise ValueError("the tolerance must lie between 0 and the share")
    max_items = math.ceil(_ERROR_FACTOR / tolerance)
    partial_sketches = (
        filter_coded_stores(eligible.filter("NOT is_done"))
        .groupBy(pmod(spark_partition_id(), lit(MERGE_GROUPS)))
        .agg(
            expr(f"approx_top_k_accumulate(customer_code, {max_items}) AS sketch"),
            count("*").alias("misses"),
        )
    )
    # Group by a constant so that empty input (no missed visits) yields no rows; a global merge would fail.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items}), {max_items}) AS stores"
        ),
        F.sum("misses").alias("total_missed"),
    )
    estimates = merged.selectExpr(
        "inline(stores) AS (customer_code, missed)", "total_missed"
    )
    return estimates.filter(col("missed") >= col("total_missed") * share)
