"""Size checks for choosing between a small-input fast path and a plan that scales to any input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from route_adherence.settings import get_setting

# Groups with at most this many rows are never worth splitting across tasks.
DEFAULT_MIN_TASK_ROWS = 100_000

# A skewed group is split into this many buckets per task, so hash partitioning distributes them evenly.
PIECES_PER_TASK = 8

_ADVISORY_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate of a frame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def broadcast_if_small(
    df: DataFrame, no_larger_than: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, using ``no_larger_than`` as its size bound when given."""
    return (
        df.hint("broadcast")
        if fits_broadcast(df if no_larger_than is None else no_larger_than)
        else df
    )


def single_partition_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a broadcast-sized DataFrame to one partition, so aggregations and windows need no shuffle."""
    return df.coalesce(1) if fits_broadcast(df) else df


def session_with_partition_size(
    spark: SparkSession, size_in_bytes: int
) -> SparkSession:
    """Create a session with the same config, capping scan and rebalance partitions at about ``size_in_bytes``."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", size_in_bytes)
    advisory = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(_ADVISORY_SIZE_KEY)
    )
    session.conf.set(_ADVISORY_SIZE_KEY, min(advisory, size_in_bytes))
    # A rebalance only splits skewed keys when adaptive query execution is enabled.
    session.conf.set("spark.sql.adaptive.enabled", True)
    return session


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def target_rows_per_task(spark: SparkSession, row_count: int) -> int:
    """Return the target number of rows per task; a key or group that exceeds it is considered hot.

    Hot keys cannot outnumber shuffle partitions, so they are safe to collect to the driver.
    """
    min_rows = int(get_setting(spark, "minTaskRows") or DEFAULT_MIN_TASK_ROWS)
    return max(min_rows, row_count // shuffle_partitions(spark))
