"""SparkSession setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Defaults, applied only when not set by spark-submit, spark-defaults.conf or the caller.
RECOMMENDED_CONF = {
    "spark.route_adherence.verifyInputs": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(properties: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, leaving master and resource settings to ``spark-submit``."""
    builder = SparkSession.builder.appName("route-adherence").config(
        map=dict(properties or {})
    )
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
