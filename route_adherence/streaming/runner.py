"""Helpers for reading a directory as a stream and writing a stream to a table."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from route_adherence.sources import files, scratch
from route_adherence.sources.schemas import SCHEMAS

FILES_PER_BATCH = 1000


class LiveTable(NamedTuple):
    """A started streaming query and a function that reads the table it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def read_feed(
    spark: SparkSession,
    table_name: str,
    source_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving in ``source_dir``, using the declared schema of ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def start(
    stream: DataFrame,
    path: str,
    apply_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes new or updated rows to ``apply_batch``, which must be idempotent per batch.

    With a ``trigger_interval``, such as '5 minutes', the query runs until it is stopped; otherwise it
    terminates after processing the available data. The checkpoint is stored in the table's directory,
    because batch ids are meaningful only for the table they were applied to.

    Column pruning and predicate pushdown do not cross ``foreachBatch``, so select and filter the stream first.
    """

    def apply_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch.scope():
            apply_batch(batch, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", files.join_path(path, "_checkpoint")
    )
    return writer.trigger(**trigger).foreachBatch(apply_batch_with_cleanup).start()


def batch_commit_name(batch_id: int) -> str:
    """Return the commit name a table uses to record a batch as applied."""
    return f"batch-{batch_id}"
