"""Intermediate results, kept as Parquet in the shared folder named by ``spark.checkpoint.dir``.

A written table survives the loss of any executor and cuts the lineage. Unlike a checkpointed RDD it
also tells the optimizer its real size and lets later steps read only the columns they need.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from route_adherence.sizing import shuffle_partitions
from route_adherence.sources import files

FILE_BYTES = 64 << 20

_largest_checkpoint: ContextVar[int] = ContextVar("largest_step")
_scoped_checkpoints: ContextVar[list] = ContextVar("made_in_scope")
_folders: WeakKeyDictionary[DataFrame, tuple[JavaObject, JavaObject]] = (
    WeakKeyDictionary()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="route-adherence-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join_path(
        get_checkpoint_dir(spark), "route-adherence", f"{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scope() -> Iterator[None]:
    """Delete the block's checkpoints on exit, so a long-running job does not fill the checkpoint directory."""
    token = _scoped_checkpoints.set([])
    try:
        yield
    finally:
        checkpoints = _scoped_checkpoints.get()
        _scoped_checkpoints.reset(token)
        for file_system, hadoop_path in checkpoints:
            _delete_checkpoint(file_system, hadoop_path)


@contextmanager
def steps_of_about(size_in_bytes: int) -> Iterator[None]:
    """Set the maximum expected size of the block's checkpoints, to avoid writing many small files.

    This only affects jobs that are small relative to the session's number of shuffle partitions.
    """
    token = _largest_checkpoint.set(size_in_bytes)
    try:
        yield
    finally:
        _largest_checkpoint.reset(token)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The result is valid until its ``scope`` or application ends."""
    spark = frame.sparkSession
    path = new_folder(spark, "step")
    # The write fails if the path exists, so cleanup can only delete data created by this call.
    _repartition_if_small(frame).write.parquet(path, mode="errorifexists")
    file_system, hadoop_path = files.resolve(spark, path)
    file_system.deleteOnExit(hadoop_path)
    _scoped_checkpoints.get([]).append((file_system, hadoop_path))
    materialized = spark.read.schema(frame.schema).parquet(path)
    _folders[materialized] = file_system, hadoop_path
    return materialized


def drop_materialized(stored: DataFrame) -> None:
    """Delete a ``materialize`` result that is no longer needed. Raise KeyError for any other DataFrame."""
    _delete_checkpoint(*_folders.pop(stored))


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the global aggregates observed in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(frame.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    materialized, metrics = materialize_with_metrics(frame, rows=count("*"))
    return materialized, metrics["rows"]


def _repartition_if_small(frame: DataFrame) -> DataFrame:
    spark = frame.sparkSession
    max_bytes = _largest_checkpoint.get(None)
    if max_bytes is None:
        return frame
    num_partitions = max(
        math.ceil(max_bytes / FILE_BYTES), spark.sparkContext.defaultParallelism
    )
    # The extra shuffle is only worthwhile if it greatly reduces the file count.
    return (
        frame.repartition(num_partitions)
        if num_partitions * 8 <= shuffle_partitions(spark)
        else frame
    )


def _delete_checkpoint(file_system: JavaObject, hadoop_path: JavaObject) -> None:
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)
