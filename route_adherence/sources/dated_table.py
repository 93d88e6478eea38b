"""A date-partitioned Parquet table, updated a few partitions at a time.

The table is ordinary Hive-style Parquet that any engine can read. Spark's dynamic partition
overwrite is not atomic, so a change derived from the table itself is first written in full
to ``_staged``. If a job is interrupted while publishing, the next job republishes the staged data.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, struct
from pyspark.sql.types import StructType

from route_adherence.sizing import fits_broadcast, session_with_partition_size
from route_adherence.sources import files
from route_adherence.sources.readers import create_local_df
from route_adherence.sources.scratch import materialize_with_metrics
from route_adherence.sources.writers import write_table

# Dates are collected as ISO strings because Spark returns incorrect date objects for placeholders such as year 1.
Dates = Collection[date | str | None]

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Contains one empty marker file per applied change.
_COMMIT_MARKER_DIR = "_applied"

# Each publish task sorts its rows by date, so cap the size of staged files, input splits and shuffle partitions.
_STAGED_FILE_ROWS = 500_000
_STAGED_SPLIT_BYTES = 16 << 20

# Repartition staged rows if the output file count would otherwise exceed this multiple of the ideal count.
_MAX_FRAGMENTATION = 4


@dataclass(frozen=True)
class DatedTable:
    """A Parquet table at ``path``, partitioned by ``date_column``, which must be in ``schema``.

    ``write_options`` are passed to the Parquet writer for both full and partition overwrites.
    """

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str
    write_options: Mapping[str, object] = field(default_factory=dict)

    def dates(self) -> set[str | None]:
        """Return the dates that have a partition directory."""
        prefix = f"{self.date_column}="
        names = files.list_names(self.spark, self.path)
        values = [
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        ]
        return {None if value == NULL_PARTITION else value for value in values}

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the whole table, or only ``dates`` without listing the files of other partitions."""
        if dates is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        else:
            existing_folders = self._folders(dates).intersection(
                files.list_names(self.spark, self.path)
            )
            paths = [
                files.join_path(self.path, folder)
                for folder in sorted(existing_folders)
            ]
        if not paths:
            return self._no_rows()
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.selectExpr(*self.schema.names)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        write_table(
            self._clustered(rows),
            self.path,
            partition_by=self.date_column,
            **self.write_options,
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files. This is the only write method that is not idempotent."""
        self._clustered(rows).write.parquet(
            self.path, mode="append", partitionBy=self.date_column
        )

    def replace(
        self, dates: Dates, rows: DataFrame, *, clustered: bool = False
    ) -> None:
        """Idempotently overwrite the partitions for ``dates`` with ``rows``, leaving other partitions unchanged.

        ``rows`` must not be derived from this table; use ``commit`` for that. Set ``clustered``
        if they are already partitioned for the write.
        """
        self._publish(
            self._folders(dates), rows if clustered else self._clustered(rows)
        )

    def dates_in(self, rows: DataFrame) -> set[str | None]:
        """Return the distinct partition dates in ``rows``."""
        dates = rows.select(self.date_column).distinct()
        return _to_date_set(
            dates.select(col(self.date_column).cast("string")).collect()
        )

    def with_dates(self, rows: DataFrame) -> tuple[DataFrame, set[str | None]]:
        """Materialize ``rows`` and return them with their partition dates. Use when recomputing is expensive."""
        materialized, metrics = materialize_with_metrics(rows, dates=self._date_set())
        return materialized, _to_date_set(metrics["dates"])

    def recover(self) -> None:
        """Complete a commit that was interrupted after its rows were staged."""
        if manifest := _read_pending_commit(self.spark, self.path):
            self._publish_staged(manifest["change"], set(manifest["folders"]))

    def needs(self, change: str) -> bool:
        """Run ``recover``, then return whether ``change`` still needs to be applied."""
        self.recover()
        return not files.exists(self.spark, _commit_marker_path(self.path, change))

    def applied(self) -> set[str]:
        """Run ``recover``, then return the names of all applied changes."""
        self.recover()
        return {
            unquote(name)
            for name in files.list_names(
                self.spark, files.join_path(self.path, _COMMIT_MARKER_DIR)
            )
        }

    def commit(self, change: str, dates: Dates, rows: DataFrame) -> None:
        """Run a staged ``replace`` and record ``change``. Call ``recover`` before deriving ``rows`` from this table."""
        folders = self._folders(dates)
        writer = rows.selectExpr(*self.schema.names).write.option(
            "maxRecordsPerFile", _STAGED_FILE_ROWS
        )
        writer.parquet(
            _staged(self.path),
            mode="overwrite",
            compression=self.write_options.get("compression"),
        )
        manifest = json.dumps({"change": change, "folders": sorted(folders)})
        files.write_text(self.spark, _staged(self.path, "_change.json"), manifest)
        files.write_text(self.spark, _staged(self.path, "_READY"))
        self._publish_staged(change, folders)

    def _publish_staged(self, change: str, folders: set[str]) -> None:
        staged_df = self._read_staged(self.spark)
        if fits_broadcast(staged_df):
            self._publish(folders, self._clustered(staged_df))
        else:
            split_df = self._read_staged(
                session_with_partition_size(self.spark, _STAGED_SPLIT_BYTES)
            )
            self._publish(
                folders,
                (
                    self._clustered(split_df)
                    if self._is_scattered(staged_df)
                    else split_df
                ),
            )
        files.write_text(self.spark, _commit_marker_path(self.path, change))

    def _read_staged(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(_staged(self.path))

    def _is_scattered(self, staged_df: DataFrame) -> bool:
        """Return whether dates are fragmented enough across staged files to justify a shuffle to avoid small files."""
        fragments = staged_df.groupBy("_metadata.file_path", self.date_column).agg(
            count("*").alias("rows")
        )
        ideal_file_count = (
            count_distinct(struct(self.date_column)) + F.sum("rows") / _STAGED_FILE_ROWS
        )
        return bool(
            fragments.agg(count("*") > _MAX_FRAGMENTATION * ideal_file_count).first()[0]
        )

    def _publish(self, folders: set[str], rows: DataFrame) -> None:
        observation = Observation()
        writer = rows.observe(
            observation, self._date_set().alias("dates")
        ).write.partitionBy(self.date_column)
        writer.options(**self.write_options, partitionOverwriteMode="dynamic").parquet(
            self.path, mode="overwrite"
        )
        # Dynamic overwrite skips partitions with no new rows, so clear their stale data explicitly.
        stale_folders = folders - self._folders(_to_date_set(observation.get["dates"]))
        for path in (files.join_path(self.path, folder) for folder in stale_folders):
            if files.exists(self.spark, path):
                self._no_rows().drop(self.date_column).write.parquet(
                    path, mode="overwrite"
                )

    def _clustered(self, rows: DataFrame) -> DataFrame:
        rows = rows.selectExpr(*self.schema.names)
        if fits_broadcast(rows):
            # File creation dominates the cost of small writes, so parallelize it across tasks.
            return rows.repartition(
                self.spark.sparkContext.defaultParallelism, self.date_column
            )
        # Rebalancing keeps the file count per date low and splits dates too large for one task.
        return rows.hint("rebalance", self.date_column)

    def _date_set(self) -> Column:
        # Wrap the date in a struct because collect_set drops nulls.
        return collect_set(struct(self.date_column)).cast("array<struct<day: string>>")

    def _folders(self, dates: Dates) -> set[str]:
        return {f"{self.date_column}={day or NULL_PARTITION}" for day in dates}

    def _no_rows(self) -> DataFrame:
        return create_local_df(self.spark, [], self.schema)


def has_pending_commit(spark: SparkSession, path: str) -> bool:
    """Return whether the table has an in-progress or interrupted commit, in which case partitions may be missing."""
    return (
        files.is_folder(spark, path) and _read_pending_commit(spark, path) is not None
    )


def _read_pending_commit(spark: SparkSession, path: str) -> dict | None:
    if not all(
        files.exists(spark, _staged(path, name)) for name in ("_READY", "_change.json")
    ):
        return None
    manifest = json.loads(files.read_text(spark, _staged(path, "_change.json")))
    return (
        None
        if files.exists(spark, _commit_marker_path(path, manifest["change"]))
        else manifest
    )


def _staged(path: str, *parts: str) -> str:
    return files.join_path(path, "_staged", "rows", *parts)


def _commit_marker_path(path: str, change: str) -> str:
    return files.join_path(path, _COMMIT_MARKER_DIR, quote(change, safe=""))


def _to_date_set(dates: list[Row]) -> set[str | None]:
    return {row[0] for row in dates}
