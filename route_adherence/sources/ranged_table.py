"""A Parquet table range-partitioned by ID, so lookups read only the relevant partitions."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    when,
)
from pyspark.sql.types import StructType

from route_adherence.sources import files
from route_adherence.sources.readers import create_local_df
from route_adherence.sources.writers import write_table

ROWS_PER_RANGE = 100_000

# Maximum number of range partitions; larger tables get wider ranges.
MAX_RANGES = 50_000

_RANGE, _LAYOUT = "id_range", "_layout.json"


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table at ``path``, range-partitioned by the bigint ``id_column``. Only full overwrites are supported."""

    spark: SparkSession
    path: str
    schema: StructType
    id_column: str

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table using equal-width ID ranges, clamping outliers to the first or last range.

        ``rows`` is scanned twice, so it should be cheap to compute.
        """
        count, bounds = rows.agg(
            F.count(self.id_column), percentile_approx(self.id_column, [0.001, 0.999])
        ).first()
        low, high = bounds or (0, 0)
        num_ranges = min(max(1, math.ceil(count / ROWS_PER_RANGE)), MAX_RANGES)
        layout = {
            "origin": float(low),
            "width": (high - low + 1) / num_ranges,
            "ranges": num_ranges,
        }
        partitioned = rows.select(*self.schema.names, self._range(**layout)).hint(
            "rebalance", _RANGE
        )
        write_table(partitioned, self.path, partition_by=_RANGE)
        files.write_text(
            self.spark, files.join_path(self.path, _LAYOUT), json.dumps(layout)
        )

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._read([self.path])

    def read_around(self, ids: DataFrame) -> DataFrame:
        """Read the partitions covering ``ids`` without listing the files of other partitions."""
        layout = json.loads(
            files.read_text(self.spark, files.join_path(self.path, _LAYOUT))
        )
        folders = {
            f"{_RANGE}={index}"
            for (index,) in ids.select(self._range(**layout)).distinct().collect()
        }
        existing_folders = folders.intersection(files.list_names(self.spark, self.path))
        return self._read(
            [files.join_path(self.path, folder) for folder in sorted(existing_folders)]
        )

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def _range(self, origin: float, width: float, ranges: int) -> Column:
        index = least(
            greatest(floor((col(self.id_column) - origin) / width), lit(0)),
            lit(ranges - 1),
        )
        return when(isnotnull(self.id_column), index).alias(_RANGE)
