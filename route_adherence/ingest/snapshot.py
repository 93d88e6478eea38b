"""A validated snapshot of the source tables, so that all of a day's reports read the same data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from route_adherence.concurrency import run_concurrently
from route_adherence.dataset import Dataset
from route_adherence.sources import files
from route_adherence.sources.readers import read_table
from route_adherence.sources.schemas import SOURCE_TABLES
from route_adherence.sources.writers import write_table


def take_snapshot(dataset: Dataset, target: str) -> dict[str, DataFrame]:
    """Copy the source tables unchanged into ``target``, which can then be used as a data directory.

    All tables are validated before any is written, so an invalid source leaves the previous
    snapshot intact. Returns the stored tables by name.
    """
    dataset.verify(*SOURCE_TABLES)
    paths = {name: files.join_path(target, f"{name}.parquet") for name in SOURCE_TABLES}
    run_concurrently(
        dataset.spark,
        *[
            partial(write_table, dataset.table(name), paths[name])
            for name in SOURCE_TABLES
        ],
    )
    return {name: read_table(dataset.spark, name, path) for name, path in paths.items()}


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for every column of the stored tables.

    Each column is scanned and aggregated separately, so a task only holds the raw values of one column.
    """
    profiles = [
        _profile_column(name, df, column)
        for name, df in tables.items()
        for column in df.columns
    ]
    return reduce(DataFrame.unionByName, profiles)


def _profile_column(table_name: str, df: DataFrame, column: str) -> DataFrame:
    return df.select(col(column).alias("value")).agg(
        lit(table_name).alias("table_name"),
        lit(column).alias("column_name"),
        count("*").alias("row_count"),
        expr("count_if(value IS NULL) AS null_count"),
        count_distinct("value").alias("distinct_count"),
    )
