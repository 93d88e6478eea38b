"""Readers that load Parquet input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from route_adherence.sources import files
from route_adherence.sources.schemas import LONG, SCHEMAS, schema


class SourceError(Exception):
    """Raised when an input is missing, is unreachable or does not match its declared schema."""


def read_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read a table's declared columns and partition columns, plus ``customer_code`` for ingested visits."""
    has_code = (
        name == "visits"
        and files.is_folder(spark, location)
        and files.exists(spark, customer_code_marker_path(location))
    )
    fields = [*SCHEMAS[name], *(schema(customer_code=LONG) if has_code else [])]
    return _read_parquet(spark.read.schema(StructType(fields)), name, location)


def customer_code_marker_path(location: str) -> str:
    """Return the path of the marker file indicating that all visits at ``location`` include ``customer_code``."""
    return files.join_path(location, "_CODED")


def read_stored_schema(spark: SparkSession, name: str, location: str) -> StructType:
    """Infer a table's actual schema from its Parquet files."""
    return _read_parquet(spark.read, name, location).schema


def validate_schema(name: str, actual_schema: StructType) -> None:
    """Raise SourceError listing every declared column that is missing or has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in SCHEMAS[name]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SourceError(f"table {name}: {'; '.join(errors)}")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so Spark knows its size and starts no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _read_parquet(reader: DataFrameReader, name: str, location: str) -> DataFrame:
    try:
        return reader.parquet(location)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise SourceError(f"table {name} is missing from {location}") from error
        raise
