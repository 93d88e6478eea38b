"""CSV exports of the visit table: UTF-8, semicolon-delimited, with a header row and quotes escaped by doubling.

An unquoted empty field is null and a quoted one is the empty string. The difference matters, because
a null ``off_route`` counts as on route and an empty one does not.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when
from pyspark.sql.types import StructType

from route_adherence.sources.schemas import SCHEMAS, TEXT
from route_adherence.sources.writers import write_table

CSV_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "header": True,
    "encoding": "UTF-8",
}


class IngestResult(NamedTuple):
    """The parsed visits, and the ``source_file`` and ``raw_record`` of each corrupt record."""

    visits: DataFrame
    quarantine: DataFrame


def ingest_export(
    spark: SparkSession, source: str, target: str, *, line_end: str = "\n"
) -> IngestResult:
    """Parse the CSV files in ``source`` and overwrite ``target`` with the result.

    Parsing is the expensive step, so a single pass writes both ``target/records=typed`` and
    ``target/records=quarantined``. Multiline CSV files are not splittable, so a large export
    should be delivered as many files. A header that does not match the schema fails the job.
    """
    parsed = spark.read.options(**CSV_OPTIONS).csv(
        source,
        schema=StructType([*SCHEMAS["visits"]]).add("raw_record", TEXT),
        columnNameOfCorruptRecord="raw_record",
        enforceSchema=False,
        multiLine=True,
        lineSep=line_end,
        # Spark substitutes this sentinel for unquoted empty fields and reads any field equal to it as null.
        # The default, the empty string, would also turn quoted empty fields into null.
        nullValue=uuid.uuid4().hex,
    )
    is_corrupt = isnotnull("raw_record")
    records = parsed.withColumns(
        {
            "source_file": when(is_corrupt, col("_metadata.file_path")),
            "records": when(is_corrupt, "quarantined").otherwise("typed"),
        }
    )
    write_table(records, target, partition_by="records")
    stored = spark.read.schema(records.schema).parquet(target)
    return IngestResult(
        stored.filter("records = 'typed'").select(*SCHEMAS["visits"].names),
        stored.filter("records = 'quarantined'").select("source_file", "raw_record"),
    )


def count_by_flags(visits: DataFrame) -> DataFrame:
    """Compute control totals by raw ``checkin_type`` and ``off_route``, where parsing errors would change the metrics."""
    length_expr = " + ".join(
        f"coalesce(length({name}), 0)"
        for name in ("collaborator", "supervisor", "store_label")
    )
    return visits.groupBy("checkin_type", "off_route").agg(
        count("*").alias("row_count"),
        count("visit_id").alias("with_id"),
        F.max("visit_ts").alias("last_ts"),
        F.sum(expr(length_expr)).alias("text_chars"),
    )
