"""Writers for output tables."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame

from route_adherence.sources import files


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: object
) -> None:
    """Write ``rows`` as a Parquet table at ``path``, overwriting any previous version.

    Spark's overwrite deletes everything under the path, so this raises FileExistsError if the path
    contains unrelated files or is an input of ``rows``. ``options`` are passed to the writer.
    """
    existing_names = files.list_names(rows.sparkSession, path)
    allowed_prefixes = (
        "part-",
        "_",
        ".",
        *([f"{partition_by}="] if partition_by else []),
    )
    if unexpected := [
        name for name in existing_names if not name.startswith(allowed_prefixes)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is not part of this table; choose another place"
        )
    if existing_names and _is_read_from(rows, path):
        raise FileExistsError(
            f"{path} is an input of this job and cannot also be its output"
        )
    writer = rows.write.options(**options, partitionOverwriteMode="static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)


def _is_read_from(rows: DataFrame, path: str) -> bool:
    file_system, hadoop_path = files.resolve(rows.sparkSession, path)
    path_prefix = files.join_path(
        file_system.makeQualified(hadoop_path).toUri().getRawPath(), ""
    )
    return any(
        urlsplit(input_file).path.startswith(path_prefix)
        for input_file in rows.inputFiles()
    )
