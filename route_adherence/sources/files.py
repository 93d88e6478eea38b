"""File utilities built on the Hadoop FileSystem API."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(base: str, *parts: str) -> str:
    """Join path segments, preserving URI schemes such as ``s3a://``."""
    return "/".join([str(base).rstrip("/"), *parts])


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, or an empty marker file if ``text`` is omitted."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a file written by ``write_text``."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
