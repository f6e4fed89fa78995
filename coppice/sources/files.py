"""File and folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError`` before any job starts if an input path is missing."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at '{path}'.")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def full_uri(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_uri_in_task(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``full_uri`` to a PyArrow file system and path, as Python tasks lack JVM access."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a folder that is deleted when the application exits. Fail if it already exists."""
    path = f"{parent.rstrip('/')}/{name}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


def move(spark: SparkSession, source: str, target: str) -> None:
    filesystem, source_path = _resolve_hadoop_path(spark, source)
    if not filesystem.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move '{source}' to '{target}'.")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fail if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
