"""File utilities for any Hadoop-compatible file system (HDFS, object store or local).

This is the only module that uses Hadoop's ``FileSystem`` API. It handles configs, markers, directory
listings and whole files; it never parses rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory directly contains a file that Spark would read (no ``_`` or ``.`` prefix)."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return any(
        status.isFile() and status.getPath().getName()[0] not in "_."
        for status in statuses
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 file, creating parent directories if needed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def concatenate(
    spark: SparkSession, sources: Iterable[str], target: str, head: str = ""
) -> None:
    """Write ``head`` followed by the bytes of all ``sources`` to ``target``, using a fixed-size buffer."""
    fs, hadoop_path = resolve_hadoop_path(spark, target)
    output = fs.create(hadoop_path)
    try:
        output.write(head.encode("utf-8"))
        for source in sources:
            source_fs, source_path = resolve_hadoop_path(spark, source)
            stream = source_fs.open(source_path)
            try:
                stream.transferTo(output)
            finally:
                stream.close()
    finally:
        output.close()
