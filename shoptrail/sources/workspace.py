"""Temporary directories under ``spark.checkpoint.dir``, which is accessible to all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources import filesystem

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Directories created by the current thread in its innermost ``working_scope``.
_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return spark.sparkContext.getCheckpointDir()


@contextmanager
def folder_kept_on_failure(spark: SparkSession, label: str) -> Iterator[str]:
    """Create an empty directory that is deleted on application exit only if the block succeeds."""
    folder = f"{shared_folder(spark)}/shoptrail-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    yield folder
    fs.deleteOnExit(hadoop_path)


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted when its ``working_scope`` ends, or else on application exit."""
    with folder_kept_on_failure(spark, label) as folder:
        _scoped_folders.get([]).append(folder)
        return folder


@contextmanager
def working_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``create_temp_folder`` created in the block, even on failure.

    Results that must outlive the block should be written to a directory created before it.
    """
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            _remove_temp_folder(spark, folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a directory from ``create_temp_folder`` and read them back, so they are computed once.

    Unlike caching, this truncates the lineage, survives executor loss and gives the planner the actual size.
    """
    return write_and_reload(rows, create_temp_folder(rows.sparkSession, label))


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary directory and delete it after the block, so long-running jobs do not accumulate files."""
    folder = create_temp_folder(spark, label)
    try:
        yield folder
    finally:
        _remove_temp_folder(spark, folder)


@contextmanager
def temporary_table(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the block."""
    with temporary_folder(rows.sparkSession, label) as folder:
        yield write_and_reload(rows, folder)


def write_and_reload(rows: DataFrame, empty_folder: str) -> DataFrame:
    """Write ``rows`` to an empty directory as Parquet and read them back."""
    rows.write.mode("append").parquet(empty_folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_folder)


def _remove_temp_folder(spark: SparkSession, temp_folder: str) -> None:
    """Delete a directory created by ``create_temp_folder`` in this run."""
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, temp_folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
