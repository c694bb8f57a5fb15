"""Materialize intermediate results in the shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sources.workspace import create_temp_folder, working_scope

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 24 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once, write it to a working table and clean up its upstream shuffle files."""
    return _write_and_read_back(df, create_temp_folder(df.sparkSession, label))


def stored_alone(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build()``, then delete the intermediate working tables that ``build`` created."""
    folder = create_temp_folder(spark, label)
    with working_scope(spark):
        return _write_and_read_back(build(), folder)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a materialized table as the right side of a join: broadcast if its measured size is small, else sort-merge.

    Because the table is read from files, the sort-merge join gets its own exchange on both sides,
    which lets adaptive query execution split skewed partitions.
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    can_broadcast = (
        df.count() <= MAX_BROADCAST_ROWS
        and (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
    )
    return df.hint("broadcast" if can_broadcast else "merge")


def _write_and_read_back(df: DataFrame, empty_folder: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.mode("append").option("compression", "zstd").parquet(empty_folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(empty_folder)
