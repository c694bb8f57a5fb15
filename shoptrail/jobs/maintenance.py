"""Maintenance jobs for the stored category and activity tables."""

from __future__ import annotations

import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.times import parse_date
from shoptrail.operators.categories import apply_category_updates, recategorize_activity
from shoptrail.schemas import ACTIVITY_SCHEMA, CATEGORY_SCHEMA
from shoptrail.sinks.files import require_partition_layout
from shoptrail.sinks.rewrite import (
    open_for_rewrite,
    list_rewritable_names,
    rewrite_parquet,
)
from shoptrail.sources import filesystem
from shoptrail.sources.tables import read_folders

_TOTALS_KEY = ("shopping_id", "transaction_date", "log_type", "item_code")


def upsert_categories(path: str, updates: DataFrame) -> None:
    """Upsert ``updates`` into the category table at ``path``. The operation is idempotent."""
    existing_df = open_for_rewrite(updates.sparkSession, path, CATEGORY_SCHEMA)
    rewrite_parquet(
        apply_category_updates(existing_df, updates), path, existing_df.columns
    )


def recategorize_stored_activity(path: str, categories: DataFrame) -> None:
    """Apply the current ``categories`` to the activity table at ``path`` and deduplicate it, per partition."""
    for partition_suffix in _list_partition_suffixes(categories.sparkSession, path):
        existing_df = open_for_rewrite(
            categories.sparkSession, path + partition_suffix, ACTIVITY_SCHEMA
        )
        rewrite_parquet(
            recategorize_activity(existing_df, categories),
            path + partition_suffix,
            existing_df.columns,
        )


def compact_activity(
    spark: SparkSession, source: str, target: str, files: int | None = None
) -> DataFrame:
    """Deduplicate the activity table at ``source`` and overwrite ``target``, which may be the same path.

    Without ``files``, adaptive query execution determines the file sizes. Returns the distinct rows with
    their occurrence count in ``copies``. A partitioned table is compacted one partition at a time.
    """
    compacted_dfs = []
    for partition_suffix in _list_partition_suffixes(spark, source):
        if partition_suffix:
            require_partition_layout(
                spark, target, partition_suffix[1:].partition("=")[0]
            )
        existing_df = open_for_rewrite(
            spark, source + partition_suffix, ACTIVITY_SCHEMA
        )
        deduplicated_df = existing_df.groupBy(*existing_df.columns).agg(
            F.count("*").alias("copies")
        )
        compacted_dfs.append(
            rewrite_parquet(
                deduplicated_df, target + partition_suffix, existing_df.columns, files
            )
        )
    return reduce(DataFrame.unionByName, compacted_dfs)


def expire_activity(
    spark: SparkSession, path: str, totals_path: str, cutoff: date
) -> None:
    """Delete activity rows dated before ``cutoff`` and append their daily totals per item to ``totals_path``.

    The totals contain no user ids. Rows without a valid date are retained. An interrupted run is completed
    by the next one without double counting. Late-arriving rows for an expired day get separate totals.
    """
    for partition_suffix in _list_partition_suffixes(spark, path):
        _expire_partition(spark, path + partition_suffix, totals_path, cutoff)


def _expire_partition(
    spark: SparkSession, path: str, totals_path: str, cutoff: date
) -> None:
    existing_df = open_for_rewrite(spark, path, ACTIVITY_SCHEMA)
    is_expired = F.coalesce(
        parse_date(F.col("transaction_date")) < cutoff, F.lit(False)
    )
    if existing_df.filter(is_expired).isEmpty():
        return
    totals_df = (
        existing_df.filter(is_expired)
        .select(*_TOTALS_KEY, "user_id", "transaction_time")
        .distinct()
        .groupBy(*_TOTALS_KEY)
        .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
    )
    side_outputs = {f"{totals_path}/run=r{uuid.uuid4().hex}": totals_df}
    rewrite_parquet(
        existing_df.filter(~is_expired),
        path,
        existing_df.columns,
        by_products=side_outputs,
    )


def read_expired_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Read the ``expire_activity`` totals: distinct ``events`` and ``users`` per shop, day, event type and item."""
    schema = StructType.fromDDL(
        f"{' string, '.join(_TOTALS_KEY)} string, events long, users long"
    )
    paths = [totals_path] if filesystem.exists(spark, totals_path) else []
    return read_folders(spark, paths, schema).select(*schema.names)


def _list_partition_suffixes(spark: SparkSession, path: str) -> list[str]:
    """Return the ``/column=value`` path suffix of each partition, or one empty suffix if unpartitioned."""
    return [
        f"/{name}" for name in list_rewritable_names(spark, path) if "=" in name
    ] or [""]
