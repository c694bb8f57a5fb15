"""Sandboxed runs of the batch jobs against a data directory.

Each run writes to its own temporary directory, leaves the data directory unchanged, and returns
the job's output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from shoptrail.functions.times import parse_date
from shoptrail.jobs import exports, maintenance, star
from shoptrail.operators.categories import apply_category_updates
from shoptrail.operators.rules import build_extraction_rules, read_rules
from shoptrail.schemas import (
    ACTIVITY_SCHEMA,
    CATEGORY_SCHEMA,
    FLAT_LOG_COLUMNS,
    LOG_SCHEMA,
    TARGET_SCHEMA,
)
from shoptrail.sinks.files import overwrite_month_partitions, overwrite_parquet
from shoptrail.sources.files import filter_logs_by_month, read_csv, read_parquet
from shoptrail.sources.tables import read_table, table_path
from shoptrail.sources.workspace import materialize, create_temp_folder

_MARCH = date(2019, 3, 1)
_APRIL = date(2019, 4, 1)


def product_events_job(
    spark: SparkSession, data_dir: str, files: int | None = None
) -> DataFrame:
    """Write the product events snapshot and return its rows."""
    snapshot_path = f"{create_temp_folder(spark, 'products')}/snapshot"
    logs = read_table(spark, data_dir, "shop_logs")
    exports.snapshot_product_events(
        logs, read_rules(spark, data_dir), snapshot_path, files
    )
    return spark.read.parquet(snapshot_path)


def activity_csv_export(
    spark: SparkSession, data_dir: str, files: int | None = 1
) -> DataFrame:
    """Export the activity table as CSV and read it back."""
    export_path = f"{create_temp_folder(spark, 'export')}/activity"
    exports.export_activity_csv(
        read_table(spark, data_dir, "activity_history"), export_path, files
    )
    return read_csv(spark, export_path, TARGET_SCHEMA)


def compact_activity_table(
    spark: SparkSession, data_dir: str, files: int | None = None
) -> DataFrame:
    """Write a deduplicated copy of the activity table and return its rows with their original counts."""
    target_path = f"{create_temp_folder(spark, 'compacted')}/activity"
    return maintenance.compact_activity(
        spark, table_path(data_dir, "activity_history"), target_path, files
    )


def category_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending updates into a copy of the category table and return the result."""
    copy_path = _create_working_copy(spark, data_dir, "item_categories")
    maintenance.upsert_categories(
        copy_path, read_table(spark, data_dir, "category_updates")
    )
    return read_parquet(spark, copy_path, CATEGORY_SCHEMA)


def refresh_activity_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recategorize a copy of the activity table using the current categories and return the result."""
    copy_path = _create_working_copy(spark, data_dir, "activity_history")
    maintenance.recategorize_stored_activity(
        copy_path, read_table(spark, data_dir, "item_categories")
    )
    return read_parquet(spark, copy_path, ACTIVITY_SCHEMA)


def expire_old_activity(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (_MARCH, _APRIL, _APRIL),
) -> DataFrame:
    """Apply each retention cutoff to a copy of the activity table; return the retained rows and the totals."""
    copy_path = _create_working_copy(spark, data_dir, "activity_history")
    totals_path = create_temp_folder(spark, "totals")
    for cutoff in cutoffs:
        maintenance.expire_activity(spark, copy_path, totals_path, cutoff)
    detail_df = read_parquet(spark, copy_path, ACTIVITY_SCHEMA).select(
        F.lit("detail").alias("store"), "*"
    )
    totals_df = maintenance.read_expired_totals(spark, totals_path).withColumn(
        "store", F.lit("totals")
    )
    return detail_df.unionByName(totals_df, allowMissingColumns=True)


def activity_star_schema(
    spark: SparkSession, data_dir: str, second_run_from: date = _APRIL
) -> DataFrame:
    """Load the activity table into a star schema in two runs and return the facts joined to their dimensions."""
    base_path = create_temp_folder(spark, "star")
    activity = read_table(spark, data_dir, "activity_history")
    is_first_run = F.coalesce(
        parse_date(F.col("transaction_date")) < second_run_from, F.lit(False)
    )
    star.append_to_star_schema(activity.filter(is_first_run), base_path)
    star.append_to_star_schema(activity.filter(~is_first_run), base_path)
    return star.read_star_schema(spark, base_path)


def _create_working_copy(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{create_temp_folder(spark, 'copy')}/{name}"
    overwrite_parquet(read_table(spark, data_dir, name), path)
    return path
