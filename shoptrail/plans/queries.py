"""Entry points that run individual load stages on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.rules import read_configured_sites, read_rules
from shoptrail.plans import products, versions
from shoptrail.sources.tables import read_table
from shoptrail.sources.workspace import materialize


def select_site_formats(
    spark: SparkSession, data_dir: str, log_format: str | None = None
) -> DataFrame:
    """Return the logs of all site formats, or only ``log_format``, in a common schema with raw product code and name."""
    return products.unify_formats(
        read_table(spark, data_dir, "shop_logs"),
        read_rules(spark, data_dir),
        log_format,
    )


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's normalized timestamp, with its local date and time."""
    return products.localize_times(read_table(spark, data_dir, "shop_logs"))


def product_events_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product in each event, taken from the payload's parsed JSON elements."""
    logs = read_table(spark, data_dir, "shop_logs")
    return products.build_strict_product_events(logs, read_rules(spark, data_dir))


def category_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each item's category assignment, with its validity period."""
    categories = read_table(spark, data_dir, "item_categories")
    return versions.build_category_history(
        categories, read_table(spark, data_dir, "category_updates")
    )
