"""Data quality queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.rules import read_configured_sites, read_rules
from shoptrail.quality import catalog, logs, payloads, salvage
from shoptrail.schemas import FLAT_LOG_COLUMNS, LOG_SCHEMA
from shoptrail.sources.files import read_validated_parquet
from shoptrail.sources.tables import read_table, table_path
from shoptrail.sources.workspace import create_temp_folder


def quarantine_bad_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid logs to separate directories and return the quarantined rows."""
    raw_logs = read_validated_parquet(
        spark, table_path(data_dir, "shop_logs"), LOG_SCHEMA
    )
    output_dir = create_temp_folder(spark, "screened")
    _, quarantined = logs.quarantine_logs(
        raw_logs, read_configured_sites(spark, data_dir), f"{output_dir}/logs"
    )
    return quarantined.select(*FLAT_LOG_COLUMNS, "reason")


def repeated_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate log deliveries per site."""
    return logs.count_duplicate_deliveries(read_table(spark, data_dir, "shop_logs"))


def late_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event dates found in each month partition."""
    return logs.count_arrivals_by_timeliness(read_table(spark, data_dir, "shop_logs"))


def user_id_cut_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct users whose IDs collide when truncated during the load."""
    return logs.find_truncation_collisions(read_table(spark, data_dir, "shop_logs"))


def robot_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely bots: devices that send 30 or more events to a site within a minute."""
    return logs.detect_bots(read_table(spark, data_dir, "shop_logs"))


def list_cleaning_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often list cleaning alters, misaligns or drops products, per site."""
    return payloads.measure_cleaning_errors(
        read_table(spark, data_dir, "shop_logs"), read_rules(spark, data_dir)
    )


def altered_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned values of product codes and names altered by list cleaning."""
    return payloads.list_altered_values(
        read_table(spark, data_dir, "shop_logs"), read_rules(spark, data_dir)
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON payload keys per site and event type."""
    return payloads.profile_payload_keys(read_table(spark, data_dir, "shop_logs"))


def payload_format_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether payloads still match the expected format, per configured site and day."""
    return payloads.detect_format_drift(
        read_table(spark, data_dir, "shop_logs"),
        read_configured_sites(spark, data_dir),
        read_rules(spark, data_dir),
    )


def suggest_site_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best-matching log format for each unconfigured site."""
    return payloads.suggest_formats(
        read_table(spark, data_dir, "shop_logs"),
        read_configured_sites(spark, data_dir),
        read_table(spark, data_dir, "payload_keys"),
    )


def salvage_broken_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover products from payloads that are truncated, wrapped or use unexpected keys."""
    return salvage.recover_products(
        read_table(spark, data_dir, "shop_logs"),
        read_rules(spark, data_dir),
        read_table(spark, data_dir, "payload_keys"),
        read_table(spark, data_dir, "item_categories"),
    )


def category_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with multiple rows in the category table."""
    return catalog.find_key_conflicts(read_table(spark, data_dir, "item_categories"))


def category_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and path gaps in the category table, per shop."""
    return catalog.measure_completeness(read_table(spark, data_dir, "item_categories"))


def shop_category_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each shop's categories to the common category tree."""
    return catalog.map_shop_categories(read_table(spark, data_dir, "item_categories"))
