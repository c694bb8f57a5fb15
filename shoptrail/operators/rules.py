"""Extraction rules that map each site to the payload keys holding the product code and name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.joins import broadcast_if_small
from shoptrail.sources.tables import read_table

# Payload keys for the four log formats that the trackers send. Fields:
# log format, event type, product code key, product name key, whether the code is the end of a URL.
STANDARD_PAYLOAD_KEYS = (
    ("default", "login", "productCode", "productName", False),
    ("default", "purchase", "productCode", "productName", False),
    ("default", "cart", "productCode", "productName", False),
    ("default", "view", "rb:itemId", "rb:itemName", False),
    ("type1", "login", "goodsCode", "goodsName", False),
    ("type1", "purchase", "goodsCode", "goodsName", False),
    ("type1", "cart", "goodsCode", "name", False),
    ("type1", "view", "tas:productCode", "og:title", False),
    ("type2", "login", "productCode", "productName", False),
    ("type2", "purchase", "productCode", "productName", False),
    ("type2", "cart", "productCode", "productName", False),
    ("type2", "view", "og:url", "og:title", True),
    ("type3", "login", "productCode", "productName", False),
    ("type3", "purchase", "productCode", "productName", False),
    ("type3", "cart", "productCode", "productName", False),
    ("type3", "view", "tas:productCode", "Title", False),
)


def build_extraction_rules(
    site_formats: DataFrame, payload_keys: DataFrame
) -> DataFrame:
    """Build one rule per format, site and event type.

    Sites are deduplicated within a format's site list; a site listed under two formats gets the rules of both.
    """
    return (
        _explode_site_formats(site_formats)
        .join(payload_keys, "log_format")
        .select(
            "log_format", "site_id", "logtype", "code_key", "name_key", "code_in_url"
        )
    )


def group_rules_by_keys(
    rules: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Group by ``keys`` and collect the rules, at most one per format, into the array column ``output_col``."""
    rule = F.struct("log_format", "code_key", "name_key", "code_in_url")
    return rules.groupBy(*keys).agg(F.collect_list(rule).alias(output_col))


def get_configured_sites(site_formats: DataFrame) -> DataFrame:
    """Return the distinct ``site_id`` values across all formats."""
    return _explode_site_formats(site_formats).select("site_id").distinct()


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extraction rules from the config tables in ``data_dir``, with a broadcast hint if small."""
    site_formats = read_table(spark, data_dir, "site_formats")
    return broadcast_if_small(
        build_extraction_rules(
            site_formats, read_table(spark, data_dir, "payload_keys")
        )
    )


def read_configured_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sites configured in ``data_dir``, with a broadcast hint if small."""
    return broadcast_if_small(
        get_configured_sites(read_table(spark, data_dir, "site_formats"))
    )


def _explode_site_formats(site_formats: DataFrame) -> DataFrame:
    site_ids = F.array_distinct(F.array_compact("site_ids"))
    return site_formats.select("log_format", F.explode(site_ids).alias("site_id"))
