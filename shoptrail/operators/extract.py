"""Extract product codes and names from raw log rows.

All formats are handled in a single scan: each log row is joined to its rule, and the rule's keys
are looked up in the payload, which is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shoptrail.functions.identifiers import site_id
from shoptrail.functions.nulls import all_not_null
from shoptrail.functions.payload import (
    evaluate_once,
    parse_payload,
    get_payload_value,
    with_payload_values,
)
from shoptrail.functions.product_lists import last_path_segment, split_product_list
from shoptrail.functions.times import format_date, parse_log_seconds, format_time


def annotate_logs(logs: DataFrame) -> DataFrame:
    """Add the raw ``siteseq``, the numeric ``site_id`` and the event time as ``second``.

    Spark prunes any of these columns that a job does not use.
    """
    siteseq = F.col("info.siteseq")
    return logs.withColumns(
        {
            "siteseq": siteseq,
            "site_id": site_id(siteseq),
            "second": parse_log_seconds(F.col("timestamp")),
        }
    )


def with_date_and_time(df: DataFrame) -> DataFrame:
    """Add ``transaction_date`` and ``transaction_time`` as strings formatted from ``second``."""
    second = F.col("second")
    return df.withColumns(
        {
            "transaction_date": format_date(second),
            "transaction_time": format_time(second),
        }
    )


def apply_rules(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each log row to the rules for its site and event type, dropping rows with no matching rule."""
    return _join_rules(logs, rules, _collect_distinct_settings(rules, "logtype"))


def select_products(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Join logs as in ``apply_rules`` and add the raw ``productCode`` and ``productName``, each a scalar or JSON list."""
    settings = _collect_distinct_settings(rules, "logtype", "code_key", "name_key")
    return with_payload_values(
        _join_rules(logs, rules, settings),
        F.col("custom"),
        {
            key
            for row in settings
            for key in (row.code_key, row.name_key)
            if key is not None
        },
        productCode=F.col("code_key"),
        productName=F.col("name_key"),
    ).withColumn("productCode", parse_product_code(F.col("productCode")))


def explode_products(products: DataFrame) -> DataFrame:
    """Explode the lists from ``select_products`` into one row per product, pairing codes and names by position.

    The shorter list is padded with nulls. If either list is missing, the row is kept with both columns null.
    """
    codes = split_product_list(F.col("productCode")).alias("productCode")
    names = split_product_list(F.col("productName")).alias("productName")
    other_columns = [
        name for name in products.columns if name not in ("productCode", "productName")
    ]
    return products.select(*other_columns, F.inline_outer(F.arrays_zip(codes, names)))


def extract_product_codes() -> Column:
    """Return the non-null codes ``explode_products`` would produce for a row, without the cost of cleaning names."""
    code = F.col("productCode")
    return F.when(
        all_not_null("productCode", "productName"), split_product_list(code)
    ).otherwise(F.array())


def parse_product_code(value: Column) -> Column:
    """Extract the product code from the payload value stored under the rule's code key."""
    return F.when(F.col("code_in_url"), last_path_segment(value)).otherwise(value)


def filter_matching_rules(raw_payload: Column, rules: Column) -> Column:
    """Filter an array of rules to those whose code key and name key both have non-null values in the payload."""

    def matches_rule(payload: Column, rule: Column) -> Column:
        return (
            get_payload_value(payload, rule["code_key"]).isNotNull()
            & get_payload_value(payload, rule["name_key"]).isNotNull()
        )

    return evaluate_once(
        parse_payload(raw_payload),
        lambda payload: F.filter(rules, lambda rule: matches_rule(payload, rule)),
    )


def _collect_distinct_settings(rules: DataFrame, *columns: str) -> list[Row]:
    """Collect the distinct values of ``columns``: at most one row per format and event type, regardless of site count."""
    return rules.select(*columns).coalesce(1).distinct().collect()


def _join_rules(logs: DataFrame, rules: DataFrame, settings: list[Row]) -> DataFrame:
    # The join implies this filter, but only literal predicates are pushed down to the scan.
    filtered_logs = logs.filter(
        F.col("logtype").isin(sorted({row.logtype for row in settings} - {None}))
    )
    return annotate_logs(filtered_logs).join(rules, ["site_id", "logtype"])
