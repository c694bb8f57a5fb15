"""Normalize raw logs from all site formats to a common schema, before the user ID fallback and category join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.payload import (
    parse_type_skeleton_if_needed,
    parse_payload,
    get_payload_elements,
)
from shoptrail.functions.times import with_milliseconds
from shoptrail.operators.extract import (
    annotate_logs,
    apply_rules,
    parse_product_code,
    explode_products,
    select_products,
    with_date_and_time,
)

_MATCHED_LOG_COLUMNS = (
    "log_format",
    "maid",
    "siteseq",
    "userid",
    "timestamp",
    "logtype",
)


def unify_formats(
    logs: DataFrame, rules: DataFrame, log_format: str | None = None
) -> DataFrame:
    """Return one row per log row and matching rule, with the raw product code and name from the payload.

    If ``log_format`` is given, only that format's rules apply.
    """
    if log_format is not None:
        rules = rules.filter(F.col("log_format") == log_format)
    return select_products(logs, rules).select(
        *_MATCHED_LOG_COLUMNS, "productCode", "productName"
    )


def localize_times(logs: DataFrame) -> DataFrame:
    """Return each log row's normalized timestamp, with its date and time at UTC+9 (null if unparseable)."""
    normalized = with_milliseconds(F.col("timestamp")).alias("normalized")
    localized = with_date_and_time(annotate_logs(logs))
    return localized.select(
        "maid",
        "siteseq",
        "timestamp",
        normalized,
        "transaction_date",
        "transaction_time",
    )


def build_product_events(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per product in each event, cleaning and splitting lists as the load does. Duplicates are kept."""
    events = with_date_and_time(select_products(logs, rules)).select(
        "maid",
        "siteseq",
        "userid",
        "transaction_date",
        "transaction_time",
        "logtype",
        "productCode",
        "productName",
    )
    return explode_products(events)


def build_strict_product_events(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per parsed JSON element of the product lists, with a 1-based ``item_position``.

    Commas and quotes inside values are preserved, codes without a name are kept, and empty lists produce no rows.
    """
    payload = F.col("payload")
    type_skeleton = F.col("outline")
    products = F.arrays_zip(
        get_payload_elements(payload, type_skeleton, F.col("code_key")).alias("code"),
        get_payload_elements(payload, type_skeleton, F.col("name_key")).alias("name"),
    )
    return (
        apply_rules(logs, rules)
        .withColumn("payload", parse_payload(F.col("custom")))
        .withColumn("outline", parse_type_skeleton_if_needed(F.col("custom"), payload))
        .select(
            *_MATCHED_LOG_COLUMNS,
            "code_in_url",
            F.posexplode(products).alias("offset", "product"),
        )
        .select(
            *_MATCHED_LOG_COLUMNS,
            (F.col("offset") + 1).alias("item_position"),
            parse_product_code(F.col("product.code")).alias("productCode"),
            F.col("product.name").alias("productName"),
        )
    )
