"""Data quality checks for payload contents and how well the extraction rules match them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.payload import (
    parse_type_skeleton,
    parse_payload,
    get_payload_value,
)
from shoptrail.functions.product_lists import (
    drop_inner_commas,
    has_inner_commas,
    split_product_list,
)
from shoptrail.functions.times import seconds_to_date
from shoptrail.operators.extract import (
    annotate_logs,
    filter_matching_rules,
    select_products,
)
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.operators.rules import group_rules_by_keys
from shoptrail.schemas import ITEM_EVENT_TYPES

# Days with fewer rows are too small a sample to detect format drift for a site.
MIN_ROWS_FOR_DRIFT = 5


def measure_cleaning_errors(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Count, per format, site and event type, how often the load's list cleaning drops or corrupts product data.

    Codes are *lost* when the name is missing, values are *altered* when a comma is removed, and
    lists are *unequal* when the code and name lists differ in length.
    """
    code = F.col("productCode")
    name = F.col("productName")
    return (
        select_products(logs, rules)
        .groupBy("log_format", "siteseq", "logtype")
        .agg(
            F.count("*").alias("selected_rows"),
            F.count_if(code.isNotNull() & name.isNull()).alias("codes_lost"),
            F.count_if(has_inner_commas(code)).alias("codes_altered"),
            F.count_if(has_inner_commas(name)).alias("names_altered"),
            F.count_if(_count_separators(code) != _count_separators(name)).alias(
                "unequal_lists"
            ),
        )
    )


def list_altered_values(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """List the codes and names that ``measure_cleaning_errors`` counts as altered, before and after comma removal.

    ``cleaned`` holds the comma-separated values that the load passes downstream.
    """
    raw_value = F.col("sent")
    unpivoted_fields = F.stack(
        F.lit(2), F.lit("code"), "productCode", F.lit("name"), "productName"
    ).alias("field", "sent")
    cleaned_value = F.array_join(split_product_list(raw_value), ",").alias("cleaned")
    return (
        select_products(logs, rules)
        .select("siteseq", unpivoted_fields)
        .filter(has_inner_commas(raw_value))
        .groupBy("siteseq", "field", raw_value)
        .agg(cleaned_value, F.count("*").alias("selected_rows"))
    )


def profile_payload_keys(logs: DataFrame) -> DataFrame:
    """Profile the top-level payload keys per site and event type, with row counts by JSON value type."""
    raw_payload = F.col("custom")
    type_skeleton = F.col("outline")
    skeletons_df = logs.select(
        "info.siteseq",
        "logtype",
        F.when(
            parse_payload(raw_payload).isNotNull(), parse_type_skeleton(raw_payload)
        ).alias("outline"),
    )
    entries = F.transform(
        F.array_distinct(F.map_keys(type_skeleton)),
        lambda key: F.struct(
            key.alias("payload_key"),
            get_payload_value(type_skeleton, key).alias("shape"),
        ),
    )
    value_skeleton = F.col("shape")
    return (
        skeletons_df.select("siteseq", "logtype", F.inline(entries))
        .groupBy("siteseq", "logtype", "payload_key")
        .agg(
            F.count("*").alias("key_rows"),
            F.count_if(value_skeleton == "").alias("string_rows"),
            F.count_if(value_skeleton.startswith("[")).alias("array_rows"),
            F.count_if(value_skeleton.isNull()).alias("null_rows"),
        )
    )


def detect_format_drift(
    logs: DataFrame, sites: DataFrame, rules: DataFrame
) -> DataFrame:
    """Count, per configured site and day, the product events that match one of the site's formats.

    A day with at least ``MIN_ROWS_FOR_DRIFT`` rows is flagged as ``drifted`` when fewer than half match:
    the site has probably changed its tracker.
    """
    events = (
        _filter_item_events(logs)
        .filter(F.col("second").isNotNull())
        .join(sites, "site_id", "left_semi")
    )
    log_rows = F.col("log_rows")
    return (
        _with_matching_formats(events, rules, ["site_id", "logtype"])
        .groupBy("site_id", seconds_to_date(F.col("second")).alias("event_date"))
        .agg(
            F.count("*").alias("log_rows"),
            F.count_if(F.size("fitting_formats") > 0).alias("fitting_rows"),
        )
        .withColumn(
            "drifted",
            (log_rows >= MIN_ROWS_FOR_DRIFT) & (2 * F.col("fitting_rows") < log_rows),
        )
    )


def suggest_formats(
    logs: DataFrame, sites: DataFrame, payload_keys: DataFrame
) -> DataFrame:
    """For each unconfigured site that sends product events, return the format that matches the most events."""
    events = (
        _filter_item_events(logs)
        .filter(F.col("site_id").isNotNull())
        .join(sites, "site_id", "left_anti")
    )
    # Also count every row under a null format, which gives the site's total in the same pass.
    formats_with_total = F.array_append("fitting_formats", F.lit(None).cast("string"))
    log_format = F.col("log_format")
    row_count = F.col("count")
    return (
        _with_matching_formats(events, payload_keys, ["logtype"])
        .select("site_id", F.explode(formats_with_total).alias("log_format"))
        .groupBy("site_id", "log_format")
        .count()
        .groupBy("site_id")
        .agg(
            F.max(row_count).alias("log_rows"),
            F.min_by(
                log_format,
                F.when(log_format.isNotNull(), F.struct(-row_count, log_format)),
            ).alias("best_format"),
            F.max(F.when(log_format.isNotNull(), row_count).otherwise(0)).alias(
                "fitting_rows"
            ),
        )
    )


def _filter_item_events(logs: DataFrame) -> DataFrame:
    return annotate_logs(logs.filter(F.col("logtype").isin(*ITEM_EVENT_TYPES)))


def _with_matching_formats(
    events: DataFrame, rules: DataFrame, keys: list[str]
) -> DataFrame:
    """Join the rules on ``keys`` and add ``fitting_formats``: the formats whose rule matches the row's payload."""
    candidate_rules = broadcast_if_small(group_rules_by_keys(rules, keys, "rules"))
    matching_formats = filter_matching_rules(F.col("custom"), F.col("rules"))[
        "log_format"
    ]
    return events.join(candidate_rules, keys, "left").withColumn(
        "fitting_formats", F.coalesce(matching_formats, F.array())
    )


def _count_separators(text: Column) -> Column:
    return F.regexp_count(drop_inner_commas(text), F.lit(","))
