"""Revenue and search keyword reports built from raw log payloads."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.identifiers import fingerprint
from shoptrail.functions.nulls import all_not_null
from shoptrail.functions.payload import (
    evaluate_once,
    parse_type_skeleton,
    parse_payload,
    get_payload_value,
)
from shoptrail.functions.times import DAY, seconds_to_date
from shoptrail.operators.extract import annotate_logs
from shoptrail.operators.joins import skew_join
from shoptrail.operators.timeline import SESSION_GAP, assign_overlapping_slices
from shoptrail.schemas import CART, DEVICE_KEY, PURCHASE, VIEW
from shoptrail.sources.workspace import materialize

SEARCH = "search"

_OUTCOME_EVENT_TYPES = {"viewed": VIEW, "carted": CART, "bought": PURCHASE}
_PRICES_PATTERN = r"\A(?:\d{1,12}|\[\d{1,12}(?:,\d{1,12})*+\])\z"


def compute_daily_revenue(logs: DataFrame) -> DataFrame:
    """Compute orders, priced orders and revenue per site, local date and payment method.

    An order is a deduplicated purchase log. It counts as priced if its ``price`` is a non-negative
    integer of up to twelve digits, or a list of such integers. Payloads are parsed before the shuffle.
    """
    custom = F.col("custom")
    checkout = F.col("checkout")
    # The parser would normalize -0 to 0, which would then pass as a valid price.
    skeleton = F.when(
        F.col("payload").isNotNull(),
        parse_type_skeleton(F.replace(custom, F.lit("-0"), F.lit("-1"))),
    )
    prices = evaluate_once(
        get_payload_value(F.col("outline"), F.lit("price")),
        lambda text: F.when(text.rlike(_PRICES_PATTERN), text),
    )
    amounts = F.regexp_extract_all(prices, F.lit(r"\d+"), 0).cast("array<long>")
    is_object = get_payload_value(F.col("outline"), F.lit("checkout")).startswith("{")
    return (
        annotate_logs(logs.filter(F.col("logtype") == PURCHASE))
        .filter(all_not_null("site_id"))
        .withColumn("payload", parse_payload(custom))
        .withColumn("outline", skeleton)
        .withColumn(
            "checkout",
            F.when(is_object, get_payload_value(F.col("payload"), F.lit("checkout"))),
        )
        .select(
            "site_id",
            seconds_to_date(F.col("second")).alias("order_date"),
            _get_json_string(checkout, "pay").alias("pay_method"),
            F.aggregate(
                amounts, F.lit(0).cast("long"), lambda total, amount: total + amount
            ).alias("total"),
            fingerprint("maid", "userid", "timestamp", "custom"),
        )
        .distinct()
        .groupBy("site_id", "order_date", "pay_method")
        .agg(
            F.count("*").alias("orders"),
            F.count("total").alias("priced_orders"),
            F.coalesce(F.sum("total"), F.lit(0)).alias("revenue"),
        )
    )


def compute_keyword_outcomes(
    logs: DataFrame, attribution_window: int = SESSION_GAP
) -> DataFrame:
    """Count searches, devices and searches that led to a view, cart or purchase, per site and keyword.

    An event is attributed to a search if it occurs on the same device and site within
    ``attribution_window`` seconds and before the next search. Keywords are normalized by trimming
    spaces and lowercasing ASCII letters.
    """
    second = F.col("second")
    logtype = F.col("logtype")
    events = annotate_logs(logs).filter(
        (F.col("maid") != "") & (F.col("siteseq") != "") & second.isNotNull()
    )
    trimmed_keyword = F.trim(_get_json_string(F.col("custom"), "keyword"))
    # Drop empty keywords with explode, because a row filter would make Spark parse the payload again.
    keyword = F.explode(
        F.filter(F.array(trimmed_keyword), lambda text: text != "")
    ).alias("keyword")
    searches = materialize(
        events.filter(logtype == SEARCH)
        .select(*DEVICE_KEY, second, keyword)
        .withColumn(
            "keyword",
            F.translate("keyword", string.ascii_uppercase, string.ascii_lowercase),
        )
        .distinct(),
        "searches",
    )
    timeline = (
        events.filter(logtype.isin(*_OUTCOME_EVENT_TYPES.values()))
        .select(*DEVICE_KEY, second, logtype)
        .union(searches.select(*DEVICE_KEY, second, F.lit(SEARCH)))
        .distinct()
    )
    return (
        skew_join(
            searches,
            _find_search_outcomes(timeline, attribution_window),
            [*DEVICE_KEY, "second"],
        )
        .groupBy("siteseq", "keyword")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("maid").alias("devices"),
            *(F.count_if(name).alias(name) for name in _OUTCOME_EVENT_TYPES),
        )
    )


def _find_search_outcomes(timeline: DataFrame, attribution_window: int) -> DataFrame:
    """Flag the outcomes of each search time. Timestamps are negated so that a running window looks ahead."""
    second = F.col("second")
    logtype = F.col("logtype")
    lookahead = Window.partitionBy(*DEVICE_KEY, "slice").orderBy(second)
    next_search = F.max(F.when(logtype == SEARCH, second)).over(
        lookahead.rangeBetween(Window.unboundedPreceding, -1)
    )
    cutoff = F.greatest(second - attribution_window, next_search + 1)
    outcomes = {
        name: F.max(F.when(logtype == event_type, second)).over(lookahead) >= cutoff
        for name, event_type in _OUTCOME_EVENT_TYPES.items()
    }
    return (
        assign_overlapping_slices(
            timeline.withColumn("second", -second),
            reach=attribution_window,
            length=max(attribution_window, DAY),
        )
        .withColumns(outcomes)
        .filter(F.col("is_own") & (logtype == SEARCH))
        .select(*DEVICE_KEY, (-second).alias("second"), *outcomes)
    )


def _get_json_string(text: Column, key: str) -> Column:
    """Return the value of ``key`` in a JSON object if it is a string, otherwise null."""
    return F.when(
        get_payload_value(parse_type_skeleton(text), F.lit(key)) == "",
        get_payload_value(parse_payload(text), F.lit(key)),
    )
