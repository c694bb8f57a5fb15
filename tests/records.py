"""Factory functions for synthetic test records."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from shoptrail.operators.rules import STANDARD_PAYLOAD_KEYS
from shoptrail.schemas import PAYLOAD_KEY_SCHEMA
from shoptrail.sources.tables import table_from_rows

SITE_LISTS = {"default": [1], "type1": [-2], "type2": [3], "type3": [4]}


def make_log(
    site: str | None, logtype: str | None, payload: Any = None, **fields: Any
) -> dict[str, Any]:
    """Build a log record, serializing the payload to JSON unless it is a string or ``None``."""
    return {
        "maid": "device",
        "info": {"siteseq": site},
        "userid": "ann",
        "timestamp": "2019-06-01T01:00:00Z",
        "logtype": logtype,
        "custom": (
            payload
            if payload is None or isinstance(payload, str)
            else json.dumps(payload)
        ),
        "yyyymm": 201906,
        **fields,
    }


def make_view_log(code: str, **fields: Any) -> dict[str, Any]:
    """Build an item-view log record for site 1."""
    return make_log("1", "view", {"rb:itemId": code, "rb:itemName": "name"}, **fields)


def make_category_row(shop: str, code: str, **fields: Any) -> dict[str, Any]:
    """Build a row of the category table."""
    return {"shopping_id": shop, "item_code": code, **fields}


def make_event(
    user: str | None,
    log_type: str,
    code: str | None,
    event_datetime: str,
    **fields: Any,
) -> dict[str, Any]:
    """Build an activity row for shop 1; ``event_datetime`` is a space-separated date and time."""
    date, time = event_datetime.split(" ")
    time_fields = {"transaction_date": date, "transaction_time": time}
    return {
        "shopping_id": "1",
        "user_id": user,
        "log_type": log_type,
        "item_code": code,
        **time_fields,
        **fields,
    }


def make_standard_keys_df(spark: SparkSession) -> DataFrame:
    """Return the built-in payload keys as a DataFrame."""
    return table_from_rows(spark, STANDARD_PAYLOAD_KEYS, PAYLOAD_KEY_SCHEMA)
