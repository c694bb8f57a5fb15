"""Schemas and column lists of the tables that the jobs read and write."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOGIN = "login"
VIEW = "view"
CART = "cart"
PURCHASE = "purchase"
ITEM_EVENT_TYPES = (VIEW, CART, PURCHASE)
EVENT_TYPES = (LOGIN, *ITEM_EVENT_TYPES)

MONTH = "yyyymm"
ITEM_KEY = ("shopping_id", "item_code")
USER_KEY = ("shopping_id", "user_id")
USER_ITEM_KEY = (*USER_KEY, "item_code")
DEVICE_KEY = ("siteseq", "maid")

SHOP_CATEGORY_PATH = ("cat1", "cat2", "cat3", "cat4")
COMMON_CATEGORY_PATH = ("intg_cat1", "intg_cat2", "intg_cat3", "intg_cat4")
ITEM_ATTRIBUTE_COLUMNS = (
    "intg_id",
    "item_name",
    *SHOP_CATEGORY_PATH,
    *COMMON_CATEGORY_PATH,
)
CATEGORY_COLUMNS = (*ITEM_KEY, *ITEM_ATTRIBUTE_COLUMNS)

ACTION_COLUMNS = (
    "user_id",
    "shopping_id",
    "transaction_date",
    "transaction_time",
    "log_type",
)
EVENT_COLUMNS = (*ACTION_COLUMNS, "item_code")
ACTIVITY_COLUMNS = (
    *ACTION_COLUMNS,
    "intg_id",
    "item_code",
    "item_name",
    *SHOP_CATEGORY_PATH,
    *COMMON_CATEGORY_PATH,
)
TARGET_COLUMNS = tuple(name.upper() for name in ACTIVITY_COLUMNS)


def _string_fields(names: Iterable[str]) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


# The month is a partition column: it is stored in the directory name, not in the data files.
LOG_RECORD_SCHEMA = StructType(
    [
        StructField("maid", StringType()),
        StructField("info", StructType(_string_fields(["siteseq"]))),
        *_string_fields(["userid", "custid", "timestamp", "logtype", "custom"]),
    ]
)
LOG_SCHEMA = StructType([*LOG_RECORD_SCHEMA, StructField(MONTH, IntegerType())])
FLAT_LOG_COLUMNS = (
    "maid",
    "info.siteseq",
    "userid",
    "custid",
    "timestamp",
    "logtype",
    "custom",
    MONTH,
)

CATEGORY_SCHEMA = StructType(_string_fields(CATEGORY_COLUMNS))
CATEGORY_UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("updated_at", TimestampNTZType()),
        StructField("is_deleted", BooleanType()),
        *CATEGORY_SCHEMA,
    ]
)

ACTIVITY_SCHEMA = StructType(_string_fields(ACTIVITY_COLUMNS))
TARGET_SCHEMA = StructType(_string_fields(TARGET_COLUMNS))
MONTHLY_TARGET_SCHEMA = StructType([*TARGET_SCHEMA, StructField(MONTH, IntegerType())])

SITE_FORMAT_SCHEMA = StructType(
    [
        StructField("log_format", StringType()),
        StructField("site_ids", ArrayType(LongType())),
    ]
)
PAYLOAD_KEY_SCHEMA = StructType(
    [
        *_string_fields(["log_format", "logtype", "code_key", "name_key"]),
        StructField("code_in_url", BooleanType()),
    ]
)


class SchemaError(ValueError):
    """Raised when a table does not have the columns, types or partition layout that a job requires."""


def require_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise ``SchemaError`` unless ``actual`` has every expected field. Extra fields are allowed."""
    mismatches = list(_find_schema_mismatches(actual, expected, prefix=""))
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")


def require_same_columns(actual: StructType, expected: StructType, table: str) -> None:
    """Like ``require_schema``, but also reject extra columns. Column order and case are ignored."""
    require_schema(actual, expected, table)
    expected_names = {name.lower() for name in expected.names}
    extra_columns = [
        name for name in actual.names if name.lower() not in expected_names
    ]
    if extra_columns:
        raise SchemaError(f"{table}: unexpected columns {', '.join(extra_columns)}")


def _find_schema_mismatches(
    actual: StructType, expected: StructType, prefix: str
) -> Iterator[str]:
    actual_types = {field.name.lower(): field.dataType for field in actual}
    for field in expected:
        name = prefix + field.name
        actual_type = actual_types.get(field.name.lower())
        if actual_type is None:
            yield f"{name} is missing"
        elif isinstance(actual_type, StructType) and isinstance(
            field.dataType, StructType
        ):
            yield from _find_schema_mismatches(
                actual_type, field.dataType, prefix=f"{name}."
            )
        elif actual_type.simpleString() != field.dataType.simpleString():
            yield f"{name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
