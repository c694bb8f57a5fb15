"""Table access for a data directory, which holds one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.sources.files import read_parquet

TABLE_SCHEMAS = {
    "shop_logs": schemas.LOG_SCHEMA,
    "item_categories": schemas.CATEGORY_SCHEMA,
    "category_updates": schemas.CATEGORY_UPDATE_SCHEMA,
    "activity_history": schemas.ACTIVITY_SCHEMA,
    "site_formats": schemas.SITE_FORMAT_SCHEMA,
    "payload_keys": schemas.PAYLOAD_KEY_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def table_from_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few config rows. Using Arrow avoids Python workers on the executors."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else table_from_rows(spark, [], schema)
    )
