"""Activity star schema: narrow facts plus user and item category (``filings``) dimensions with stable surrogate keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.identifiers import fingerprint
from shoptrail.operators.differences import rows_missing_from
from shoptrail.operators.joins import lookup_join_with_duplicates
from shoptrail.schemas import ACTIVITY_COLUMNS, ITEM_ATTRIBUTE_COLUMNS
from shoptrail.sinks.files import append_parquet
from shoptrail.sources import filesystem
from shoptrail.sources.tables import read_folders

_FACT_COLUMNS = ("shopping_id", "transaction_date", "transaction_time", "log_type")


@dataclass(frozen=True)
class _Dimension:
    """A dimension table of distinct combinations of shop and ``values``, excluding all-null ``values``."""

    table: str
    key: str
    values: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return ("shopping_id", *self.values)

    def is_present(self) -> Column:
        return F.coalesce(*self.values).isNotNull()

    def read(self, spark: SparkSession, base_path: str) -> DataFrame:
        return _read_or_empty(
            spark, f"{base_path}/{self.table}", [self.key], self.columns
        )

    def extend(self, activity: DataFrame, base_path: str) -> None:
        """Append new dimension rows with surrogate keys above the current maximum. Keys are not consecutive."""
        existing_df = self.read(activity.sparkSession, base_path)
        new_df = rows_missing_from(
            activity.filter(self.is_present()).select(*self.columns),
            existing_df.drop(self.key),
        )
        next_key = (existing_df.agg(F.max(self.key)).first()[0] or 0) + 1
        append_parquet(
            new_df.withColumn(self.key, F.monotonically_increasing_id() + next_key),
            f"{base_path}/{self.table}",
        )


_DIMENSIONS = (
    _Dimension("users", "user_key", ("user_id",)),
    _Dimension("filings", "filing_key", ("item_code", *ITEM_ATTRIBUTE_COLUMNS)),
)
_SURROGATE_KEYS = [dimension.key for dimension in _DIMENSIONS]


def append_to_star_schema(activity: DataFrame, base_path: str) -> None:
    """Append one fact per activity row, plus any missing dimension rows, to the star schema at ``base_path``.

    Existing surrogate keys never change. Facts are written last, so an interrupted run is safe to retry.
    The join key is a fingerprint, which avoids shuffling names and categories with the facts.
    """
    fingerprints = {
        dimension.table: F.when(dimension.is_present(), fingerprint(*dimension.columns))
        for dimension in _DIMENSIONS
    }
    facts_df = activity.select(
        *_FACT_COLUMNS,
        *(join_key.alias(name) for name, join_key in fingerprints.items()),
    )
    for dimension in _DIMENSIONS:
        dimension.extend(activity, base_path)
        dimension_df = dimension.read(activity.sparkSession, base_path)
        key_lookup_df = dimension_df.select(
            dimension.key, fingerprints[dimension.table].alias(dimension.table)
        )
        facts_df = lookup_join_with_duplicates(
            facts_df, key_lookup_df, [dimension.table], "left"
        ).drop(dimension.table)
    append_parquet(facts_df, f"{base_path}/facts")


def read_star_schema(spark: SparkSession, base_path: str) -> DataFrame:
    """Return one denormalized activity row per fact, with its nullable ``user_key`` and ``filing_key``."""
    df = _read_or_empty(spark, f"{base_path}/facts", _SURROGATE_KEYS, _FACT_COLUMNS)
    for dimension in _DIMENSIONS:
        df = lookup_join_with_duplicates(
            df,
            dimension.read(spark, base_path).drop("shopping_id"),
            [dimension.key],
            "left",
        )
    return df.select(*_SURROGATE_KEYS, *ACTIVITY_COLUMNS)


def _read_or_empty(
    spark: SparkSession,
    path: str,
    key_columns: list[str],
    string_columns: tuple[str, ...],
) -> DataFrame:
    schema = ", ".join(
        [
            *(f"{name} long" for name in key_columns),
            *(f"{name} string" for name in string_columns),
        ]
    )
    return read_folders(
        spark,
        [path] if filesystem.exists(spark, path) else [],
        StructType.fromDDL(schema),
    )
