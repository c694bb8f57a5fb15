"""A merge-on-read Parquet table that supports upserts from micro-batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.times import DAY, period_index
from shoptrail.operators.pruning import ANY_DAY, Days
from shoptrail.operators.ranking import first_per_group
from shoptrail.sinks.files import overwrite_parquet
from shoptrail.sources import filesystem
from shoptrail.sources.tables import read_folders

DELETED_COLUMN = "is_deleted"

_CHANGES = "{:012d}-changes"
_SNAPSHOT = "{:012d}-snapshot"
_MARKERS = "_committed"
_PERIODS, _DAYS_PER_PERIOD = "periods", 10


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as a changelog of micro-batches.

    Each batch writes only its changed rows to a folder named after its batch ID, followed by a commit
    marker. Readers take the latest row per key from the committed folders. A retried batch overwrites
    its own folder, which makes updates exactly-once. Every ``snapshot_every``-th batch writes a full
    snapshot instead; folders older than a snapshot are no longer read and can be expired.

    ``span`` names the two key columns that hold a row's start and end time in seconds. When it is set,
    snapshots are partitioned by the ten-day periods of these times, so reads can prune partitions by day.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 50
    span: tuple[str, str] | None = None

    def read(self, before_batch: int | None = None, days: Days = ANY_DAY) -> DataFrame:
        """Read the current rows, or those preceding ``before_batch``, including at least all whose span overlaps ``days``."""
        if before_batch is None:
            commit_markers = filesystem.list_names(
                self.spark, f"{self.path}/{_MARKERS}"
            )
            before_batch = (
                int(commit_markers[-1].partition("-")[0]) + 1 if commit_markers else 0
            )
        return self._resolve(self._stored_rows(before_batch, days)).drop(
            DELETED_COLUMN, "batch_id"
        )

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. A row whose optional ``is_deleted`` column is true deletes its key."""
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, F.lit(False))
        batch_df = changes.withColumn("batch_id", F.lit(batch_id).cast("long"))
        folder_name = _CHANGES.format(batch_id)
        if (batch_id + 1) % self.snapshot_every:
            overwrite_parquet(batch_df, f"{self.path}/{folder_name}")
        else:
            folder_name = _SNAPSHOT.format(batch_id)
            self._write_snapshot(
                self._resolve(
                    self._stored_rows(batch_id, ANY_DAY).unionByName(batch_df)
                ),
                folder_name,
            )
        filesystem.write_text(self.spark, f"{self.path}/{_MARKERS}/{folder_name}")

    def _write_snapshot(self, df: DataFrame, snapshot_name: str) -> None:
        if self.span is None:
            overwrite_parquet(df, f"{self.path}/{snapshot_name}")
            return
        partition_value = F.concat_ws(
            "_",
            *(
                period_index(F.col(column), _DAYS_PER_PERIOD * DAY)
                for column in self.span
            ),
        )
        rebalanced_df = df.withColumn(_PERIODS, partition_value).hint(
            "rebalance", _PERIODS
        )
        sorted_df = rebalanced_df.sortWithinPartitions(_PERIODS, *self.span)
        sorted_df.write.mode("overwrite").partitionBy(_PERIODS).parquet(
            f"{self.path}/{snapshot_name}"
        )

    def _stored_rows(self, before_batch: int, days: Days) -> DataFrame:
        schema = StructType.fromDDL(
            f"{self.schema}, {DELETED_COLUMN} boolean, batch_id long"
        )
        folders = [
            f"{self.path}/{name}" for name in self._back_to_snapshot(before_batch, days)
        ]
        df = read_folders(self.spark, folders, schema)
        return (
            df
            if self.span is None
            else df.filter(days.may_overlap(*map(F.col, self.span)))
        )

    def _back_to_snapshot(self, before_batch: int, days: Days) -> Iterator[str]:
        """Yield folder names back to the latest snapshot. Spark batch IDs are consecutive, so batch folders need no listing."""
        for batch_id in reversed(range(before_batch)):
            if filesystem.exists(
                self.spark, f"{self.path}/{_MARKERS}/{_SNAPSHOT.format(batch_id)}"
            ):
                yield from self._snapshot_folders(_SNAPSHOT.format(batch_id), days)
                return
            yield _CHANGES.format(batch_id)

    def _snapshot_folders(self, snapshot_name: str, days: Days) -> Iterator[str]:
        partitions = [
            name
            for name in filesystem.list_names(
                self.spark, f"{self.path}/{snapshot_name}"
            )
            if "=" in name
        ]
        if not partitions:
            yield snapshot_name
        for partition in partitions:
            first_period, last_period = map(
                int, partition.removeprefix(f"{_PERIODS}=").split("_")
            )
            if days.listed is None or any(
                first_period <= day // _DAYS_PER_PERIOD <= last_period
                for day in days.listed
            ):
                yield f"{snapshot_name}/{partition}"

    def _resolve(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self.keys, [F.desc("batch_id")]).filter(
            ~F.col(DELETED_COLUMN)
        )
