"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BatchHandler = Callable[[DataFrame, int], None]


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder or glob, reading at most ``max_files_per_trigger`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_foreach_batch(
    df: DataFrame, handler: BatchHandler, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``handler``.

    With a trigger ``interval`` such as ``"5 minutes"`` the query keeps running; otherwise it processes all
    available data and stops. Spark replays the last batch after a failure, so ``handler`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).foreachBatch(handler).start()
