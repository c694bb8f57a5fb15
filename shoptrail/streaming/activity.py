"""Streaming version of the activity load, which ingests log files as they arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptrail.plans.activity import categorise, item_mentions
from shoptrail.sinks.merge import activity_folder
from shoptrail.streaming.runner import start_foreach_batch


def start_activity_load(
    logs: DataFrame,
    rules: DataFrame,
    read_categories: Callable[[], DataFrame],
    target_path: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each activity row of the ``logs`` stream to the Parquet table at ``target_path`` exactly once.

    Each micro-batch inserts only rows that are missing from the target. This deduplicates logs
    redelivered weeks later, batches retried after a failure, and rows already written by a batch load.
    Categories are reloaded for each micro-batch, so changes take effect without a restart.
    """
    table = activity_folder(logs.sparkSession, target_path)

    def load_batch(mentions: DataFrame, _: int) -> None:
        table.append_missing(categorise(mentions.distinct(), read_categories()))

    return start_foreach_batch(
        item_mentions(logs, rules), load_batch, checkpoint_path, interval
    )
