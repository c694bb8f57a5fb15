"""Snapshot exports for downstream teams and tools. Each run overwrites the previous output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.plans.products import build_product_events
from shoptrail.schemas import ACTIVITY_COLUMNS, TARGET_COLUMNS
from shoptrail.sinks.files import overwrite_csv, overwrite_parquet


def snapshot_product_events(
    logs: DataFrame, rules: DataFrame, path: str, files: int | None = None
) -> None:
    """Write one row per product event in ``logs`` as Parquet; ``files=1`` produces a single file."""
    overwrite_parquet(build_product_events(logs, rules), path, files)


def export_activity_csv(
    activity: DataFrame, path: str, files: int | None = None
) -> None:
    """Write the activity table as CSV with uppercase column names.

    Each task writes its own part file. ``files=1`` produces the single file that spreadsheet and
    bulk-import tools expect.
    """
    overwrite_csv(activity.select(*ACTIVITY_COLUMNS).toDF(*TARGET_COLUMNS), path, files)
