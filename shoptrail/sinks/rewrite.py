"""Recoverable overwrite of a Parquet table with data derived from that table.

Spark cannot overwrite a path that it is reading, and an overwrite that fails midway has already
deleted the old files. The new rows are therefore staged first, and a marker file next to the table
records the staging path until the overwrite completes. ``open_for_rewrite`` completes any
interrupted rewrite.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.schemas import require_same_columns
from shoptrail.sinks.files import overwrite_parquet
from shoptrail.sources import filesystem
from shoptrail.sources.workspace import folder_kept_on_failure, write_and_reload

_PENDING_MARKER_SUFFIX = ".pending"

log = logging.getLogger(__name__)


def open_for_rewrite(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Complete any interrupted rewrite and read the table, which must have exactly the columns of ``schema``."""
    marker_path = _pending_marker_path(path)
    marker_text = (
        filesystem.read_text(spark, marker_path)
        if filesystem.exists(spark, marker_path)
        else ""
    )
    if marker_text:
        rewrite = json.loads(marker_text)
        log.warning(
            "finishing the interrupted rewrite of %s from %s", path, rewrite["staged"]
        )
        _publish(spark, rewrite, path)
    table = spark.read.parquet(path)
    require_same_columns(table.schema, schema, path)
    return table


def rewrite_parquet(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    files: int | None = None,
    by_products: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Overwrite ``path`` with the given ``columns`` of ``rows``, and return the staged ``rows``.

    ``by_products`` maps new output paths to side outputs, which are written if and only if the table is.
    """
    spark = rows.sparkSession
    with folder_kept_on_failure(spark, "rewrite") as folder:
        rewrite = {
            "staged": f"{folder}/table",
            "columns": list(columns),
            "files": files,
            "by_products": {},
        }
        staged_df = write_and_reload(rows, rewrite["staged"])
        for index, (target, side_output) in enumerate((by_products or {}).items()):
            write_and_reload(side_output, f"{folder}/{index}")
            rewrite["by_products"][target] = f"{folder}/{index}"
        filesystem.write_text(spark, _pending_marker_path(path), json.dumps(rewrite))
        _publish(spark, rewrite, path)
    return staged_df


def list_rewritable_names(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's non-hidden entries, plus those for which an interrupted rewrite left only a marker."""
    names = set()
    for name in filesystem.list_names(spark, folder):
        if not name.startswith("."):
            names.add(name)
        elif name.endswith(_PENDING_MARKER_SUFFIX) and filesystem.read_text(
            spark, f"{folder}/{name}"
        ):
            names.add(name[1:].removesuffix(_PENDING_MARKER_SUFFIX))
    return sorted(names)


def _publish(spark: SparkSession, rewrite: dict, path: str) -> None:
    for target, staged_path in rewrite.get("by_products", {}).items():
        overwrite_parquet(spark.read.parquet(staged_path), target)
    overwrite_parquet(
        spark.read.parquet(rewrite["staged"]).select(rewrite["columns"]),
        path,
        rewrite["files"],
    )
    filesystem.write_text(spark, _pending_marker_path(path), "")


def _pending_marker_path(path: str) -> str:
    # The leading dot hides the marker from readers when ``path`` is a month partition of a table.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}.{name}{_PENDING_MARKER_SUFFIX}"
