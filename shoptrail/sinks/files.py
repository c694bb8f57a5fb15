"""Writers for Parquet and CSV directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.schemas import MONTH, SchemaError
from shoptrail.sources import filesystem
from shoptrail.sources.files import CSV_OPTIONS
from shoptrail.sources.workspace import temporary_folder


def append_parquet(df: DataFrame, path: str) -> None:
    """Append ``df`` to an unpartitioned Parquet table, leaving existing files untouched."""
    require_partition_layout(df.sparkSession, path, None)
    df.write.mode("append").parquet(path)


def overwrite_parquet(df: DataFrame, path: str, files: int | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet. ``files`` optionally sets the number of output files."""
    _repartition_if_requested(df, files).write.mode("overwrite").parquet(path)


def overwrite_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Overwrite ``path`` with UTF-8 CSV with a header. ``files`` optionally sets the number of output files.

    For single-file output, rows are still encoded in parallel without a shuffle. Only the final
    concatenation of the part files is serial.
    """
    if files != 1:
        _repartition_if_requested(df, files).write.mode("overwrite").options(
            **CSV_OPTIONS
        ).csv(path)
        return
    spark = df.sparkSession
    with temporary_folder(spark, "csv-parts") as parts_folder:
        df.write.mode("append").options(**{**CSV_OPTIONS, "header": "false"}).csv(
            parts_folder
        )
        overwrite_csv(df.limit(0), path)
        (output_file,) = _list_part_files(spark, path)
        filesystem.concatenate(
            spark,
            _list_part_files(spark, parts_folder),
            output_file,
            head=filesystem.read_text(spark, output_file),
        )


def overwrite_month_partitions(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by ``yyyymm``, overwriting only the partitions present in ``df``."""
    require_partition_layout(df.sparkSession, path, MONTH)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        MONTH
    ).parquet(path)


def overwrite_month_partition(df: DataFrame, path: str, month: int) -> None:
    """Overwrite one ``yyyymm`` partition. Unlike ``overwrite_month_partitions``, this can also empty it."""
    require_partition_layout(df.sparkSession, path, MONTH)
    overwrite_parquet(df, f"{path}/{MONTH}={month}")


def require_partition_layout(
    spark: SparkSession, path: str, partition_column: str | None
) -> None:
    """Raise ``SchemaError`` if the partitioning at ``path`` conflicts with ``partition_column``.

    ``None`` means unpartitioned. Spark would allow the write, and readers of the mixed layout would miss rows.
    """
    partition_count = filesystem.count_glob_matches(spark, f"{path}/[^.]*=*")
    if partition_column is None:
        if partition_count:
            raise SchemaError(
                f"{path} is filed in folders, so rows cannot be appended beside them"
            )
        return
    matching_count = filesystem.count_glob_matches(
        spark, f"{path}/{partition_column}=*"
    )
    if filesystem.has_data_files(spark, path) or partition_count > matching_count:
        raise SchemaError(f"{path} holds rows that are not filed by {partition_column}")


def _repartition_if_requested(df: DataFrame, files: int | None) -> DataFrame:
    # Use repartition because coalesce would also reduce the parallelism of the upstream stage.
    return df if files is None else df.repartition(files)


def _list_part_files(spark: SparkSession, folder: str) -> list[str]:
    return [
        f"{folder}/{name}"
        for name in filesystem.list_names(spark, folder)
        if name.startswith("part-")
    ]
