"""Readers for Parquet and CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoptrail.schemas import LOG_RECORD_SCHEMA, LOG_SCHEMA, MONTH, require_schema

# RFC 4180 quoting with no whitespace trimming. Null is an empty field and an empty string is "".
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    # The default is the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# ``from_csv`` treats this character as a line separator regardless of the options.
_PARSER_LINE_END = "\uffff"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, directory or glob with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet with the inferred schema and validate that it contains the fields of ``schema``."""
    df = spark.read.parquet(path)
    require_schema(df.schema, schema, path)
    return df


def read_logs(spark: SparkSession, path: str, month: int | None = None) -> DataFrame:
    """Read raw logs from a Parquet path or glob, optionally for one month. Fails on a schema mismatch."""
    return filter_logs_by_month(
        read_validated_parquet(spark, path, LOG_RECORD_SCHEMA), month
    )


def filter_logs_by_month(logs: DataFrame, month: int | None) -> DataFrame:
    """Filter logs to one ``yyyymm`` partition, pruning the others. Return all logs if ``month`` is ``None``."""
    if month is None:
        return logs
    require_schema(logs.schema, LOG_SCHEMA, "logs")
    return logs.filter(F.col(MONTH) == month)


def list_log_months(logs: DataFrame) -> list[int]:
    """Return the month partition values of the logs in ascending order."""
    require_schema(logs.schema, LOG_SCHEMA, "logs")
    return sorted(month for (month,) in logs.select(MONTH).distinct().collect())


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``shoptrail.sinks.files.overwrite_csv``, preserving every value exactly.

    Large files are read in parallel even if values contain line breaks. Row order is not guaranteed.
    """
    # Spark reads a field that equals nullValue as null, and by default that includes "".
    options = {**CSV_OPTIONS, "header": "false", "nullValue": uuid.uuid4().hex}
    line_end = F.lit(_PARSER_LINE_END)
    placeholder = F.lit(f"<{uuid.uuid4().hex}>")
    parsed = F.from_csv(
        F.replace("text", line_end, placeholder), schema.toDDL(), options
    )

    def unescape_field(field: StructField) -> Column:
        value = F.col("row")[field.name]
        return (
            F.replace(value, placeholder, line_end)
            if field.dataType == StringType()
            else value
        ).alias(field.name)

    return (
        _read_csv_records(spark, path)
        .select(parsed.alias("row"))
        .select(*map(unescape_field, schema))
    )


def _read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw ``text`` of every CSV record, excluding headers.

    Spark's ``multiLine`` reader assigns a whole file to one task, so the files are read as plain lines.
    A line with an odd number of quotes starts a multiline record, and the next such line ends it.
    A running count of these lines is computed within each split and offset by the preceding splits' total.
    """
    lines, num_tasks = _read_numbered_lines(spark, path)
    lines = lines.withColumn(
        "odd",
        (F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"')))) % 2,
    )
    split_offset = F.sum("odd").over(
        Window.partitionBy("file").orderBy("split")
    ) - F.col("odd")
    splits = (
        lines.groupBy("file", "split")
        .agg(F.sum("odd").alias("odd"), F.min("line").alias("first_line"))
        .select("file", "split", "first_line", split_offset.alias("earlier"))
    )
    split_window = (
        Window.partitionBy("task", "file", "split")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    annotated_lines = (
        lines.repartitionById(max(num_tasks, 1), "task")
        .withColumn("before", F.sum("odd").over(split_window) - F.col("odd"))
        .join(F.broadcast(splits), ["file", "split"])
        .withColumn("before", F.col("earlier") + F.col("before"))
        .withColumn(
            "is_header", (F.col("split") == 0) & (F.col("line") == F.col("first_line"))
        )
    )
    is_single_line = (F.col("odd") == 0) & (F.col("before") % 2 == 0)
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", "text")))
    multiline_records = (
        annotated_lines.filter(~is_single_line)
        .groupBy("file", F.expr("before div 2"))
        .agg(
            F.array_join(sorted_lines["text"], "\n").alias("text"),
            F.bool_or("is_header").alias("is_header"),
        )
    )
    records = (
        annotated_lines.filter(is_single_line)
        .select("text", "is_header")
        .union(multiline_records.select("text", "is_header"))
    )
    return records.filter(~F.col("is_header") & (F.col("text") != "")).select("text")


def _read_numbered_lines(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Return each line's ``text``, ``file``, ``split``, ``task`` and increasing ``line`` ID, plus the task count."""
    scan = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("text"),
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.spark_partition_id().alias("task"),
        F.monotonically_increasing_id().alias("line"),
    )
    # Convert to an RDD to pin the input splits. A scan replans them on each pass from the current core count.
    pinned_rdd = scan._jdf.rdd()
    return (
        DataFrame(
            spark._jsparkSession.createDataFrame(pinned_rdd, scan._jdf.schema()), spark
        ),
        pinned_rdd.getNumPartitions(),
    )
