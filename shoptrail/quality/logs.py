"""Data quality checks for incoming logs: invalid rows, duplicate deliveries, late arrivals, user ID collisions and bots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.identifiers import (
    USER_ID_LENGTH,
    cut_user_id,
    fingerprint,
    full_user_id,
)
from shoptrail.functions.nulls import all_not_null
from shoptrail.functions.payload import parse_payload
from shoptrail.functions.times import (
    HOUR,
    MINUTE,
    seconds_to_date,
    seconds_to_timestamp,
)
from shoptrail.operators.extract import annotate_logs
from shoptrail.operators.timeline import assign_overlapping_slices
from shoptrail.schemas import (
    DEVICE_KEY,
    EVENT_TYPES,
    LOGIN,
    LOG_RECORD_SCHEMA,
    MONTH,
    require_schema,
)
from shoptrail.sources import filesystem
from shoptrail.sources.tables import read_folders

PASSED_FOLDER = "outcome=passed/reason=none"
QUARANTINE_FOLDER = "outcome=quarantined"


def validate_logs(logs: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check that would make the load drop the row or leave it incomplete.

    ``reason`` is null for valid rows. ``sites`` holds the distinct configured ``site_id`` values.
    """
    logtype = F.col("logtype")
    reason = (
        F.when(F.col("site_id").isNull(), "bad_site")
        .when(F.col("is_listed").isNull(), "unlisted_site")
        .when(logtype.isNull() | ~logtype.isin(*EVENT_TYPES), "other_logtype")
        .when(F.col("second").isNull(), "bad_time")
        .when(F.col("userid").isNull() & F.col("maid").isNull(), "no_user")
        .when(
            (logtype != LOGIN) & parse_payload(F.col("custom")).isNull(), "bad_payload"
        )
    )
    return (
        annotate_logs(logs)
        .join(sites.withColumn("is_listed", F.lit(True)), "site_id", "left")
        .select(*logs.columns, reason.alias("reason"))
    )


def quarantine_logs(
    logs: DataFrame, sites: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid and invalid log rows to separate subdirectories in a single pass, and return both DataFrames.

    ``PASSED_FOLDER`` holds the valid rows, unchanged. ``QUARANTINE_FOLDER`` holds the rest, partitioned by
    ``reason``. A subdirectory is created only if it has rows. The write fails if ``output_dir`` already exists.
    """
    require_schema(logs.schema, LOG_RECORD_SCHEMA, "logs")
    validated_logs = validate_logs(logs, sites)
    outcome = F.when(F.col("reason").isNull(), "passed").otherwise("quarantined")
    output_df = validated_logs.withColumns(
        {"outcome": outcome, "reason": F.coalesce("reason", F.lit("none"))}
    )
    output_df.write.partitionBy("outcome", "reason").parquet(output_dir)

    def read_partition(subdir: str, schema: StructType) -> DataFrame:
        spark = logs.sparkSession
        path = f"{output_dir}/{subdir}"
        return read_folders(
            spark, [path] if filesystem.exists(spark, path) else [], schema
        )

    return read_partition(PASSED_FOLDER, logs.schema), read_partition(
        QUARANTINE_FOLDER, validated_logs.schema
    )


def count_duplicate_deliveries(logs: DataFrame) -> DataFrame:
    """Count, per site, the records delivered more than once and how many of those span multiple months.

    Monthly loads append cross-month duplicates twice, because each load only sees its own rows.
    """
    record_hash = fingerprint(
        "maid", "userid", "custid", "timestamp", "logtype", "custom"
    )
    record_counts = logs.groupBy(
        F.col("info.siteseq").alias("siteseq"), record_hash.alias("record")
    ).agg(
        F.count("*").alias("copies"),
        (F.min(MONTH) < F.max(MONTH)).alias("crosses_months"),
    )
    return record_counts.groupBy("siteseq").agg(
        F.sum("copies").alias("log_rows"),
        F.count("*").alias("records"),
        F.count_if(F.col("copies") > 1).alias("repeated_records"),
        F.count_if("crosses_months").alias("cross_month_records"),
        F.max("copies").alias("max_copies"),
    )


def count_arrivals_by_timeliness(logs: DataFrame) -> DataFrame:
    """Count rows per month partition and event date, labelled 'late', 'on_time', 'early' or 'unreadable'."""
    event_month = F.year("event_date") * 100 + F.month("event_date")
    arrival_status = (
        F.when(event_month < F.col(MONTH), "late")
        .when(event_month > F.col(MONTH), "early")
        .when(event_month == F.col(MONTH), "on_time")
        .otherwise("unreadable")
    )
    return (
        annotate_logs(logs)
        .groupBy(MONTH, seconds_to_date(F.col("second")).alias("event_date"))
        .agg(F.count("*").alias("log_rows"), F.count_distinct("siteseq").alias("sites"))
        .select(
            MONTH, "event_date", arrival_status.alias("arrival"), "log_rows", "sites"
        )
    )


def find_truncation_collisions(logs: DataFrame) -> DataFrame:
    """Find, per site, the truncated user IDs that correspond to two or more distinct full IDs."""
    full_id = F.col("full_id")
    user_ids = logs.select(
        "info.siteseq", full_user_id(F.col("userid"), F.col("maid")).alias("full_id")
    )
    # Shorter IDs are stored in full and cannot collide with a truncated ID.
    return (
        user_ids.filter(F.length(full_id) >= USER_ID_LENGTH)
        .groupBy("siteseq", cut_user_id(full_id).alias("user_id"))
        .agg(
            F.count_distinct(full_id).alias("full_ids"),
            F.count("*").alias("log_rows"),
            F.max(F.length(full_id)).alias("longest_id"),
        )
        .filter(F.col("full_ids") > 1)
    )


def detect_bots(
    logs: DataFrame, min_hits: int = 30, stretch: int = MINUTE
) -> DataFrame:
    """Find devices that sent a site at least ``min_hits`` events within a sliding window of ``stretch`` seconds.

    Duplicate deliveries count once. ``peak_end`` is the earliest time at which the device reached its peak.
    """
    event_hash = fingerprint("timestamp", "logtype", "custom")
    hits_per_second = (
        annotate_logs(logs)
        .filter(all_not_null(*DEVICE_KEY, "second"))
        .groupBy(*DEVICE_KEY, "second")
        .agg(F.count_distinct(event_hash).alias("hits"))
    )
    sliding_window = (
        Window.partitionBy(*DEVICE_KEY, "slice")
        .orderBy("second")
        .rangeBetween(1 - stretch, 0)
    )
    peak = F.max(F.struct("recent_hits", (-F.col("second")).alias("earliness")))
    return (
        assign_overlapping_slices(
            hits_per_second, reach=stretch - 1, length=max(stretch, HOUR)
        )
        .withColumn("recent_hits", F.sum("hits").over(sliding_window))
        .filter("is_own")
        .groupBy(*DEVICE_KEY)
        .agg(F.sum("hits").alias("hits"), peak.alias("peak"))
        .filter(F.col("peak.recent_hits") >= min_hits)
        .select(
            *DEVICE_KEY,
            "hits",
            F.col("peak.recent_hits").alias("peak_hits"),
            seconds_to_timestamp(-F.col("peak.earliness")).alias("peak_end"),
        )
    )
