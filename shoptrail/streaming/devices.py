"""Streaming jobs that maintain hourly counts, device profiles and device sessions from the log stream.

Each job stores its checkpoint and output table under a single ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.nulls import all_not_null
from shoptrail.functions.times import DAY, HOUR, seconds_to_timestamp, period_index
from shoptrail.operators.extract import annotate_logs
from shoptrail.operators.pruning import Days
from shoptrail.operators.timeline import (
    SESSION_GAP,
    build_activity_spans,
    assign_session_numbers,
)
from shoptrail.schemas import DEVICE_KEY, PURCHASE
from shoptrail.sources.workspace import temporary_table
from shoptrail.streaming.keyed_table import DELETED_COLUMN, KeyedTable
from shoptrail.streaming.runner import start_foreach_batch


def read_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current counts written by ``start_hourly_counts``."""
    return _counts_table(spark, folder).read()


def start_hourly_counts(
    logs: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Count log rows per site, event type and local hour. Unparseable timestamps are grouped under a null hour."""
    counts = (
        annotate_logs(logs)
        .groupBy(
            "siteseq",
            "logtype",
            seconds_to_timestamp(period_index(F.col("second"), HOUR) * HOUR).alias(
                "hour_start"
            ),
        )
        .agg(
            F.count("*").alias("log_rows"),
            F.count_if(F.col("userid").isNull()).alias("anonymous_rows"),
        )
    )
    table = _counts_table(logs.sparkSession, folder)
    return start_foreach_batch(counts, table.upsert, f"{folder}/checkpoint", interval)


def read_device_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current profiles written by ``start_device_profiles``."""
    return _profiles_table(spark, folder).read()


def start_device_profiles(
    logs: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain one profile per site and device: first and last seen times, row counts and the latest user ID.

    The latest user ID is chosen by event time, not arrival order; ties are broken by the greatest user ID.
    """
    signed_in_event = F.when(F.col("userid") != "", F.struct("second", "userid"))
    profiles = (
        _extract_device_events(logs)
        .groupBy(*DEVICE_KEY)
        .agg(
            seconds_to_timestamp(F.min("second")).alias("first_seen"),
            seconds_to_timestamp(F.max("second")).alias("last_seen"),
            F.count("*").alias("log_rows"),
            F.count_if("is_purchase").alias("purchase_rows"),
            F.max(signed_in_event)["userid"].alias("last_userid"),
        )
    )
    table = _profiles_table(logs.sparkSession, folder)
    return start_foreach_batch(profiles, table.upsert, f"{folder}/checkpoint", interval)


def read_device_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current sessions written by ``start_device_sessions``."""
    started_at = seconds_to_timestamp(F.col("first_second")).alias("started_at")
    ended_at = seconds_to_timestamp(F.col("last_second")).alias("ended_at")
    return (
        _sessions_table(spark, folder)
        .read()
        .select(*DEVICE_KEY, started_at, ended_at, "log_rows", "has_purchase")
    )


def start_device_sessions(
    logs: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Sessionize events per site and device. A late event can extend a session or merge two sessions.

    Spark's ``session_window`` would have to drop late events or emit all sessions in every batch.
    """
    table = _sessions_table(logs.sparkSession, folder)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregations = F.count("*").alias("log_rows"), F.bool_or("is_purchase").alias(
            "has_purchase"
        )
        with temporary_table(
            build_activity_spans(batch_df, DEVICE_KEY, *aggregations), "spans"
        ) as spans:
            start_days = Days.of(spans, period_index(F.col("first_second"), DAY))
            # A span is shorter than the session gap, so it only affects sessions up to two gaps after its start.
            candidate_sessions = table.read(
                batch_id, start_days.widened(before=SESSION_GAP, after=2 * SESSION_GAP)
            )
            table.upsert(
                _compute_session_changes(
                    candidate_sessions.join(spans, list(DEVICE_KEY), "left_semi"), spans
                ),
                batch_id,
            )

    events = _extract_device_events(logs).select(*DEVICE_KEY, "second", "is_purchase")
    return start_foreach_batch(events, merge_batch, f"{folder}/checkpoint", interval)


def _counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "siteseq string, logtype string, hour_start timestamp_ntz, log_rows long, anonymous_rows long"
    return KeyedTable(
        spark, f"{folder}/counts", schema, ("siteseq", "logtype", "hour_start")
    )


def _profiles_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = (
        "siteseq string, maid string, first_seen timestamp_ntz, last_seen timestamp_ntz, "
        "log_rows long, purchase_rows long, last_userid string"
    )
    return KeyedTable(spark, f"{folder}/profiles", schema, DEVICE_KEY)


def _sessions_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "siteseq string, maid string, first_second long, last_second long, log_rows long, has_purchase boolean"
    span_columns = ("first_second", "last_second")
    return KeyedTable(
        spark,
        f"{folder}/sessions",
        schema,
        (*DEVICE_KEY, *span_columns),
        span=span_columns,
    )


def _compute_session_changes(
    existing_sessions: DataFrame, new_spans: DataFrame
) -> DataFrame:
    """Return upserts for the sessions that new spans create or update, and tombstones for the sessions they replace."""
    all_spans = existing_sessions.withColumn("is_new", F.lit(False)).unionByName(
        new_spans.withColumn("is_new", F.lit(True))
    )
    session_window = Window.partitionBy(*DEVICE_KEY, "session_no")
    merged_session = F.struct(
        F.min("first_second").over(session_window).alias("first_second"),
        F.max("last_second").over(session_window).alias("last_second"),
        F.sum("log_rows").over(session_window).alias("log_rows"),
        F.bool_or("has_purchase").over(session_window).alias("has_purchase"),
    )
    original_session = F.struct(
        "first_second", "last_second", "log_rows", "has_purchase"
    )
    is_new = F.col("is_new")
    is_extended = F.expr(
        "merged.first_second < first_second OR merged.last_second > last_second"
    )
    # Emit each merged session once, from one of its new spans, and delete existing sessions that were extended.
    return (
        assign_session_numbers(all_spans, DEVICE_KEY)
        .withColumns(
            {
                "merged": merged_session,
                "turn": F.row_number().over(session_window.orderBy(is_new.desc())),
            }
        )
        .filter(F.when(is_new, F.col("turn") == 1).otherwise(is_extended))
        .select(
            *DEVICE_KEY,
            F.when(is_new, F.col("merged")).otherwise(original_session).alias("row"),
            (~is_new).alias(DELETED_COLUMN),
        )
        .select(*DEVICE_KEY, "row.*", DELETED_COLUMN)
        .sortWithinPartitions("first_second")
    )


def _extract_device_events(logs: DataFrame) -> DataFrame:
    events = annotate_logs(logs).filter(all_not_null(*DEVICE_KEY, "second"))
    return events.withColumn("is_purchase", F.col("logtype").eqNullSafe(PURCHASE))
