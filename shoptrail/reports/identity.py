"""Identity resolution: attribute anonymous events and link accounts through shared devices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import HOUR, WEEK, seconds_to_timestamp
from shoptrail.operators.components import connected_components
from shoptrail.operators.extract import annotate_logs
from shoptrail.operators.joins import lookup_join, skew_join
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.timeline import assign_overlapping_slices
from shoptrail.schemas import DEVICE_KEY
from shoptrail.sources.workspace import materialize

_ACCOUNT_KEY = ("site_id", "userid")


def attribute_anonymous_events(logs: DataFrame, lookback: int = WEEK) -> DataFrame:
    """For each second with anonymous events, return the account last seen on the same device and site.

    Accounts last seen more than ``lookback`` seconds earlier are ignored. Ties are broken by the smallest ID.
    """
    userid = F.col("userid")
    second = F.col("second")
    last_seen = F.col("seen")
    events_by_second = (
        annotate_logs(logs)
        .filter(_is_non_empty("siteseq") & _is_non_empty("maid") & second.isNotNull())
        .groupBy(*DEVICE_KEY, "second")
        .agg(
            F.count_if(userid.isNull()).alias("log_rows"),
            F.min(F.nullif(userid, F.lit(""))).alias("userid"),
        )
    )
    identified_event = F.when(userid.isNotNull(), F.struct("second", "userid"))
    device_window = Window.partitionBy(*DEVICE_KEY, "slice").orderBy("second")
    return (
        assign_overlapping_slices(
            events_by_second,
            reach=lookback,
            length=max(lookback, HOUR),
            carried=userid.isNotNull(),
        )
        .withColumn(
            "seen", F.last(identified_event, ignorenulls=True).over(device_window)
        )
        .filter(F.col("is_own") & (F.col("log_rows") > 0))
        .withColumn("seen", F.when(second - last_seen["second"] <= lookback, last_seen))
        .select(
            *DEVICE_KEY,
            seconds_to_timestamp(second).alias("event_at"),
            "log_rows",
            last_seen["userid"].alias("likely_userid"),
            seconds_to_timestamp(last_seen["second"]).alias("seen_at"),
        )
    )


def cluster_accounts(logs: DataFrame, max_accounts_per_device: int = 20) -> DataFrame:
    """Cluster accounts across shops by shared devices. Each cluster represents a person or household.

    Devices with more than ``max_accounts_per_device`` accounts are treated as placeholder IDs and ignored.
    The cluster ID is the smallest device ID in the cluster.
    """
    links = materialize(_build_account_links(logs, max_accounts_per_device), "links")
    account_anchors = links.groupBy(*_ACCOUNT_KEY).agg(F.min("maid").alias("anchor"))
    # Linking each device to its account's smallest device ID preserves connectivity with a linear number of edges.
    edges = lookup_join(links, account_anchors, _ACCOUNT_KEY)
    components = connected_components(
        edges.select(F.col("maid").alias("a"), F.col("anchor").alias("b"))
    )
    members = materialize(
        skew_join(edges, components.toDF("maid", "component"), ["maid"], "left").select(
            *_ACCOUNT_KEY,
            "maid",
            (F.col("maid") == F.col("anchor")).alias("counts_account"),
            (F.col("place") == 1).alias("counts_device"),
            F.coalesce("component", "maid").alias("component"),
        ),
        "members",
    )
    clusters = members.groupBy("component").agg(
        F.min("maid").alias("cluster_id"),
        F.count_if("counts_account").alias("accounts"),
        F.count_if("counts_device").alias("devices"),
    )
    clustered_accounts = lookup_join(
        members.filter("counts_account"), clusters, ["component"]
    )
    return clustered_accounts.select(*_ACCOUNT_KEY, "cluster_id", "accounts", "devices")


def _build_account_links(logs: DataFrame, max_accounts: int) -> DataFrame:
    """Return distinct account-device links, excluding placeholder devices, ranked per device in ``place``."""
    links = (
        annotate_logs(logs)
        .filter(
            F.col("site_id").isNotNull()
            & _is_non_empty("userid")
            & _is_non_empty("maid")
        )
        .select(*_ACCOUNT_KEY, "maid")
        .distinct()
    )
    # One link over the limit is enough to detect a placeholder device, so its other links need not be shuffled.
    return (
        top_n_per_group(links, ["maid"], _ACCOUNT_KEY, max_accounts + 1)
        .withColumn("device_accounts", F.count("*").over(Window.partitionBy("maid")))
        .filter(F.col("device_accounts") <= max_accounts)
        .drop("device_accounts")
    )


def _is_non_empty(column_name: str) -> Column:
    return F.col(column_name) != ""
