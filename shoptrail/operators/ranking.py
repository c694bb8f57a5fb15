"""Top-N selection and ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.sources.workspace import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in a new column ``place``.

    Spark applies the limit in every map task before the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no single task receives all of a huge group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. As in ``top_n_per_group``, the limit applies before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based rank within its group as ``place``, scaling to groups of any size.

    A plain window would sort each group in a single task. Instead, the data is range-partitioned and each
    partition's row numbers are offset by the group's row count in earlier partitions. Keys must be non-null.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_piece", F.spark_partition_id()
    )
    # Materialize because the range boundaries are sampled and would change on recomputation.
    materialized_df = materialize(partitioned_df, "ranges")
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("_piece")) - F.col(
        "count"
    )
    offsets_df = (
        materialized_df.groupBy(*keys, "_piece")
        .count()
        .select(*keys, "_piece", offset.alias("_before"))
    )
    rank = F.col("_before") + F.row_number().over(
        Window.partitionBy(*keys, "_piece").orderBy(*order_by)
    )
    return materialized_df.join(offsets_df, [*keys, "_piece"]).select(
        *df.columns, rank.alias("place")
    )
