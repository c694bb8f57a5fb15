"""Behavioural segmentation: cluster users by their login, view, cart and purchase counts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.models.kmeans import nearest_centroid, refine_centroids, init_centroids
from shoptrail.operators.history import count_log_type, filter_valid_timestamps
from shoptrail.schemas import EVENT_TYPES, USER_KEY
from shoptrail.sources.workspace import materialize

_EVENT_COUNT_COLUMNS = {f"{log_type}s": log_type for log_type in EVENT_TYPES}

# The summary grid buckets each count by bit length, capped at this value, giving at most 13**4 cells.
_MAX_BIT_LENGTH = 12


def segment_users(activity: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each user's event counts by type and their assigned ``segment``.

    Users are clustered by k-means on ``ln(1 + count)``. Segment 0 is the least active.
    """
    user_counts = materialize(
        filter_valid_timestamps(activity, "user_id")
        .select(*USER_KEY, "second", "log_type")
        .distinct()
        .groupBy(*USER_KEY)
        .agg(
            *(
                count_log_type(log_type).alias(name)
                for name, log_type in _EVENT_COUNT_COLUMNS.items()
            )
        ),
        "users",
    )
    features = F.array(*map(F.log1p, _EVENT_COUNT_COLUMNS))
    # Many users have identical counts, so k-means runs on distinct points weighted by user count.
    points = materialize(
        user_counts.groupBy(*_EVENT_COUNT_COLUMNS)
        .agg(F.count("*").alias("weight"))
        .withColumn("point", features),
        "points",
    )
    cells = _summarize_grid_cells(points)
    if not len(cells):
        return user_counts.withColumn("segment", F.lit(0))
    centroids = refine_centroids(
        points, init_centroids(cells[:, 1:], cells[:, 0], num_segments), num_segments
    )
    sorted_centroids = centroids[np.argsort(centroids.sum(axis=1))]
    return user_counts.withColumn(
        "segment", nearest_centroid(features, sorted_centroids)["index"]
    )


def _summarize_grid_cells(points: DataFrame) -> np.ndarray:
    """Bucket points into a coarse grid and return one row per cell with its total weight and weighted mean."""
    weight = F.col("weight")
    cell = F.array(
        *(
            F.least(F.ceil(F.log2(F.col(name) + 1)), F.lit(_MAX_BIT_LENGTH))
            for name in _EVENT_COUNT_COLUMNS
        )
    )
    means = (
        F.sum(F.log1p(name) * weight) / F.sum(weight) for name in _EVENT_COUNT_COLUMNS
    )
    rows = points.groupBy(cell).agg(F.sum(weight), *means).collect()
    return np.array([row[1:] for row in sorted(rows)], dtype=float)
