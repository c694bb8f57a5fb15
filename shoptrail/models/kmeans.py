"""Weighted k-means with weighted k-means++ initialization.

Spark ML's ``KMeans`` does not accept initial centroids and ignores weights during initialization, so a
few outliers such as bots can leave it in a poor local optimum. This module initializes from the best
of many restarts on a small summary, then runs Lloyd's algorithm on Spark over all points.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 100
# Convergence threshold: stop once no centroid coordinate changes by more than this.
TOLERANCE = 1e-3

_NUM_RESTARTS = 32

log = logging.getLogger(__name__)


def init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int = 0
) -> np.ndarray:
    """Return the best centroids of several k-means++ runs on a small weighted summary (fewer than ``k`` if it has fewer points)."""
    rng = np.random.default_rng(seed)
    runs = [
        _run_local_lloyd(points, weights, _kmeans_plus_plus(points, weights, k, rng))
        for _ in range(_NUM_RESTARTS)
    ]
    return min(
        runs,
        key=lambda centroids: weights
        @ _squared_distances(points, centroids).min(axis=1),
    )


def refine_centroids(points: DataFrame, centroids: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm over distinct ``(point, weight)`` rows, with one aggregation per iteration.

    While fewer than ``k`` clusters are non-empty, the point furthest from its centroid becomes a new centroid.
    """
    point, weight = F.col("point"), F.col("weight")
    weighted_mean = F.array(
        *(
            F.sum(point[dim] * weight) / F.sum(weight)
            for dim in range(centroids.shape[1])
        )
    )
    for _ in range(MAX_ITERATIONS):
        clusters = (
            points.withColumn("nearest", nearest_centroid(point, centroids))
            .groupBy("nearest.index")
            .agg(
                weighted_mean.alias("mean"),
                F.max(F.struct("nearest.distance", point)).alias("furthest"),
            )
            .collect()
        )
        new_centroids = np.array([cluster["mean"] for cluster in sorted(clusters)])
        furthest = max(cluster["furthest"] for cluster in clusters)
        if len(new_centroids) < k and furthest["distance"] > 1e-24:
            centroids = np.vstack([new_centroids, furthest["point"]])
        elif (
            new_centroids.shape == centroids.shape
            and np.abs(new_centroids - centroids).max() <= TOLERANCE
        ):
            return centroids
        else:
            centroids = new_centroids
    log.warning(
        "k-means has not converged after %d iterations; its last centres are used",
        MAX_ITERATIONS,
    )
    return centroids


def nearest_centroid(point: Column, centroids: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's ``index``."""

    def compute_distance(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(point, centroid, lambda x, y: (x - y) * (x - y))
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(distance.alias("distance"), index.alias("index"))

    return F.array_min(F.transform(F.lit(centroids.tolist()), compute_distance))


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    indices, sampling_weights = [], weights
    while len(indices) < k and sampling_weights.sum() > 0:
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(points, points[indices]).min(
            axis=1
        )
    return points[indices]


def _run_local_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    for _ in range(MAX_ITERATIONS):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        member_weights = (assignments == np.unique(assignments)[:, None]) * weights
        previous_centroids = centroids
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        if np.array_equal(previous_centroids, centroids):
            break
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
