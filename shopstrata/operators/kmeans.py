"""Weighted 2D k-means with caller-supplied initial centroids.

MLlib's ``KMeans`` chooses its own initial centroids, so its results cannot be reproduced independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr


class Cluster(NamedTuple):
    """A centroid, with the count and total weight of the points last assigned to it."""

    x: float
    y: float
    points: int = 0
    weight: int = 0


def weighted_kmeans(
    points: DataFrame, initial_centroids: Sequence[tuple[float, float]], steps: int
) -> list[Cluster]:
    """Run up to ``steps`` iterations of weighted k-means on ``points`` (``x``, ``y``, ``weight``).

    Ties go to the lowest centroid index, and empty clusters keep their centroid. Each iteration is one
    aggregation that returns a row per centroid. Stops early once the centroids have converged.
    """
    clusters = [Cluster(x, y) for x, y in initial_centroids]
    agg_exprs = [expr(f"sum({axis} * weight) / sum(weight)") for axis in ("x", "y")] + [
        count("*"),
        F.sum("weight"),
    ]
    for _ in range(steps if clusters else 0):
        cluster_stats = points.groupBy(_nearest_centroid_index(clusters)).agg(
            *agg_exprs
        )
        clusters_by_index = {
            index: Cluster(*values) for index, *values in cluster_stats.collect()
        }
        updated_clusters = [
            clusters_by_index.get(index, Cluster(old.x, old.y))
            for index, old in enumerate(clusters)
        ]
        converged = all(
            (new.x, new.y) == (old.x, old.y)
            for new, old in zip(updated_clusters, clusters)
        )
        clusters = updated_clusters
        if converged:
            break
    return clusters


def _nearest_centroid_index(clusters: Sequence[Cluster]) -> Column:
    """Return the nearest centroid's index. Passing the centroids as one array avoids new codegen per iteration."""
    centroids_sql = ", ".join(
        f"array({cluster.x!r}D, {cluster.y!r}D)" for cluster in clusters
    )
    squared_distance = "(x - c[0]) * (x - c[0]) + (y - c[1]) * (y - c[1])"
    return expr(
        f"array_min(transform(array({centroids_sql}), (c, i) -> struct({squared_distance}, i AS index))).index"
    )
