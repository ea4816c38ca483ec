"""K-means with multiple initializations trained in the same passes over the data.

A single initialization often converges to a poor local optimum, especially with outliers. Each pass
here updates all runs at once, and only their centroids are collected to the driver.
"""

import json
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    xxhash64,
)

NUM_INITIALIZATIONS = 96
# Stop when an iteration reduces the best cost by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-3

NEAREST_CENTROID_EXPR = """array_min(transform(centres, (centre, cluster) -> named_struct(
    'distance', aggregate(zip_with(point, centre, (a, b) -> a - b), 0D, (sum, d) -> sum + d * d),
    'cluster', cluster)))"""

Centroids = list[list[float]]


def k_means(points: DataFrame, features_col: str, k: int) -> DataFrame:
    """Cluster rows by the array in ``features_col`` and add a zero-based ``cluster_id``.

    Produces ``k`` non-empty clusters unless there are fewer than ``k`` distinct points. Identical
    points share a cluster. ``points`` is scanned repeatedly and should be materialized.
    """
    vectors = points.select(col(features_col).alias("point"))
    centroid_sets = _init_centroids(vectors, k)
    best_centroids, best_cost = [], float("inf")
    while centroid_sets[0]:
        costs, updated = _update_centroids(vectors, centroid_sets)
        if not costs:
            break
        best_run = min(costs, key=lambda run: (costs[run], run))
        has_improved = costs[best_run] < best_cost * (1 - CONVERGENCE_TOLERANCE)
        if costs[best_run] < best_cost:
            best_centroids = centroid_sets[best_run]
            best_cost = costs[best_run]
        if not has_improved:
            break
        centroid_sets = list(updated.values())
    assigned = _assign_clusters(
        points.withColumn("point", col(features_col)), [sorted(best_centroids)]
    )
    return assigned.select(*points.columns, col("cluster").alias("cluster_id"))


def _init_centroids(vectors: DataFrame, k: int) -> list[Centroids]:
    """Sample initial centroids with k-means++, weighting points by their squared distance."""
    centroid_sets: list[Centroids] = [[] for _ in range(NUM_INITIALIZATIONS)]
    for centroid_index in range(k):
        weighted = _assign_clusters(vectors, centroid_sets).withColumn(
            "weight", coalesce("distance", lit(1))
        )
        uniform = (
            pmod(xxhash64("point", "start", lit(centroid_index)), lit(2**52)) + 1
        ) / 2**52
        sampling_key = -log(uniform) / col("weight")
        sampled = (
            weighted.filter("weight > 0")
            .groupBy("start")
            .agg(min_by("point", sampling_key))
        )
        for run, point in sampled.collect():
            centroid_sets[run].append(point)
    return centroid_sets


def _update_centroids(
    vectors: DataFrame, centroid_sets: list[Centroids]
) -> tuple[dict[int, float], dict[int, Centroids]]:
    """Return the current cost and updated centroids of each run that has no empty clusters."""
    mean = array(
        *[expr(f"avg(point[{axis}])") for axis in range(len(centroid_sets[0][0]))]
    )
    clusters = (
        _assign_clusters(vectors, centroid_sets)
        .groupBy("start", "cluster")
        .agg(F.sum("distance"), mean)
    )
    costs = defaultdict(float)
    updated = defaultdict(list)
    for run, _, cost, centroid in sorted(clusters.collect()):
        costs[run] += cost
        updated[run].append(centroid)
    valid_runs = [
        run for run in updated if len(updated[run]) == len(centroid_sets[run])
    ]
    return {run: costs[run] for run in valid_runs}, {
        run: updated[run] for run in valid_runs
    }


def _assign_clusters(vectors: DataFrame, centroid_sets: list[Centroids]) -> DataFrame:
    all_centroids = from_json(
        lit(json.dumps(centroid_sets)), "array<array<array<double>>>"
    )
    per_run = vectors.select("*", posexplode(all_centroids).alias("start", "centres"))
    return per_run.selectExpr(
        *vectors.columns, "start", f"inline(array({NEAREST_CENTROID_EXPR}))"
    )
