"""Distributed k-means whose result is deterministic regardless of partitioning.

Sampling uses hashes of the ids, and sums use fixed-point arithmetic so that they are order-independent. Several runs
with different initializations are fitted in the same passes, and only their centroids are collected to the driver.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    count,
    from_json,
    inline,
    lit,
    log,
    min_by,
    posexplode,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
    zip_with,
)

Centroids = list[list[float]]

_FIXED_POINT_SCALE = 2.0**30


def fit_centroids(
    points_df: DataFrame,
    num_clusters: int,
    num_dims: int,
    num_runs: int = 4,
    max_iter: int = 20,
) -> Centroids:
    """Return the centroids of the lowest-cost of ``num_runs`` k-means runs.

    Each row needs an ``id`` and a ``point`` of ``num_dims`` values between 0 and 1. No cluster is empty, and there are
    fewer than ``num_clusters`` centroids only if there are fewer distinct points.
    """
    centroids_by_run = _init_centroids(points_df, num_clusters, num_runs)
    run_results = [(0, centroids) for centroids in centroids_by_run]
    for _ in range(max_iter if centroids_by_run[0] else 0):
        updated_centroids = []
        for run, (cost, means) in enumerate(
            _compute_cluster_means(points_df, centroids_by_run, num_dims)
        ):
            no_empty_clusters = len(means) == len(centroids_by_run[run])
            if no_empty_clusters:
                run_results[run] = cost, centroids_by_run[run]
            updated_centroids.append(
                means if no_empty_clusters else centroids_by_run[run]
            )
        if updated_centroids == centroids_by_run:
            break
        centroids_by_run = updated_centroids
    return min(run_results)[1]


def nearest_centroid(point: Column, centroids: Centroids) -> Column:
    """Return the 0-based index of the point's nearest centroid, breaking ties by lowest index."""
    return _find_nearest(point, _centroids_literal([centroids])[0])["cluster"]


def _init_centroids(
    points_df: DataFrame, num_clusters: int, num_runs: int
) -> list[Centroids]:
    """Initialize with k-means++, sampling points in proportion to their squared distance from the nearest centroid."""
    centroids_by_run: list[Centroids] = [[] for _ in range(num_runs)]
    for cluster_index in range(num_clusters):
        weight = coalesce("distance", lit(1.0))
        uniform = (
            shiftrightunsigned(xxhash64("id", "start", lit(cluster_index)), 11) + 1
        ) / 2.0**53
        sampled_point = min_by("point", struct(-log(uniform) / weight, "id"))
        for run, point in (
            _assign_clusters(points_df, centroids_by_run)
            .filter(weight > 0)
            .groupBy("start")
            .agg(sampled_point)
            .collect()
        ):
            centroids_by_run[run].append(point)
    return centroids_by_run


def _compute_cluster_means(
    points_df: DataFrame, centroids_by_run: list[Centroids], num_dims: int
) -> list[tuple[int, Centroids]]:
    """Return each run's sum of squared distances to its centroids and the means of its non-empty clusters."""

    def fixed_point_sum_sql(expr: str) -> str:
        return f"sum(bigint({expr} * {_FIXED_POINT_SCALE}d + 0.5d))"

    sums_expr = F.expr(
        f"array({', '.join(fixed_point_sum_sql(f'point[{dim}]') for dim in range(num_dims))})"
    )
    grouped = _assign_clusters(points_df, centroids_by_run).groupBy("start", "cluster")
    cluster_stats = grouped.agg(
        count("*"), F.expr(fixed_point_sum_sql("distance")), sums_expr
    ).collect()
    costs = [0] * len(centroids_by_run)
    means = [[] for _ in centroids_by_run]
    for run, _, cluster_size, cost, dim_sums in sorted(cluster_stats):
        costs[run] += cost
        means[run].append(
            [dim_sum / cluster_size / _FIXED_POINT_SCALE for dim_sum in dim_sums]
        )
    return list(zip(costs, means))


def _assign_clusters(
    points_df: DataFrame, centroids_by_run: list[Centroids]
) -> DataFrame:
    """Return one row per point and run (``start``), with its nearest ``cluster`` and squared ``distance``.

    Both are null if the run has no centroids yet.
    """
    per_run_df = points_df.select(
        "*", posexplode(_centroids_literal(centroids_by_run)).alias("start", "centres")
    )
    return per_run_df.select(
        "id",
        "point",
        "start",
        inline(array(_find_nearest(col("point"), col("centres")))),
    )


def _find_nearest(point: Column, centroids: Column) -> Column:
    def build_distance_struct(centroid: Column, cluster_index: Column) -> Column:
        squared_diffs = zip_with(point, centroid, lambda x, y: (x - y) * (x - y))
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(
            squared_distance.alias("distance"), cluster_index.alias("cluster")
        )

    return array_min(transform(centroids, build_distance_struct))


def _centroids_literal(centroids_by_run: list[Centroids]) -> Column:
    """Encode the centroids as one JSON literal that Spark constant-folds.

    This is much faster to build than a separate literal for every number.
    """
    return from_json(lit(json.dumps(centroids_by_run)), "array<array<array<double>>>")
