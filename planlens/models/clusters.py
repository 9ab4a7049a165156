"""Cluster plans by their members' share of mental-health costs."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens import codes
from planlens.functions.charges import is_covered_in_network, member_cost_share
from planlens.models.features import exact_sum
from planlens.plans.listings import aggregate_by_listing
from planlens.schemas import PLAN_YEAR_KEY
from planlens.sources.tables import join_search_columns
from planlens.storage import materialize

PROFILE_COLUMNS = tuple(codes.MENTAL_HEALTH_COLUMNS.values())
GRID_STEPS = 12
RESTARTS, ITERATIONS = 8, 25


def build_cost_profiles(searches: DataFrame, benefits: DataFrame) -> DataFrame:
    """Return the lowest in-network member share per plan, year and benefit (1 if not covered)."""
    shares = (
        F.min(
            F.when(is_covered_in_network(benefit_type), member_cost_share()).otherwise(
                1.0
            )
        ).alias(name)
        for benefit_type, name in codes.MENTAL_HEALTH_COLUMNS.items()
    )
    return (
        join_search_columns(aggregate_by_listing(benefits, *shares), searches, "year")
        .groupBy(*PLAN_YEAR_KEY)
        .agg(*(F.min(name).alias(name) for name in PROFILE_COLUMNS))
    )


def mental_health_plan_clusters(
    searches: DataFrame, benefits: DataFrame, k: int = 5
) -> DataFrame:
    """Return each plan and year with its cost profile and ``cluster_no`` (0 is the most generous).

    There are ``k`` clusters unless there are fewer distinct profiles. Plans are aggregated into the
    cells of a fixed grid, and k-means runs on the cell means, weighted by plan count. The resulting
    centroids initialise Lloyd's algorithm, which runs on the full profiles until convergence.
    """
    profiles = materialize(build_cost_profiles(searches, benefits))
    grid_cell = F.array(
        *(F.floor(F.col(name) * GRID_STEPS) for name in PROFILE_COLUMNS)
    )
    sums = F.array(*(exact_sum(F.col(name)) for name in PROFILE_COLUMNS))
    # Shares lie between 0 and 1, so there are at most (GRID_STEPS + 1) ** 4 cells.
    cells = sorted(profiles.groupBy(grid_cell).agg(F.count("*"), sums).collect())
    if not cells:
        return profiles.withColumn("cluster_no", F.lit(0))
    _, counts, totals = map(np.array, zip(*cells))
    means = totals / counts[:, None]
    _, centroids = min(
        _k_means(means, counts, min(k, len(cells)), seed) for seed in range(RESTARTS)
    )
    centroids = _refine_centroids(
        profiles, _fill_empty_clusters(profiles, centroids, k)
    )
    return profiles.withColumn("cluster_no", _nearest_centroid(centroids)["cluster_no"])


def _k_means(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, list[list[float]]]:
    """Run weighted k-means with k-means++ initialisation and return the inertia and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    sampling_weights = weights
    initial_indices = []
    while len(initial_indices) < k and sampling_weights.any():
        initial_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(points[initial_indices]).min(
            axis=1
        )
    centroids = points[initial_indices]
    for _ in range(ITERATIONS):
        assignments = squared_distances(centroids).argmin(axis=1)
        member_weights = (assignments == np.unique(assignments)[:, None]) * weights
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    return weights @ squared_distances(centroids).min(axis=1), centroids.tolist()


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def to_candidate(centroid: Column, cluster_no: Column) -> Column:
        distance = sum(
            (F.col(name) - centroid[i]) ** 2 for i, name in enumerate(PROFILE_COLUMNS)
        )
        return F.struct(distance.alias("distance"), cluster_no.alias("cluster_no"))

    return F.array_min(F.transform(F.lit(centroids), to_candidate))


def _refine_centroids(
    profiles: DataFrame, centroids: list[list[float]]
) -> list[list[float]]:
    """Update each centroid to its cluster's mean until the centroids converge or cycle."""
    k, seen = len(centroids), []
    mean = F.array(
        *(exact_sum(F.col(name)) / F.count("*") for name in PROFILE_COLUMNS)
    ).alias("mean")
    while centroids not in seen:
        seen.append(centroids)
        assigned = profiles.withColumn(
            "cluster_no", _nearest_centroid(centroids)["cluster_no"]
        )
        centroids = [
            row.mean
            for row in sorted(assigned.groupBy("cluster_no").agg(mean).collect())
        ]
        if len(centroids) < k:
            centroids = _fill_empty_clusters(profiles, centroids, k)
    return _fill_empty_clusters(profiles, centroids, k)


def _fill_empty_clusters(
    profiles: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Add the farthest profile as a new centroid while fewer than ``k`` clusters are non-empty."""
    while True:
        centroids = sorted(centroids, key=sum)
        non_empty_clusters = (
            profiles.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.cluster_no")
            .agg(F.max(F.struct("nearest.distance", *PROFILE_COLUMNS)).alias("worst"))
            .collect()
        )
        centroids = [centroids[row.cluster_no] for row in sorted(non_empty_clusters)]
        max_distance, *farthest_profile = max(row.worst for row in non_empty_clusters)
        if len(centroids) == k or max_distance == 0:
            return centroids
        centroids.append(farthest_profile)
