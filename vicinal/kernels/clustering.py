"""K-means kernels: centroid initialization, cell assignment and probe ordering.

In addition to the search metrics, ``POLAR`` supports inner product search. That search favours
vectors with large norms, so polar cells partition vectors by norm as well as by direction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from vicinal.kernels.measures import (
    SCORE_STEP,
    dense_costs,
    round_scores,
    squared_norms,
    normalize_rows,
)

POLAR = "polar"

# Smaller squared norms are clamped to this value.
_MIN_SQUARED_NORM = 1e-12
# Polar cells are ranked by an optimistic alignment: this many standard deviations above the mean.
_OPTIMISM_FACTOR = 3.5

_MAX_COSTS_PER_CHUNK = 1 << 20
_SEED_TRIALS = 4
# Maximum number of partitions per split during centroid initialization.
_SEED_BRANCHING_FACTOR = 64


def chunks(num_rows: int, num_cells: int) -> Iterator[slice]:
    """Split the rows into slices whose cost matrix against all cells fits in memory."""
    chunk_size = max(1, _MAX_COSTS_PER_CHUNK // num_cells)
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def to_clustering_space(vectors: np.ndarray, metric: str) -> np.ndarray:
    """Map vectors to the space that k-means averages in: unchanged, normalized or polar."""
    if metric == POLAR:
        log_squared_norms = np.log(
            np.maximum(squared_norms(vectors), _MIN_SQUARED_NORM)
        )
        return np.column_stack([normalize_rows(vectors), log_squared_norms])
    return normalize_rows(vectors) if metric == "cosine" else vectors


def centroid_distances(
    vectors: np.ndarray, centroids: np.ndarray, metric: str
) -> np.ndarray:
    """Compute the distances from raw vectors to centroids given in clustering space."""
    if metric == POLAR:
        return dense_costs("l2", to_clustering_space(vectors, metric), centroids)
    return dense_costs(metric, vectors, centroids)


def assign_cells(
    vectors: np.ndarray, centroids: np.ndarray, metric: str, rounded: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid index and distance. Ties go to the lowest index."""
    cells = np.empty(len(vectors), np.int32)
    distances = np.empty(len(vectors))
    for chunk in chunks(len(vectors), len(centroids)):
        costs = centroid_distances(vectors[chunk], centroids, metric)
        nearest = costs.argmin(axis=1)
        min_costs = costs[np.arange(len(costs)), nearest]
        if rounded:
            tie_threshold = np.maximum(
                round_scores(min_costs) + SCORE_STEP / 2, min_costs
            )
            nearest = (costs <= tie_threshold[:, None]).argmax(axis=1)
            min_costs = round_scores(min_costs)
        cells[chunk], distances[chunk] = nearest, min_costs
    return cells, distances


def cell_probe_costs(
    queries: np.ndarray, centroids: np.ndarray, metric: str
) -> np.ndarray:
    """Compute a cost for each query and cell; lower-cost cells should be probed first."""
    if metric != POLAR:
        return dense_costs(metric, queries, centroids)
    directions = centroids[:, :-1]
    norms = np.exp(centroids[:, -1] / 2)
    std_devs = np.sqrt(
        np.maximum(1 - squared_norms(directions), 0) / directions.shape[1]
    )
    return -norms * (
        normalize_rows(queries) @ directions.T + _OPTIMISM_FACTOR * std_devs
    )


def rank_cells(
    queries: np.ndarray, centroids: np.ndarray, metric: str, rounded: bool = False
) -> np.ndarray:
    """Return all cell indices for each query, sorted by ascending probe cost."""
    costs = cell_probe_costs(queries, centroids, metric)
    return (
        np.argsort(round_scores(costs), kind="stable") if rounded else np.argsort(costs)
    )


def argsort_top_k(costs: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` lowest costs in order, without a full sort."""
    top_k = np.argpartition(costs, k - 1, axis=1)[:, :k]
    return np.take_along_axis(top_k, np.argsort(np.take_along_axis(costs, top_k, 1)), 1)


def accumulate_cell_sums(
    sums: np.ndarray, counts: np.ndarray, vectors: np.ndarray, cells: np.ndarray
) -> None:
    """Add vectors to the running sums and counts of their cells, in place."""
    order = np.argsort(cells, kind="stable")
    unique_cells, starts, sizes = np.unique(
        cells[order], return_index=True, return_counts=True
    )
    sums[unique_cells] += np.add.reduceat(vectors[order], starts)
    counts[unique_cells] += sizes


def init_centroids(sample: np.ndarray, num_centroids: int, metric: str) -> np.ndarray:
    """Return ``num_centroids`` well-spread centroids, or one per distinct row if that is fewer.

    The sample is recursively partitioned around k-means++ seeds, and each partition receives a
    proportional quota of the centroids. A partition with a quota of one contributes its mean.
    As a result, nearby centroids are adjacent in the output.
    """
    distinct = {row.tobytes(): row for row in to_clustering_space(sample, metric)}
    centroids = []
    pending = [(np.array(list(distinct.values())), min(num_centroids, len(distinct)))]
    while pending:
        rows, quota = pending.pop()
        depth = max(1, math.ceil(math.log(quota, _SEED_BRANCHING_FACTOR)))
        assignments, _ = assign_cells(
            rows, _kmeans_plus_plus(rows, math.ceil(quota ** (1 / depth))), "l2"
        )
        labels, sizes = np.unique(assignments, return_counts=True)
        if len(labels) == 1:
            centroids.append(rows.mean(axis=0))
            continue
        cumulative_extra = (
            (sizes - 1).cumsum()
            * (quota - len(labels))
            // max(1, len(rows) - len(labels))
        )
        pending += zip(
            (rows[assignments == label] for label in labels),
            1 + np.diff(cumulative_extra, prepend=0),
        )
    return np.array(centroids)


def _kmeans_plus_plus(points: np.ndarray, num_seeds: int) -> np.ndarray:
    """Select seeds with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(0)
    seed_indices = [0]
    min_sq_dists = dense_costs("l2", points[:1], points)[0] ** 2
    while len(seed_indices) < num_seeds and min_sq_dists.sum() > 0:
        candidates = rng.choice(
            len(points), _SEED_TRIALS, p=min_sq_dists / min_sq_dists.sum()
        )
        candidate_sq_dists = np.minimum(
            min_sq_dists, dense_costs("l2", points[candidates], points) ** 2
        )
        best = candidate_sq_dists.sum(axis=1).argmin()
        seed_indices.append(candidates[best])
        min_sq_dists = candidate_sq_dists[best]
    return points[seed_indices]
