"""Hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009).

The tree stores centroids rather than rows, so it is small enough to broadcast. The rows stay in
Spark, keyed by leaf id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

_KMEANS_ITERATIONS = 12
_NODE_CACHE_SIZE = 1024
# Nodes are ranked by the inner product of a vector this many standard deviations from the
# centroid in the direction of the query.
_NUM_STD_DEVS = 2.0


class KMeansTree(NamedTuple):
    """A tree stored as arrays indexed by node id. Node 0 is the root; sibling ids are consecutive.

    ``leaf`` holds leaf ids, which are consecutive within a subtree, and -1 for internal nodes.
    ``spread`` is the per-axis root mean square distance of a node's rows from its centroid.
    """

    centre: np.ndarray
    spread: np.ndarray
    first_child: np.ndarray
    children: np.ndarray
    leaf: np.ndarray

    @property
    def leaves(self) -> int:
        return int(self.leaf.max()) + 1

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id by descending to the nearest centroid at every level."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            first_child, n_children = self.first_child[node], self.children[node]
            if not n_children:
                leaf_ids[indices] = self.leaf[node]
                continue
            nearest = _nearest(
                vectors[indices], self.centre[first_child : first_child + n_children]
            )
            stack += (
                (first_child + child, indices[nearest == child])
                for child in np.unique(nearest)
            )
        return leaf_ids


class TreeSearcher:
    """Best-bin-first search over one tree, with an LRU cache of expanded nodes."""

    def __init__(self, tree: KMeansTree) -> None:
        self._tree = tree
        self._branches = lru_cache(_NODE_CACHE_SIZE)(self._read_branches)

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order by estimated inner product with ``query``.

        Unexplored branches are kept in a priority queue, and the best one is expanded next.
        """
        scaled_query = query / np.abs(query).max()
        weights = -np.append(scaled_query / np.linalg.norm(scaled_query), _NUM_STD_DEVS)
        heap = [(0.0, 0, int(self._tree.leaf[0]))]
        while heap:
            _, node, leaf_id = heappop(heap)
            if leaf_id >= 0:
                yield leaf_id
                continue
            child_stats, child_ids, leaf_ids = self._branches(node)
            for entry in zip(child_stats.dot(weights).tolist(), child_ids, leaf_ids):
                heappush(heap, entry)

    def _read_branches(self, node: int) -> tuple[np.ndarray, list[int], list[int]]:
        """Return the ``[centroid, spread]`` matrix, node ids and leaf ids of a node's children."""
        tree = self._tree
        child_ids = tree.first_child[node] + np.arange(tree.children[node])
        child_stats = np.column_stack([tree.centre[child_ids], tree.spread[child_ids]])
        return child_stats, child_ids.tolist(), tree.leaf[child_ids].tolist()


def build_tree(
    sample: np.ndarray, branching: int, leaf_rows: int, seed: int = 0
) -> KMeansTree:
    """Build a tree by recursively splitting ``sample`` into up to ``branching`` k-means clusters.

    A node becomes a leaf once it has at most ``leaf_rows`` rows or cannot be split further.
    """
    rng = np.random.default_rng(seed)
    node_members, child_ranges, stack = [np.arange(len(sample))], {}, [0]
    while stack:
        node = stack.pop()
        indices = node_members[node]
        labels = _k_means(
            sample[indices], min(branching, -(-len(indices) // leaf_rows)), rng
        )
        clusters = [indices[labels == label] for label in np.unique(labels)]
        if len(clusters) > 1:
            child_ranges[node] = (len(node_members), len(clusters))
            stack += range(len(node_members), len(node_members) + len(clusters))
            node_members += clusters
    first_child, child_counts = np.array(
        [child_ranges.get(node, (0, 0)) for node in range(len(node_members))]
    ).T
    return _numbered(
        *_compute_cluster_stats(sample[indices] for indices in node_members),
        first_child,
        child_counts,
    )


def split_leaf(
    sample: np.ndarray, branching: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return child centroids and spreads for a leaf, or empty arrays if all vectors are equal."""
    labels = _k_means(sample, branching, np.random.default_rng(seed))
    centroids, spreads = _compute_cluster_stats(
        sample[labels == label] for label in np.unique(labels)
    )
    return (centroids, spreads) if len(centroids) > 1 else (centroids[:0], spreads[:0])


def attach_children(
    tree: KMeansTree, leaf_ids: np.ndarray, centroids: np.ndarray, spreads: np.ndarray
) -> KMeansTree:
    """Return a copy of ``tree`` with one new child per entry of the sorted ``leaf_ids``."""
    unique_leaf_ids, starts, counts = np.unique(
        leaf_ids, return_index=True, return_counts=True
    )
    parents = np.argsort(tree.leaf)[-tree.leaves :][unique_leaf_ids]
    first_child, child_counts = np.pad(
        [tree.first_child, tree.children], ((0, 0), (0, len(leaf_ids)))
    )
    first_child[parents], child_counts[parents] = len(tree.leaf) + starts, counts
    return _numbered(
        np.vstack([tree.centre, centroids]),
        np.hstack([tree.spread, spreads]),
        first_child,
        child_counts,
    )


def _compute_cluster_stats(
    clusters: Iterator[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    centroids, variances = zip(
        *((cluster.mean(axis=0), cluster.var(axis=0).mean()) for cluster in clusters)
    )
    return np.array(centroids), np.sqrt(variances)


def _numbered(
    centroids: np.ndarray,
    spreads: np.ndarray,
    first_child: np.ndarray,
    child_counts: np.ndarray,
) -> KMeansTree:
    leaf_nodes, stack = [], [0]
    while stack:
        node = stack.pop()
        stack += range(first_child[node], first_child[node] + child_counts[node])
        if not child_counts[node]:
            leaf_nodes.append(node)
    leaf_ids = np.full(len(child_counts), -1)
    leaf_ids[leaf_nodes] = range(len(leaf_nodes))
    return KMeansTree(centroids, spreads, first_child, child_counts, leaf_ids)


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return cluster labels from Lloyd's algorithm with k-means++ initialization.

    Identical points always get the same label.
    """
    seeds = [points[rng.integers(len(points))]]
    min_sq_dist = ((points - seeds[0]) ** 2).sum(axis=1)
    while len(seeds) < n_clusters and min_sq_dist.sum() > 0:
        seeds.append(points[rng.choice(len(points), p=min_sq_dist / min_sq_dist.sum())])
        min_sq_dist = np.minimum(min_sq_dist, ((points - seeds[-1]) ** 2).sum(axis=1))
    labels = _nearest(points, np.array(seeds))
    for _ in range(_KMEANS_ITERATIONS if len(seeds) > 1 else 0):
        centroids = [
            points[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
        prev_labels, labels = labels, _nearest(points, np.array(centroids))
        if np.array_equal(prev_labels, labels):
            break
    return labels


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
