"""Pairwise cost matrices between a block of queries and a block of documents.

Lower costs are better. An infinite cost excludes the document from the query's candidates.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from vicinal.kernels.arrays import flatten_lists, equi_join_indices, lengths, to_matrix
from vicinal.kernels.codecs import Decoder

DistanceFn = Callable[[pa.Table, pa.Table], np.ndarray]

SCORE_DECIMALS = 6
SCORE_STEP = 10.0**-SCORE_DECIMALS


def round_scores(costs: np.ndarray) -> np.ndarray:
    """Round half away from zero to match SQL, and normalize negative zeros."""
    scale = 10.0**SCORE_DECIMALS
    return np.trunc(costs * scale + np.copysign(0.5, costs)) / scale + 0.0


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.sqrt(squared_norms(vectors))
    return vectors * (1.0 / np.where(norms > 0, norms, 1.0))[:, None]


def dense_costs(
    metric: str,
    queries: np.ndarray,
    documents: np.ndarray,
    max_sq_norms: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Compute pairwise distances with a single matrix multiplication.

    ``max_sq_norms`` is the maximum squared norm, used only by the ``mips_l2`` metric.
    """
    if metric == "cosine":
        queries = normalize_rows(queries)
        documents = normalize_rows(documents)
    if metric in ("cosine", "ip", "dot"):
        costs = -queries @ documents.T
        return costs if metric == "dot" else np.add(costs, 1.0, out=costs)
    query_sq_norms = squared_norms(queries)
    sq_dists = (-2.0 * queries) @ documents.T
    if metric == "mips_l2":
        sq_dists += (query_sq_norms + max_sq_norms)[:, None]
        return np.sqrt(np.maximum(sq_dists, 0.0, out=sq_dists), out=sq_dists)
    sq_dists += query_sq_norms[:, None]
    sq_dists += squared_norms(documents)
    # The expanded form suffers catastrophic cancellation for nearly equal vectors, so recompute
    # those distances by direct subtraction.
    thresholds = query_sq_norms * 1e-4
    for row in np.flatnonzero(sq_dists.min(axis=1) < thresholds):
        close_docs = np.flatnonzero(sq_dists[row] < thresholds[row])
        sq_dists[row, close_docs] = squared_norms(documents[close_docs] - queries[row])
    return np.sqrt(sq_dists, out=sq_dists)


def paired_costs(metric: str, queries: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Compute a row-wise cost for each query-document pair that preserves distance ordering."""
    if metric == "l2":
        return np.sqrt(squared_norms(queries - documents))
    if metric == "cosine":
        queries = normalize_rows(queries)
        documents = normalize_rows(documents)
    return 1.0 - np.einsum("ij,ij->i", queries, documents)


def make_dense_distance_fn(metric: str, decoder: Decoder = to_matrix) -> DistanceFn:
    """Build a distance function over ``vector`` columns; ``decoder`` decodes document vectors."""

    def compute_distances(queries: pa.Table, documents: pa.Table) -> np.ndarray:
        doc_vectors = decoder(documents["vector"])
        max_sq_norms = queries["ceiling"].to_numpy() if metric == "mips_l2" else 0.0
        return dense_costs(
            metric, to_matrix(queries["vector"]), doc_vectors, max_sq_norms
        )

    return compute_distances


def mixed_metric_distances(queries: pa.Table, documents: pa.Table) -> np.ndarray:
    """Score each query with its own ``metric`` against documents of the same dimensionality."""
    costs = np.full((len(queries), len(documents)), np.inf)
    metrics = queries["metric"].to_numpy()
    query_dims = lengths(queries["vector"])
    doc_dims = lengths(documents["vector"])
    for metric, dims in set(zip(metrics, query_dims)):
        rows = np.flatnonzero((metrics == metric) & (query_dims == dims))
        columns = np.flatnonzero(doc_dims == dims)
        if len(columns):
            block = make_dense_distance_fn(metric)(
                queries.take(rows), documents.take(columns)
            )
            costs[np.ix_(rows, columns)] = block
    return costs


def sparse_measure(queries: pa.Table, documents: pa.Table) -> np.ndarray:
    """Compute the negative inner product of sparse vectors stored as ``(key, value)`` lists.

    Pairs with no key in common get an infinite cost.
    """
    query_entries, query_rows = flatten_lists(queries["vector"])
    doc_entries, doc_rows = flatten_lists(documents["vector"])
    query_weights = query_entries.field("value").to_numpy().astype(np.float64)
    doc_weights = doc_entries.field("value").to_numpy()
    num_pairs = len(queries) * len(documents)
    costs = np.full(num_pairs, np.inf)
    products = np.zeros(num_pairs)
    for left, right in equi_join_indices(
        query_entries.field("key"), doc_entries.field("key")
    ):
        pair_idx = query_rows[left] * len(documents) + doc_rows[right]
        costs[pair_idx] = 0.0
        products += np.bincount(
            pair_idx, query_weights[left] * doc_weights[right], num_pairs
        )
    return np.subtract(costs, products, out=costs).reshape(len(queries), len(documents))
