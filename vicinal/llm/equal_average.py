"""Exact nearest-neighbour codebook lookup using equal-average search (Guan and Kamel, 1992).

If the component sums of two ``d``-dimensional vectors differ by ``g``, their squared Euclidean
distance is at least ``g * g / d``. The search sorts the codebook by sum, scans outward from the
query's sum, and stops once this lower bound exceeds the best distance found so far.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class NearestEntries(NamedTuple):
    """The nearest entry and squared distance per subvector, and the total comparison count."""

    entries: np.ndarray
    distances: np.ndarray
    compared: int


def find_nearest_entries(
    subvectors: np.ndarray, codebook: np.ndarray
) -> NearestEntries:
    """Find the nearest codebook entry for each row of the integer matrix ``subvectors``.

    Ties go to the lowest entry index. A search stops only when the lower bound strictly exceeds
    the best distance, because an entry exactly at the bound may still tie.
    """
    dim = subvectors.shape[1]
    n_entries = len(codebook)
    sum_order = np.argsort(codebook.sum(axis=1), kind="stable")
    entry_sums = codebook.sum(axis=1)[sum_order]
    query_sums = subvectors.sum(axis=1)
    upper_cursor = np.searchsorted(entry_sums, query_sums)
    lower_cursor = upper_cursor - 1
    best_entries = np.zeros(len(subvectors), np.int64)
    best_distances = np.zeros(len(subvectors), subvectors.dtype)
    active = np.arange(len(subvectors))
    n_comparisons = 0
    for step in range(n_entries):
        lower = lower_cursor[active]
        upper = upper_cursor[active]
        lower_gap = query_sums[active] - entry_sums[lower.clip(0)]
        upper_gap = entry_sums[upper.clip(None, n_entries - 1)] - query_sums[active]
        use_lower = (upper == n_entries) | ((lower >= 0) & (lower_gap <= upper_gap))
        if step:
            within_bound = (
                np.where(use_lower, lower_gap, upper_gap) ** 2
                <= dim * best_distances[active]
            )
            active = active[within_bound]
            use_lower = use_lower[within_bound]
        candidates = sum_order[
            np.where(use_lower, lower_cursor[active], upper_cursor[active])
        ]
        lower_cursor[active] -= use_lower
        upper_cursor[active] += ~use_lower
        distances = ((subvectors[active] - codebook[candidates]) ** 2).sum(axis=1)
        wins_tie = (distances == best_distances[active]) & (
            candidates < best_entries[active]
        )
        is_better = (distances < best_distances[active]) | wins_tie | (step == 0)
        best_entries[active[is_better]], best_distances[active[is_better]] = (
            candidates[is_better],
            distances[is_better],
        )
        n_comparisons += len(active)
    return NearestEntries(best_entries, best_distances, n_comparisons)
