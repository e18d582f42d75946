"""Tests for proximity graph traversal: pairwise cost ordering and a reference beam search."""

from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    compute_exact_distances,
    to_sorted_tuples,
    uniform,
)
from vicinal import vector_field
from vicinal.kernels.measures import paired_costs
from vicinal.plans.scratch import local_frame, materialize

EDGE_SCHEMA = "layer int, pk string, neighbour_pk string"
VECTOR_FIELD = vector_field("vec", 8, "l2")


def reference_beam_search(
    distances: np.ndarray, adjacency: np.ndarray, beam_width: int
) -> tuple[list, set]:
    """Run beam search for one query from node 0 and return the final beam and visited nodes."""
    visited = {0}
    while True:
        beam = sorted(visited, key=lambda node: (distances[node], node))[:beam_width]
        frontier = set(adjacency[beam].ravel().tolist()) - visited
        if not frontier:
            return beam, visited
        visited |= frontier


@pytest.mark.parametrize("metric", ["cosine", "l2", "ip", "mips_l2"])
def test_paired_costs_preserve_distance_ordering(metric):
    query = uniform(1, 8, seed=1).astype(float)
    vectors = uniform(50, 8, seed=2).astype(float)
    vectors[0] = 0
    costs = paired_costs(metric, query.repeat(50, axis=0), vectors)
    assert (
        costs.argsort().tolist()
        == compute_exact_distances(metric, query, vectors)[0].argsort().tolist()
    )
