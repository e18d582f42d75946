"""Per-query filters evaluated on a block of documents as boolean (query, document) masks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from vicinal.kernels.arrays import (
    flatten_lists,
    equi_join_indices,
    lengths,
    sizes_to_offsets,
)

MaskFn = Callable[[pa.Array, pa.Array], np.ndarray]


def reaches(bounds: pa.Array, values: pa.Array) -> np.ndarray:
    """Check ``value >= bound``. A null bound matches everything; otherwise null values fail."""
    mask = np.asarray(values.fill_null(0)) >= np.asarray(bounds.fill_null(0))[:, None]
    mask &= np.asarray(values.is_valid())
    mask[np.asarray(bounds.is_null())] = True
    return mask


def overlaps(wanted: pa.Array, held: pa.Array) -> np.ndarray:
    """Check whether each ``wanted`` list shares a non-null value with each ``held`` list or scalar."""
    query_values, query_rows = flatten_lists(wanted)
    doc_values, doc_rows = (
        flatten_lists(held)
        if pa.types.is_list(held.type)
        else (held, np.arange(len(held)))
    )
    mask = np.zeros((len(wanted), len(held)), bool)
    for left, right in equi_join_indices(query_values, doc_values):
        mask[query_rows[left], doc_rows[right]] = True
    return mask


def overlaps_each(clauses: pa.Array, held: pa.Array) -> np.ndarray:
    """Check that all of a query's clauses overlap ``held``. An empty query matches everything."""
    clause_counts = lengths(clauses)
    offsets = sizes_to_offsets(clause_counts)
    clause_masks = overlaps(clauses.flatten(), held)
    mask = np.ones((len(clauses), len(held)), bool)
    for clause_index in range(clause_counts.max(initial=0)):
        rows = np.flatnonzero(clause_counts > clause_index)
        mask[rows] &= clause_masks[offsets[rows] + clause_index]
    return mask
