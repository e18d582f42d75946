"""Conversion and indexing helpers for Arrow columns and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_PAIRS_PER_CHUNK = 1 << 21


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a column as a single contiguous array."""
    if isinstance(column, pa.ChunkedArray):
        return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    return column


def lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(whole(lists)).fill_null(0).to_numpy()


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column, returning the elements and the parent row index of each."""
    return whole(lists).flatten(), np.repeat(np.arange(len(lists)), lengths(lists))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)


def steps(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment, given the segment sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    values = whole(vectors).flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(
        len(vectors), len(values) // max(len(vectors), 1)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.full(num_rows, num_cols)), matrix.ravel()
    )


def lookup_indices(
    values: pa.Array | pa.ChunkedArray, value_set: pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is null or not found."""
    return (
        pc.index_in(whole(values), value_set, skip_nulls=True).fill_null(-1).to_numpy()
    )


def equi_join_indices(
    left: pa.Array, right: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of indices ``(i, j)`` where ``left[i] == right[j]``, ignoring nulls."""
    join_keys = pc.unique(left)
    left_codes = lookup_indices(left, join_keys)
    right_codes = lookup_indices(right, join_keys)
    matched_right = np.flatnonzero(right_codes >= 0)
    matched_right = matched_right[np.argsort(right_codes[matched_right], kind="stable")]
    match_starts = np.searchsorted(right_codes[matched_right], left_codes, "left")
    match_counts = (
        np.searchsorted(right_codes[matched_right], left_codes, "right") - match_starts
    )
    chunk_ids = np.cumsum(match_counts) // _MAX_PAIRS_PER_CHUNK
    for left_rows in np.split(
        np.arange(len(left)), np.flatnonzero(np.diff(chunk_ids)) + 1
    ):
        sizes = match_counts[left_rows]
        yield np.repeat(left_rows, sizes), matched_right[
            concat_ranges(match_starts[left_rows], sizes)
        ]
