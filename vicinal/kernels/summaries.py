"""Per-cell histograms of a field, and cardinality estimates for filter predicates.

A histogram is a list of ``(low, high, members, values)`` bins, where ``members`` is the row count
and ``values`` the distinct count. A value never spans bins, so frequent values have exact counts.
Estimates are approximate, but are 0 only when no row matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vicinal.kernels.arrays import flatten_lists, lengths, sizes_to_offsets, whole

NUM_BINS = 32
BIN_FIELDS = ("low", "high", "members", "values")


def build_histograms(
    cells: np.ndarray, num_cells: int, values: pa.Array
) -> pa.ListArray:
    """Build an equi-depth histogram for each of ``num_cells`` cells, ignoring nulls and NaN."""
    rows = pa.table({"cell": cells, "value": values})
    non_null = rows.filter(pc.invert(pc.is_null(values, nan_is_null=True)))
    value_counts = non_null.group_by(["cell", "value"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    value_counts = value_counts.sort_by([("cell", "ascending"), ("value", "ascending")])
    cell = value_counts["cell"].to_numpy()
    counts = value_counts["count_all"].to_numpy()
    cell_start = np.searchsorted(cell, cell)
    offsets = counts.cumsum() - counts
    depth_bins = (
        (offsets - offsets[cell_start])
        * NUM_BINS
        // np.bincount(cell, counts, num_cells)[cell]
    )
    low_cardinality = np.bincount(cell, minlength=num_cells)[cell] <= NUM_BINS
    bin_ids = cell * NUM_BINS + np.where(
        low_cardinality, np.arange(len(cell)) - cell_start, depth_bins
    )
    starts = np.flatnonzero(np.diff(bin_ids, prepend=-1))
    num_distinct = np.diff(starts, append=len(cell))
    sorted_values = whole(value_counts["value"])
    lows = sorted_values.take(starts)
    highs = sorted_values.take(starts + num_distinct - 1)
    row_counts = np.add.reduceat(counts, starts)
    bins = pa.StructArray.from_arrays(
        [lows, highs, row_counts, num_distinct], BIN_FIELDS
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(cell[starts], minlength=num_cells)), bins
    )


def rows_reaching(bounds: pa.Array, summaries: pa.Array) -> np.ndarray:
    """Estimate the rows with ``value >= bound`` per query and cell; infinite for a null bound."""
    bins, cell = flatten_lists(summaries)
    distinct, inverse = np.unique(np.asarray(bounds.fill_null(0)), return_inverse=True)
    row_counts = bins.field("members").to_numpy()
    estimates = []
    # When a bound falls inside a bin, assume that half of the bin's rows match.
    for edge, rows in ("low", row_counts // 2), ("high", row_counts - row_counts // 2):
        stop = np.searchsorted(distinct, np.asarray(bins.field(edge)), "right")
        estimates.append(
            _accumulate_bin_ranges(0, stop, cell, rows, (len(distinct), len(summaries)))
        )
    return np.where(
        np.asarray(bounds.is_null())[:, None], np.inf, sum(estimates)[inverse]
    )


def rows_among(clauses: pa.Array, summaries: pa.Array) -> np.ndarray:
    """Estimate the number of rows matching each ``IN`` list, per clause and cell."""
    bins, cell = flatten_lists(summaries)
    values, clause_idx = flatten_lists(clauses)
    distinct, inverse = np.unique(np.asarray(values.drop_null()), return_inverse=True)
    start = np.searchsorted(distinct, np.asarray(bins.field("low")), "left")
    stop = np.searchsorted(distinct, np.asarray(bins.field("high")), "right")
    rows_per_value = -(
        -bins.field("members").to_numpy() // bins.field("values").to_numpy()
    )
    by_value = _accumulate_bin_ranges(
        start, stop, cell, rows_per_value, (len(distinct), len(summaries))
    )
    estimates = np.zeros((len(clauses), len(summaries)))
    np.add.at(estimates, clause_idx[np.asarray(values.is_valid())], by_value[inverse])
    return estimates


def product_by_query(clauses: pa.Array, selectivities: np.ndarray) -> np.ndarray:
    """Multiply the ``selectivities`` of each query's clauses; a query with no clauses gets 1."""
    product = np.ones((len(clauses), selectivities.shape[1]))
    np.multiply.at(
        product, np.repeat(np.arange(len(clauses)), lengths(clauses)), selectivities
    )
    return product


def _accumulate_bin_ranges(
    start: np.ndarray | int,
    stop: np.ndarray,
    cell: np.ndarray,
    counts: np.ndarray,
    shape: tuple,
) -> np.ndarray:
    """Add each bin's count to rows ``[start, stop)`` of its cell's column."""
    deltas = np.zeros((shape[0] + 1, shape[1]), np.int64)
    np.add.at(deltas, (start, cell), counts)
    np.add.at(deltas, (stop, cell), -counts)
    return deltas[:-1].cumsum(axis=0)
