"""Assign each row to a leaf of a k-means tree, growing the tree to fit the table.

A tree fitted on a single sample has a fixed number of leaves, so leaf sizes would grow with the
table. Oversized leaves are therefore split by further rounds of k-means, each in its own task.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from vicinal.kernels.arrays import to_list_array, to_matrix
from vicinal.llm.kmeans_tree import KMeansTree, attach_children, split_leaf
from vicinal.plans.scratch import local_frame
from vicinal.plans.sizing import CENTRE_BYTES

_log = logging.getLogger(__name__)

_CHILDREN_SCHEMA = "leaf int, centre array<double>, spread double"


class TreeIndex(NamedTuple):
    """Broadcast :class:`KMeansTree` arrays, the rows with their ``leaf``, and per-leaf counts."""

    tree: Broadcast
    rows: DataFrame
    sizes: np.ndarray


def build_tree_index(
    rows: DataFrame, tree: KMeansTree, branching: int, leaf_rows: int, extra_levels: int
) -> TreeIndex:
    """Assign a leaf to each of ``rows (vec_id, embedding)``. The input is scanned several times.

    A leaf is oversized if its row count exceeds both ``branching * leaf_rows`` and the square root
    of the total row count. It is split using a hash sample of about ``branching * leaf_rows`` rows.
    The largest leaves are split first, as long as the centroids fit in
    ``spark.vicinal.centreBytes``; a leaf that is not split keeps all its rows.
    """
    max_nodes = CENTRE_BYTES.of(rows.sparkSession) // tree.centre[0].nbytes
    index = _assign_leaves(rows, tree)
    sample_size = branching * leaf_rows
    for _ in range(extra_levels):
        max_splits = max(0, max_nodes - len(tree.leaf)) // branching
        leaves_by_size = np.argsort(-index.sizes, kind="stable")
        oversized = leaves_by_size[
            index.sizes[leaves_by_size]
            > max(sample_size, math.isqrt(index.sizes.sum()))
        ]
        if len(oversized) > max_splits:
            _log.warning(
                "%s leaves %d leaves crowded",
                CENTRE_BYTES.key,
                len(oversized) - max_splits,
            )
            oversized = oversized[:max_splits]
        if not len(oversized):
            break
        children = _split_oversized_leaves(index, oversized, branching, sample_size)
        if not len(children):
            break
        centroids = to_matrix(children["centre"])
        spreads = children["spread"].to_numpy()
        tree = attach_children(tree, children["leaf"].to_numpy(), centroids, spreads)
        index = _assign_leaves(rows, tree)
    return index


def _assign_leaves(rows: DataFrame, tree: KMeansTree) -> TreeIndex:
    broadcast_tree = rows.sparkSession.sparkContext.broadcast(tuple(tree))

    def add_leaf_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = KMeansTree(*broadcast_tree.value).leaf_of(
                to_matrix(batch["embedding"])
            )
            yield batch.append_column("leaf", pa.array(leaves))

    indexed_rows = rows.mapInArrow(
        add_leaf_column, rows.selectExpr("*", "int(NULL) AS leaf").schema
    )
    leaf_counts = indexed_rows.groupBy("leaf").count().toArrow()
    leaf_sizes = np.zeros(tree.leaves, np.int64)
    leaf_sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
    return TreeIndex(broadcast_tree, indexed_rows, leaf_sizes)


def _split_oversized_leaves(
    index: TreeIndex, oversized: np.ndarray, branching: int, sample_size: int
) -> pa.Table:
    """Return ``(leaf, centre, spread)`` for up to ``branching`` children per ``oversized`` leaf."""

    def fit_children(sample: pa.Table) -> pa.Table:
        centroids, spreads = split_leaf(
            to_matrix(sample.sort_by("vec_id")["embedding"]), branching
        )
        parent = sample["leaf"][: len(centroids)]
        return pa.table(
            {"leaf": parent, "centre": to_list_array(centroids), "spread": spreads}
        )

    cutoffs = (2 * sample_size / index.sizes[oversized] - 1) * 2.0**63
    cutoff_rows = list(zip(oversized.tolist(), cutoffs.tolist()))
    cutoffs_df = local_frame(
        index.rows.sparkSession, cutoff_rows, "leaf int, cutoff double"
    )
    samples = index.rows.join(broadcast(cutoffs_df), "leaf").where(
        "xxhash64(vec_id, leaf) <= cutoff"
    )
    return (
        samples.groupBy("leaf")
        .applyInArrow(fit_children, _CHILDREN_SCHEMA)
        .toArrow()
        .sort_by("leaf")
    )
