"""Empirical calibration of the number of cells a query must probe to reach a target recall."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, struct

from vicinal.kernels.arrays import sizes_to_offsets, to_list_array, to_matrix
from vicinal.kernels.clustering import (
    centroid_distances,
    cell_probe_costs,
    to_clustering_space,
    chunks,
    argsort_top_k,
)
from vicinal.kernels.codecs import Decoder
from vicinal.operators.centres import BroadcastCentres
from vicinal.operators.top_k import Scoring, top_k_join
from vicinal.operators.training import TrainingResult
from vicinal.schema import KEY, Field

# The values of k for which probe counts are calibrated.
_DEPTHS = (10, 20, 50, 100)
# Vectors within this fraction of the cell radius of each other count as near-duplicates.
_COPY_RADIUS = 0.45


def to_ranking_field(field: Field) -> Field:
    """Return the field with the simplest metric that produces the same ranking."""
    return field.with_metric("ip") if field.metric == "mips_l2" else field


def build_pilot_queries(spark: SparkSession, pilots: np.ndarray, k: int) -> DataFrame:
    """Convert pilot vectors to ``(query_id, k, vector)`` queries, with IDs starting at 0."""
    k_values = np.full(len(pilots), k, np.int32)
    columns = {
        "query_id": np.arange(len(pilots)),
        "k": k_values,
        "vector": to_list_array(pilots),
    }
    return spark.createDataFrame(pa.table(columns))


def find_neighbour_cells(
    entries: DataFrame, pilots: np.ndarray, k: int, scoring: Scoring
) -> DataFrame:
    """Return ``(query_id, rank, cell)`` for the ``k`` exact nearest neighbours of each pilot."""
    queries = build_pilot_queries(entries.sparkSession, pilots, k)
    hits = top_k_join(entries.selectExpr(f"cell AS {KEY}", "vector"), queries, scoring)
    return hits.selectExpr("query_id", "rank", f"{KEY} AS cell")


def leave_one_out_scoring(
    training: TrainingResult, field: Field, decode: Decoder
) -> Scoring:
    """Build a scoring that excludes each pilot's own stored vector and its near-duplicates.

    These always fall in the pilot's cell, so they would make a single probe appear sufficient.
    """
    centres, pilots = training
    metric, min_distance = centres.metric, 0.0
    if len(pilots):
        cell_radius = np.median(centres.distances(pilots))
        min_distance = cell_radius * (
            _COPY_RADIUS**2 if metric == "cosine" else _COPY_RADIUS
        )

    def is_not_duplicate(
        query_vectors: pa.Array, stored_vectors: pa.Array
    ) -> np.ndarray:
        points = to_clustering_space(decode(stored_vectors), metric)
        return (
            centroid_distances(to_matrix(query_vectors), points, metric) > min_distance
        )

    return Scoring.of(to_ranking_field(field), {"vector": is_not_duplicate}, decode)


def calibrate_probes(
    entries: DataFrame, training: TrainingResult, recall: float, scoring: Scoring
) -> dict[str, int]:
    """Return the minimum probe count that reaches ``recall`` on the pilots, for several ``k``.

    Runs one exact search over ``entries (cell, vector)``. Poorly clustered data therefore gets
    more probes instead of lower recall.
    """
    centres, pilots = training
    probe_all_cells = {str(_DEPTHS[-1]): len(centres)}
    if len(centres) == 1 or not len(pilots) or recall == 1:
        return probe_all_cells
    neighbours = find_neighbour_cells(entries, pilots, _DEPTHS[-1], scoring).toArrow()
    if not len(neighbours):
        return probe_all_cells
    pilot_ids, ranks, cell_ids = (column.to_numpy() for column in neighbours.columns)
    probe_ranks = centres.turns(pilots, pilot_ids, cell_ids)
    return {
        str(k): math.ceil(np.quantile(probe_ranks[ranks <= k], recall)) for k in _DEPTHS
    }


def route_by_recall(
    queries: DataFrame,
    centres: BroadcastCentres,
    probes: Mapping[str, int],
    effort: Column | int = 1,
    least_rows: int = 0,
) -> DataFrame:
    """Add ``groups``, the cells each query probes: ``effort`` times the calibrated number.

    A query probes more cells if those contain fewer than ``max(k, least_rows)`` rows.
    """
    cell_sizes = centres.members
    broadcast_centres = centres.shared
    metric = centres.metric
    mean_size = max(1.0, cell_sizes.mean())

    def select_cells(batch: pa.StructArray) -> pa.Array:
        costs = cell_probe_costs(
            to_matrix(batch.field("vector")), broadcast_centres.value, metric
        )
        min_probes, k = (
            batch.field(name).to_numpy()[:, None] for name in ("least", "k")
        )
        min_rows = np.maximum(k, least_rows)
        depth = int(min_probes.max()) + 1
        while True:
            depth = min(2 * depth, len(cell_sizes))
            order = argsort_top_k(costs, depth)
            row_counts = cell_sizes[order]
            # Cap the counts so that one cell full of duplicates cannot use up the row budget.
            capped = np.minimum(row_counts, 2 * mean_size)
            is_needed = (np.arange(depth) < min_probes) | (
                capped.cumsum(axis=1) - capped < min_rows
            )
            if depth == len(cell_sizes) or not is_needed[:, -1].any():
                break
        probe_mask = is_needed & (row_counts > 0)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(probe_mask.sum(axis=1)), order[probe_mask].astype(np.int32)
        )

    @arrow_udf("array<int>")
    def probed_cells(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                select_cells(batch[chunk])
                for chunk in chunks(len(batch), len(cell_sizes))
            ]
        )

    probe_args = struct(
        "vector", "k", (num_probes_for_k(probes) * effort).alias("least")
    )
    return queries.withColumn("groups", probed_cells(probe_args))


def num_probes_for_k(probes: Mapping[str, int]) -> Column:
    """Return the probe count for a query's ``k``, scaled linearly past the largest calibrated k."""
    by_depth = sorted((int(depth), count) for depth, count in probes.items())
    cases = " ".join(f"WHEN k <= {depth} THEN {count}" for depth, count in by_depth)
    depth, count = by_depth[-1]
    return expr(f"CASE {cases} ELSE ceil(k / {depth} * {count}) END")
