"""Learned centres stored as a distributed table, for more cells than fit on one machine.

A small broadcast coarse quantizer (``guides``) partitions the space into regions. Each vector
belongs to one region and each centre is replicated to its nearest regions, so assignment is an
equi-join on region instead of a cross join. The replication factor is calibrated on pilot vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    lit,
    xxhash64,
    zeroifnull,
)

from vicinal.functions.checks import is_non_zero
from vicinal.kernels.arrays import to_list_array, to_matrix
from vicinal.kernels.clustering import (
    centroid_distances,
    cell_probe_costs,
    to_clustering_space,
    assign_cells,
)
from vicinal.operators import cell_walk, training
from vicinal.operators.cell_summaries import SelectivityContext
from vicinal.operators.centres import (
    BroadcastCentres,
    LearnedCentres,
    weighted_mean_aggregates,
    apply_member_deltas,
)
from vicinal.operators.probing import build_pilot_queries
from vicinal.operators.top_k import Scoring, tiled_hit_lists, top_k_join
from vicinal.plans.joins import fetch_join
from vicinal.plans.ordering import number_rows
from vicinal.plans.scratch import materialize, resolve_output_dir, stored
from vicinal.schema import KEY, Field

# Target fraction of vectors that are assigned to their true nearest centre.
ASSIGNMENT_RECALL = 0.99

_SEEDING_ROUNDS = 3
_SEEDING_REACH = 4


@dataclass(frozen=True)
class CentreTable(LearnedCentres):
    """Centres stored as ``(cell, name, members, centre)`` in the clustering space of ``guides``.

    :param reach: number of regions each centre is replicated to.
    """

    rows: DataFrame
    guides: BroadcastCentres
    reach: int

    @property
    def metric(self) -> str:
        return self.guides.metric

    @cached_property
    def _totals(self) -> tuple[int, int]:
        return tuple(self.rows.agg(count("*"), zeroifnull(F.sum("members"))).first())

    def __len__(self) -> int:
        return self._totals[0]

    @property
    def total_members(self) -> int:
        return self._totals[1]

    def frame(self) -> DataFrame:
        return self.rows

    def counted(self, entries: DataFrame, weight: Column | int = 1) -> CentreTable:
        zeroed = replace(
            self, rows=self.rows.withColumn("members", lit(0).cast("long"))
        )
        return zeroed.adjusted(entries.select("cell", lit(weight).alias("members")))

    def adjusted(self, deltas: DataFrame) -> CentreTable:
        return replace(self, rows=apply_member_deltas(self.rows, deltas))

    def assign(self, points: DataFrame) -> DataFrame:
        with_regions = (
            points
            if "groups" in points.columns
            else _assign_regions(points, self.guides)
        )
        queries = with_regions.selectExpr(
            f"{KEY} AS query_id", "1 AS k", "vector", "groups"
        )
        nearest = tiled_hit_lists(
            self._competing(), queries, self._scoring()
        ).selectExpr(
            f"query_id AS {KEY}", f"hits[0].{KEY} AS cell", "hits[0].score AS distance"
        )
        # Force a sort-merge join: Spark cannot estimate the result size and might broadcast it.
        return with_regions.drop("groups").join(nearest.hint("merge"), KEY)

    def route(self, queries: DataFrame, num_probes: int) -> DataFrame:
        with_minimums = queries.withColumns(
            {"least": lit(num_probes), "enough": lit(0.0)}
        )
        return cell_walk.route(
            SelectivityContext(with_minimums, self.rows), self.metric, self.guides.width
        )

    def moved(self, points: DataFrame) -> CentreTable:
        members = self.assign(points).select(
            "cell", _to_cell_space(self.metric).alias("vector")
        )
        means = (
            members.withColumn("members", lit(1))
            .groupBy("cell")
            .agg(*weighted_mean_aggregates("vector"))
        )
        previous = self.rows.selectExpr("cell", "name", "centre AS former")
        # Vectors can average to zero, which has no direction, so non-L2 metrics keep the old centre.
        keep_previous = (
            "centre IS NULL" if self.metric == "l2" else f"NOT {is_non_zero('centre')}"
        )
        update_exprs = (
            "zeroifnull(members) AS members",
            f"if({keep_previous}, former, centre) AS centre",
        )
        updated = previous.join(means.hint("merge"), "cell", "left").selectExpr(
            "cell", "name", *update_exprs
        )
        return replace(self, rows=_materialize_as_table(updated))

    def distances(self, pilots: np.ndarray) -> np.ndarray:
        return (
            self._nearest_to(pilots).toArrow().sort_by("query_id")["score"].to_numpy()
        )

    def turns(
        self, pilots: np.ndarray, pilot: np.ndarray, cell: np.ndarray
    ) -> np.ndarray:
        """Compute probe ranks in two scans: find each pair's cost, then count cells at or below it."""
        metric = self.metric
        sc = self.rows.sparkSession.sparkContext

        def sum_over_cells(
            batch_fn: Callable[..., np.ndarray], pair_values: np.ndarray
        ) -> np.ndarray:
            broadcast_inputs = sc.broadcast((pilots, pilot, pair_values))

            def sum_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                vectors, pilot_indices, values = broadcast_inputs.value
                totals = np.zeros(len(pilot_indices))
                for batch in batches:
                    costs = cell_probe_costs(
                        vectors, to_matrix(batch["centre"]), metric
                    )
                    totals += batch_fn(
                        costs, batch["cell"].to_numpy(), pilot_indices, values
                    )
                yield pa.record_batch({"pair": np.arange(len(totals)), "total": totals})

            partial_sums = self.rows.select("cell", "centre").mapInArrow(
                sum_partition, "pair long, total double"
            )
            return (
                partial_sums.groupBy("pair")
                .sum("total")
                .toArrow()
                .sort_by("pair")[1]
                .to_numpy()
            )

        return sum_over_cells(
            _count_costs_within_limits, sum_over_cells(_assigned_cell_cost, cell)
        ).clip(1)

    def calibrated(self, pilots: np.ndarray) -> CentreTable:
        """Return the table with the smallest ``reach`` that meets ``ASSIGNMENT_RECALL`` on the pilots."""
        if not len(pilots):
            return self
        nearest = fetch_join(
            self._nearest_to(pilots), self._as_points(), KEY, "query_id"
        )
        nearest_centres = (
            nearest.select("query_id", "vector").toArrow().sort_by("query_id")
        )
        regions, _ = assign_cells(pilots, self.guides.matrix, self.metric)
        ranks = self._regions().turns(
            to_matrix(nearest_centres["vector"]), np.arange(len(pilots)), regions
        )
        return replace(self, reach=math.ceil(np.quantile(ranks, ASSIGNMENT_RECALL)))

    def _as_points(self) -> DataFrame:
        return self.rows.selectExpr(f"cell AS {KEY}", "centre AS vector")

    def _nearest_to(self, pilots: np.ndarray) -> DataFrame:
        queries = build_pilot_queries(self.rows.sparkSession, pilots, 1)
        return top_k_join(self._as_points(), queries, self._scoring())

    def _regions(self) -> BroadcastCentres:
        """Return the coarse quantizer with the metric for points already in clustering space."""
        return replace(
            self.guides, metric="cosine" if self.metric == "cosine" else "l2"
        )

    def _competing(self) -> DataFrame:
        """Return ``(pk, vector, group)`` with one row per centre and region it is replicated to."""
        # Replicate cell 0 to every region so that every vector has at least one candidate.
        regions = f"if({KEY} = 0, sequence(0, {len(self.guides) - 1}), groups)"
        routed = self._regions().route(self._as_points(), self.reach)
        return materialize(
            routed.selectExpr(KEY, "vector", f"explode({regions}) AS group")
        )

    def _scoring(self) -> Scoring:
        metric = self.metric

        def compute_distances(points: pa.Table, centres: pa.Table) -> np.ndarray:
            return centroid_distances(
                to_matrix(points["vector"]), to_matrix(centres["vector"]), metric
            )

        return Scoring(compute_distances, 8 * self.guides.width + 128, {})


def learn_centre_table(
    points: DataFrame,
    field: Field,
    cells: int,
    distinct: int,
    iterations: int = training.DEFAULT_ITERATIONS,
) -> training.TrainingResult:
    """Train exactly ``cells`` centres with distributed k-means.

    Centres are seeded by k-means|| (Bahmani et al., 2012) from a sample proportional to ``cells``,
    then refined by ``iterations`` of k-means over all points. If there are fewer distinct vectors
    than cells, the extra centres are duplicates and their cells stay empty.
    """
    spark = points.sparkSession
    num_regions = min(math.isqrt(cells), training.max_broadcast_cells(spark, field))
    coarse_centres, pilots = training.learn_centres(
        points, field, num_regions, distinct, iterations=1
    )
    fraction = min(1.0, training.SAMPLE_PER_CELL * cells / max(1, distinct))
    hashed = points.select(xxhash64("vector").alias(KEY), "vector").where(
        is_non_zero("vector")
    )
    sample = hashed.where(col(KEY) <= (2 * fraction - 1) * 2.0**63).dropDuplicates(
        [KEY]
    )
    table = _seed_centres(
        _assign_regions(sample, coarse_centres), coarse_centres, cells
    ).calibrated(pilots)
    with_regions = _assign_regions(points.select(KEY, "vector"), coarse_centres)
    for _ in range(iterations):
        table = table.moved(with_regions)
    return training.TrainingResult(table.calibrated(pilots), pilots)


def _seed_centres(
    sample: DataFrame, coarse_centres: BroadcastCentres, cells: int
) -> CentreTable:
    """Extend the coarse centres in rounds, sampling by squared distance to the nearest seed.

    Each vector gets an exponentially distributed sort key with its weight as the rate. Taking the
    smallest keys gives an exact number of seeds, so there is no oversampled set to recluster on a
    single machine.
    """
    table = CentreTable(coarse_centres.frame(), coarse_centres, _SEEDING_REACH)
    num_seeds = len(coarse_centres)
    rate = "distance" if coarse_centres.metric == "cosine" else "distance * distance"
    for rounds_left in range(_SEEDING_ROUNDS, 0, -1):
        assigned = (
            coarse_centres.assign(sample)
            if num_seeds == len(coarse_centres)
            else table.assign(sample)
        )
        uniform = f"(pmod(xxhash64({rounds_left}, {KEY}), {2**52}) + 1) / {2**52}"
        candidates = assigned.where("distance > 1e-9").selectExpr(
            "vector", f"struct(-ln({uniform}) / ({rate}), {KEY}) AS clock"
        )
        round_size = math.ceil((cells - num_seeds) / rounds_left)
        selected = number_rows(materialize(candidates), "clock", "turn").where(
            col("turn") < round_size
        )
        seeds = _to_centre_rows(
            selected, col("turn") + num_seeds, _to_cell_space(coarse_centres.metric)
        )
        table = replace(table, rows=_materialize_as_table(table.rows.union(seeds)))
        num_seeds = len(table)
    if num_seeds < cells:
        cell_ids = expr(f"explode(sequence(cell, {cells - 1}, {num_seeds}))")
        padded = table.rows.withColumn("turn", cell_ids)
        table = replace(
            table,
            rows=_materialize_as_table(
                _to_centre_rows(padded, col("turn"), col("centre"))
            ),
        )
    return table


def _to_centre_rows(df: DataFrame, cell: Column, centre: Column) -> DataFrame:
    projected = df.select(
        cell.cast("int"), cell.cast("int"), lit(0).cast("long"), centre
    )
    return projected.toDF("cell", "name", "members", "centre")


def _assign_regions(points: DataFrame, coarse_centres: BroadcastCentres) -> DataFrame:
    """Add ``groups``, a single-element array holding each point's region."""
    assigned = coarse_centres.assign(points).withColumn("groups", array("cell"))
    return materialize(assigned.drop("cell", "distance"))


def _to_cell_space(metric: str) -> Column:
    @arrow_udf("array<double>")
    def transform_vectors(vectors: pa.Array) -> pa.Array:
        return to_list_array(to_clustering_space(to_matrix(vectors), metric))

    return transform_vectors("vector")


def _materialize_as_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to a table. Unlike a checkpoint, this resets the size estimate that joins inflate."""
    return stored(df, resolve_output_dir(df.sparkSession))


def _assigned_cell_cost(
    costs: np.ndarray, cells: np.ndarray, pilot: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    order = np.argsort(cells)
    column_idx = order[np.searchsorted(cells[order], wanted).clip(None, len(cells) - 1)]
    return np.where(cells[column_idx] == wanted, costs[pilot, column_idx], 0.0)


def _count_costs_within_limits(
    costs: np.ndarray, _: np.ndarray, pilot: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    counts = np.zeros(len(pilot))
    for pilot_idx, sorted_costs in enumerate(np.sort(costs, axis=1)):
        counts[pilot == pilot_idx] = np.searchsorted(
            sorted_costs, limits[pilot == pilot_idx], "right"
        )
    return counts
