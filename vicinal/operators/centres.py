"""Cell centres: vector assignment, query routing and k-means updates.

Points are DataFrames of ``(pk, vector, ...)`` and queries are DataFrames of ``(query_id, vector, ...)``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull, lit, zeroifnull

from vicinal.kernels.arrays import to_list_array, to_matrix, whole
from vicinal.kernels.clustering import (
    accumulate_cell_sums,
    rank_cells,
    to_clustering_space,
    chunks,
    assign_cells,
)
from vicinal.kernels.codecs import Decoder
from vicinal.kernels.residuals import RESIDUAL_TYPE, pack_residuals, unpack_residuals
from vicinal.operators.top_k import Scoring, top_k_hit_lists
from vicinal.plans.joins import lookup_join, semi_join
from vicinal.plans.ordering import number_rows
from vicinal.plans.scratch import materialize, resolve_output_dir, stored
from vicinal.plans.sizing import collect_if_small, shuffle_parallelism
from vicinal.schema import KEY, Field


class Centres(ABC):
    """Cell centres with zero-based IDs. Distance ties are broken by the lowest cell ID."""

    @staticmethod
    def of(df: DataFrame, field: Field) -> Centres:
        """Build centres from ``(cell, name, members, centre)``, broadcasting them if small enough."""
        table = collect_if_small(df, 8 * field.dims)
        if table is None:
            return ShuffledCentres(materialize(df), field)
        return BroadcastCentres(df.sparkSession, table.sort_by("cell"), field.metric)

    @staticmethod
    def of_groups(points: DataFrame, group_col: str, field: Field) -> Centres:
        """Build one mean centre per non-null value of ``group_col``, with IDs in value order."""
        members = points.where(isnotnull(group_col)).withColumn("members", lit(1))
        means = members.groupBy(col(group_col).alias("name")).agg(
            *weighted_mean_aggregates("vector")
        )
        table = collect_if_small(means, 8 * field.dims)
        if table is None:
            return ShuffledCentres(number_rows(means, "name", "cell"), field)
        cell_ids = pa.array(np.arange(len(table), dtype=np.int32))
        numbered = table.sort_by("name").add_column(0, "cell", cell_ids)
        return BroadcastCentres(points.sparkSession, numbered, field.metric)

    @abstractmethod
    def frame(self) -> DataFrame:
        """Return the centres as ``(cell, name, members, centre)``."""

    @abstractmethod
    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's nearest ``cell`` and its ``distance``. Return no rows if there are no cells."""

    @abstractmethod
    def route(self, queries: DataFrame, num_probes: int) -> DataFrame:
        """Add ``groups`` to each query: its ``num_probes`` nearest cells, nearest first."""

    @abstractmethod
    def moved(self, points: DataFrame) -> Centres:
        """Run one k-means iteration, updating each centre to the mean of its assigned points."""

    def named(self, df: DataFrame) -> DataFrame:
        """Replace the ID in ``cell`` with the cell's name. ``df`` must have ``pk`` and ``cell``."""
        with_names = lookup_join(df, self.frame().select("cell", "name"), "cell", KEY)
        return with_names.withColumn("cell", col("name")).select(df.columns)

    def with_residuals(self, assigned: DataFrame, metric: str, codec: str) -> DataFrame:
        """Encode each assigned point's ``vector`` as a residual from the centre of its ``cell``."""
        with_centre_refs, resolve_centres = self._anchored(assigned)

        @arrow_udf(RESIDUAL_TYPE)
        def encode(vectors: pa.Array, centre_refs: pa.Array) -> pa.Array:
            return pack_residuals(
                to_matrix(vectors), resolve_centres(centre_refs), metric, codec
            )

        return with_centre_refs.withColumn("vector", encode("vector", "_anchor")).drop(
            "_anchor"
        )

    def restoring(self, entries: DataFrame, codec: str) -> tuple[DataFrame, Decoder]:
        """Return :meth:`with_residuals` rows prepared for decoding, and a decoder for ``vector``."""
        with_centre_refs, resolve_centres = self._anchored(entries)

        def decode(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
            packed = whole(vectors)
            return unpack_residuals(
                packed, resolve_centres(packed.field("anchor")), codec
            )

        vector = col("vector").withField("anchor", col("_anchor"))
        return with_centre_refs.withColumn("vector", vector).drop("_anchor"), decode

    def _anchored(self, df: DataFrame) -> tuple[DataFrame, Decoder]:
        """Return ``df`` with an ``_anchor`` column, and a function resolving it to the cell's centre."""
        df = materialize(df)
        used_centres = semi_join(self.frame(), df.select("cell").distinct())
        centre_lookup = materialize(
            used_centres.selectExpr("cell", "centre AS _anchor")
        )
        return lookup_join(df, centre_lookup, "cell", KEY), to_matrix


class LearnedCentres(Centres):
    """Centres in the clustering space of a ``metric``, with a member count for each cell."""

    @abstractmethod
    def __len__(self) -> int: ...

    @property
    @abstractmethod
    def total_members(self) -> int: ...

    @abstractmethod
    def counted(self, entries: DataFrame, weight: Column | int = 1) -> Self:
        """Return the centres with ``members`` recomputed by counting ``entries`` per ``cell``.

        :param weight: number of members each row represents.
        """

    @abstractmethod
    def adjusted(self, deltas: DataFrame) -> Self:
        """Return the centres with signed ``(cell, members)`` deltas applied to their counts."""

    @abstractmethod
    def distances(self, pilots: np.ndarray) -> np.ndarray:
        """Return the distance from each of a small set of pilot vectors to its nearest centre."""

    @abstractmethod
    def turns(
        self, pilots: np.ndarray, pilot: np.ndarray, cell: np.ndarray
    ) -> np.ndarray:
        """Return the cell's 1-based probe rank for each (pilot index, cell ID) pair."""


@dataclass(frozen=True)
class BroadcastCentres(LearnedCentres):
    """Centres broadcast to every task as a single matrix.

    :param learned: whether the centres are means in the metric's clustering space, where
        large-norm vectors do not dominate. Supplied centres are plain means, and their distances
        are compared at the 6 decimal places that searches report.
    """

    spark: SparkSession
    table: pa.Table
    metric: str
    learned: bool = False

    @classmethod
    def from_matrix(
        cls, spark: SparkSession, matrix: np.ndarray, metric: str
    ) -> BroadcastCentres:
        """Build initial centres for training, using each cell's ID as its name."""
        cell_ids = np.arange(len(matrix), dtype=np.int32)
        members = np.zeros(len(matrix), np.int64)
        columns = {
            "cell": cell_ids,
            "name": cell_ids,
            "members": members,
            "centre": to_list_array(matrix),
        }
        return cls(spark, pa.table(columns), metric, learned=True)

    @cached_property
    def matrix(self) -> np.ndarray:
        return to_matrix(self.table["centre"])

    @property
    def members(self) -> np.ndarray:
        return self.table["members"].to_numpy()

    @property
    def total_members(self) -> int:
        return int(self.members.sum())

    @property
    def width(self) -> int:
        return self.matrix.shape[1]

    @cached_property
    def shared(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(self.matrix)

    def __len__(self) -> int:
        return len(self.table)

    def frame(self) -> DataFrame:
        return self.spark.createDataFrame(self.table)

    def counted(self, entries: DataFrame, weight: Column | int = 1) -> BroadcastCentres:
        return self._with_column("members", self._by_cell(entries, F.sum(lit(weight))))

    def adjusted(self, deltas: DataFrame) -> BroadcastCentres:
        return self._with_column(
            "members", self.members + self._by_cell(deltas, F.sum("members"))
        )

    def distances(self, pilots: np.ndarray) -> np.ndarray:
        return assign_cells(pilots, self.matrix, self.metric)[1]

    def turns(
        self, pilots: np.ndarray, pilot: np.ndarray, cell: np.ndarray
    ) -> np.ndarray:
        return np.argsort(rank_cells(pilots, self.matrix, self.metric))[pilot, cell] + 1

    def assign(self, points: DataFrame) -> DataFrame:
        broadcast_centres = self.shared
        metric = self.metric
        rounded = not self.learned

        @arrow_udf("struct<cell: int, distance: double>")
        def nearest_centre(vectors: pa.Array) -> pa.Array:
            assignments = assign_cells(
                to_matrix(vectors), broadcast_centres.value, metric, rounded
            )
            return pa.StructArray.from_arrays(assignments, ["cell", "distance"])

        assigned = self._unless_empty(points).withColumn(
            "nearest", nearest_centre("vector")
        )
        return assigned.select(*points.columns, "nearest.*")

    def route(self, queries: DataFrame, num_probes: int) -> DataFrame:
        broadcast_centres = self.shared
        metric = self.metric
        rounded = not self.learned

        @arrow_udf("array<int>")
        def nearest_centres(vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            centres = broadcast_centres.value
            nearest = [
                rank_cells(matrix[chunk], centres, metric, rounded)[
                    :, :num_probes
                ].astype(np.int32)
                for chunk in chunks(len(matrix), len(centres))
            ]
            return to_list_array(np.concatenate(nearest))

        return self._unless_empty(queries).withColumn(
            "groups", nearest_centres("vector")
        )

    def moved(self, points: DataFrame) -> BroadcastCentres:
        broadcast_centres = self.shared
        metric = self.metric
        learned = self.learned

        def compute_partial_means(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            centres = broadcast_centres.value
            sums = np.zeros_like(centres)
            counts = np.zeros(len(centres), np.int64)
            for batch in batches:
                vectors = to_matrix(batch["vector"])
                cells, _ = assign_cells(vectors, centres, metric, rounded=not learned)
                members = to_clustering_space(vectors, metric) if learned else vectors
                accumulate_cell_sums(sums, counts, members, cells)
            cells = np.flatnonzero(counts).astype(np.int32)
            means = to_list_array(sums[cells] / counts[cells, None])
            yield pa.record_batch(
                {"cell": cells, "members": counts[cells], "mean": means}
            )

        # Coalesce to limit the shuffle: each task emits a mean per cell, however many rows it read.
        vectors = (
            self._unless_empty(points)
            .select("vector")
            .coalesce(4 * shuffle_parallelism(self.spark))
        )
        partial_means = vectors.mapInArrow(
            compute_partial_means, "cell int, members long, mean array<double>"
        )
        means = (
            partial_means.groupBy("cell")
            .agg(*weighted_mean_aggregates("mean"))
            .toArrow()
        )
        matrix = self.matrix.copy()
        members = np.zeros(len(self), np.int64)
        if len(means):
            cells = means["cell"].to_numpy()
            matrix[cells], members[cells] = to_matrix(means["centre"]), means["members"]
        return self._with_column("centre", to_list_array(matrix))._with_column(
            "members", members
        )

    def _anchored(self, df: DataFrame) -> tuple[DataFrame, Decoder]:
        broadcast_centres = self.shared
        with_centre_refs = df.withColumn("_anchor", col("cell"))
        return with_centre_refs, lambda cells: broadcast_centres.value[cells.to_numpy()]

    def _by_cell(self, df: DataFrame, agg_expr: Column) -> np.ndarray:
        cells, totals = df.groupBy("cell").agg(agg_expr).toArrow().columns
        totals_by_cell = np.zeros(len(self), np.int64)
        totals_by_cell[cells.to_numpy()] = totals
        return totals_by_cell

    def _with_column(
        self, name: str, values: pa.Array | np.ndarray
    ) -> BroadcastCentres:
        position = self.table.column_names.index(name)
        return replace(
            self, table=self.table.set_column(position, name, pa.array(values))
        )

    def _unless_empty(self, df: DataFrame) -> DataFrame:
        return df if len(self) else df.limit(0)


@dataclass(frozen=True)
class ShuffledCentres(Centres):
    """Centres that are too large to broadcast. Nearest-centre lookups use the tiled top-k join."""

    rows: DataFrame
    field: Field

    def frame(self) -> DataFrame:
        return self.rows.selectExpr("int(cell) AS cell", "name", "members", "centre")

    def assign(self, points: DataFrame) -> DataFrame:
        nearest = self._nearest(
            points.withColumnRenamed(KEY, "query_id"), 1
        ).selectExpr(
            f"query_id AS {KEY}", "hits[0].pk AS cell", "hits[0].score AS distance"
        )
        return points.join(nearest, KEY)

    def route(self, queries: DataFrame, num_probes: int) -> DataFrame:
        nearest = self._nearest(queries, num_probes).selectExpr(
            "query_id", "hits.pk AS groups"
        )
        return queries.join(nearest, "query_id")

    def moved(self, points: DataFrame) -> ShuffledCentres:
        members = self.assign(points).withColumn("members", lit(1))
        means = members.groupBy("cell").agg(*weighted_mean_aggregates("vector"))
        previous = self.frame().selectExpr("cell", "name", "centre AS former")
        updated = previous.join(means, "cell", "left").selectExpr(
            "cell",
            "name",
            "zeroifnull(members) AS members",
            "coalesce(centre, former) AS centre",
        )
        # Unlike a checkpoint, writing a table also resets the size estimate that joins inflate.
        return replace(
            self, rows=stored(updated, resolve_output_dir(updated.sparkSession))
        )

    def _nearest(self, queries: DataFrame, k: int) -> DataFrame:
        centres = self.frame().selectExpr(f"cell AS {KEY}", "centre AS vector")
        top_k_queries = queries.select("query_id", lit(k).alias("k"), "vector")
        return top_k_hit_lists(centres, top_k_queries, Scoring.of(self.field, {}))


def apply_member_deltas(centres: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add signed ``(cell, members)`` deltas to the member counts in ``centres``."""
    net_deltas = deltas.groupBy("cell").agg(F.sum("members").alias("_net"))
    members = col("members") + zeroifnull("_net")
    return (
        centres.join(net_deltas, "cell", "left")
        .withColumn("members", members)
        .drop("_net")
    )


def weighted_mean_aggregates(vector_col: str) -> tuple[Column, Column]:
    """Return aggregates for total ``members`` and ``centre``, the mean vector weighted by ``members``."""
    mean = Summarizer.mean(
        array_to_vector(col(vector_col)), col("members").cast("double")
    )
    return F.sum("members").alias("members"), vector_to_array(mean).alias("centre")
