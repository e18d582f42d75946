"""K-means training of cell centroids, using the same algorithm for any dataset size."""

from __future__ import annotations

import logging
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, xxhash64

from vicinal.errors import InvalidArgument
from vicinal.functions.checks import is_non_zero
from vicinal.kernels.arrays import to_list_array, to_matrix
from vicinal.kernels.clustering import POLAR, init_centroids
from vicinal.kernels.measures import normalize_rows
from vicinal.operators.centres import BroadcastCentres, LearnedCentres
from vicinal.plans.sizing import CENTRE_BYTES
from vicinal.schema import Field

log = logging.getLogger(__name__)

DEFAULT_ITERATIONS = 3
NUM_PILOT_QUERIES = 256
SAMPLE_PER_CELL = 32

# Caps the initialization sample at this multiple of the centroids' byte budget.
_OVERSAMPLING_FACTOR = 2


class PointCounts(NamedTuple):
    """Total and approximate distinct point counts; duplicates should not add cells."""

    rows: int
    distinct: int

    @classmethod
    def of(cls, points: DataFrame) -> PointCounts:
        counts = points.selectExpr(
            "count(*)", "approx_count_distinct(xxhash64(vector))"
        )
        return cls(*counts.first())


class TrainingResult(NamedTuple):
    """Trained centroids and a sample of distinct vectors to use as pilot queries."""

    centres: LearnedCentres
    pilots: np.ndarray


def clustering_metric(field: Field) -> str:
    """Return a field's clustering metric. Inner product is not a distance, so it uses ``POLAR``."""
    return field.metric if field.metric in ("cosine", "l2") else POLAR


def max_broadcast_cells(spark: SparkSession, field: Field) -> int:
    """Return the number of centroids that fit in the session's centroid broadcast budget."""
    return max(1, CENTRE_BYTES.of(spark) // (8 * field.dims))


def default_num_cells(spark: SparkSession, field: Field, num_vectors: int) -> int:
    """Return ``sqrt(num_vectors)``, capped by the broadcast budget.

    The square root balances routing cost against scan cost.
    """
    ideal_cells = max(1, math.isqrt(num_vectors))
    max_cells = max_broadcast_cells(spark, field)
    if ideal_cells > max_cells:
        log.warning(
            "%s allows only %d of the ideal %d cells",
            CENTRE_BYTES.key,
            max_cells,
            ideal_cells,
        )
    return min(ideal_cells, max_cells)


def sample_size(spark: SparkSession, field: Field, cells: int) -> int:
    """Return the number of vectors to sample when initializing ``cells`` centroids."""
    return min(
        cells * SAMPLE_PER_CELL,
        _OVERSAMPLING_FACTOR * max_broadcast_cells(spark, field),
    )


def learn_centres(
    points: DataFrame,
    field: Field,
    cells: int,
    distinct: int,
    iterations: int = DEFAULT_ITERATIONS,
) -> TrainingResult:
    """Train ``cells`` centroids, or fewer if there are not enough distinct vectors.

    ``distinct`` is the approximate number of distinct vectors. Only initialization uses a bounded
    sample; each of the k-means ``iterations`` runs over all points.
    """
    spark = points.sparkSession
    if not 1 <= cells <= (max_cells := max_broadcast_cells(spark, field)):
        raise InvalidArgument(
            f"{CENTRE_BYTES.key} allows from 1 to {max_cells} cells, not {cells}"
        )
    sample = shuffled_sample(
        points, "vector", sample_size(spark, field, cells) + NUM_PILOT_QUERIES, distinct
    )
    metric = clustering_metric(field)
    initial_centroids = init_centroids(
        sample if len(sample) else np.zeros((1, field.dims)), cells, metric
    )
    centroids = BroadcastCentres.from_matrix(spark, initial_centroids, metric)
    for _ in range(iterations):
        centroids = centroids.moved(points)
    return TrainingResult(centroids, sample[:NUM_PILOT_QUERIES])


def compute_cell_stats(centroids: BroadcastCentres, points: DataFrame) -> DataFrame:
    """Return ``(cell, centre, members, mean_distance)`` for non-empty cells, renumbered from 0."""
    aggregates = count("*").alias("members"), avg("distance").alias("mean_distance")
    cell_stats = (
        centroids.assign(points)
        .groupBy("cell")
        .agg(*aggregates)
        .toArrow()
        .sort_by("cell")
    )
    matrix = centroids.matrix[cell_stats["cell"].to_numpy()]
    columns = {
        "cell": np.arange(len(cell_stats), dtype=np.int32),
        "centre": to_list_array(
            normalize_rows(matrix) if centroids.metric == "cosine" else matrix
        ),
        "members": cell_stats["members"],
        "mean_distance": cell_stats["mean_distance"],
    }
    return points.sparkSession.createDataFrame(pa.table(columns))


def shuffled_sample(
    vectors: DataFrame, id_column: str, max_size: int, num_ids: int
) -> np.ndarray:
    """Deterministically sample up to ``max_size`` non-zero vectors by hashing ``id_column``.

    ``num_ids`` is the approximate number of distinct ids.
    """
    fraction = min(1.0, 1.5 * max_size / max(num_ids, 1))
    id_hash = xxhash64(id_column)
    candidates = vectors.where(id_hash <= (2 * fraction - 1) * 2.0**63).where(
        is_non_zero("vector")
    )
    sample = (
        candidates.select(id_hash.alias("draw"), "vector")
        .distinct()
        .orderBy("draw")
        .limit(max_size)
    )
    return to_matrix(sample.toArrow()["vector"])
