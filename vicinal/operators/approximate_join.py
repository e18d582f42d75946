"""Approximate nearest-neighbour joins, for when both sides are too large for a cross join.

Documents are assigned to the cell of their nearest centroid and queries are routed to their few
nearest cells, which turns the search into an equi-join on cell. Broadcast size limits the number
of centroids, so the largest tables use a second level of centroids held in a distributed table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least, lit, percentile, xxhash64

from vicinal.errors import InvalidArgument, NotSupported
from vicinal.functions.checks import max_abs
from vicinal.kernels.arrays import to_list_array, to_matrix
from vicinal.kernels.clustering import init_centroids
from vicinal.operators import probing, training
from vicinal.operators.batch import QueryBatch
from vicinal.operators.centres import BroadcastCentres
from vicinal.operators.knn import (
    exclude_self_matches,
    get_searchable_points,
    prepare_queries,
)
from vicinal.operators.top_k import (
    Scoring,
    explode_hits,
    search_distinct_queries,
    tiled_hit_lists,
    top_k_join,
)
from vicinal.plans.blocks import choose_groups_per_tile
from vicinal.plans.concurrency import together
from vicinal.plans.joins import lookup_join
from vicinal.plans.ranking import top_per_key
from vicinal.plans.scratch import materialize
from vicinal.plans.sizing import spread_for_reuse
from vicinal.schema import KEY, Field

# A sub-cell id is the parent cell id followed by a local index of this many bits.
_SUB_CELL_BITS = 24


@dataclass(frozen=True)
class JoinEffort:
    """Recall and cost settings for an approximate join. None of them scale with the data size.

    :param recall: approximate fraction of the results that are in the exact top ``k``.
    :param levels: 1, or 2 to split cells into sub-cells, worthwhile from about a billion vectors.
    :param cell_rows: minimum average rows per cell; tiny matrix products are mostly overhead.
    :param least_rows: minimum number of candidate documents to probe per query.
    :param popular_factor: a query with ``n`` duplicates probes ``n`` times as many cells, capped
        at this factor, because a missed neighbour counts once per duplicate.
    """

    recall: float = 0.96
    levels: int = 1
    cell_rows: int = 256
    least_rows: int = 0
    popular_factor: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.recall <= 1 or self.levels not in (1, 2):
            raise InvalidArgument(
                "recall must be above 0 and at most 1, and levels 1 or 2"
            )


def approximate_knn_join(
    documents: DataFrame,
    field: Field,
    batch: QueryBatch,
    effort: JoinEffort = JoinEffort(),
) -> DataFrame:
    """Return ``k`` approximate neighbours per query as ``(id, rank, pk, score)``, scored exactly."""
    return batch.named(
        explode_hits(
            _approximate_hit_lists(documents, field, batch, effort), col("hits")
        )
    )


def neighbour_links(
    documents: DataFrame, field: Field, k: int, effort: JoinEffort = JoinEffort()
) -> DataFrame:
    """Return the approximate k-NN graph as ``(pk, rank, neighbour_pk, score)``, without self-loops."""
    self_join_batch = QueryBatch(documents, KEY, k + 1)
    return exclude_self_matches(
        _approximate_hit_lists(documents, field, self_join_batch, effort), k
    )


def _approximate_hit_lists(
    documents: DataFrame, field: Field, batch: QueryBatch, effort: JoinEffort
) -> DataFrame:
    if batch.filtered_fields() or not field.is_dense:
        raise NotSupported(
            "an approximate join takes a dense field and no per-query filters"
        )
    k = batch.largest_k()
    points = get_searchable_points(documents, field)
    queries = prepare_queries(batch, field, points)
    return search_distinct_queries(
        queries, lambda df: _search_cells(points, df, field, k, effort)
    )


def _limit_duplicate_vectors(points: DataFrame, field: Field, k: int) -> DataFrame:
    """Keep at most ``k`` duplicates of each vector.

    Ties are broken by lowest key, so the remaining duplicates can never reach the top ``k``.
    """
    dedup_key = "vector"
    if field.metric == "cosine":
        # Scaled vectors are duplicates too: their directions match up to float32 rounding.
        quantization_step = f"array_repeat({max_abs('vector')} / 2e6, size(vector))"
        dedup_key = f"zip_with(vector, {quantization_step}, (x, unit) -> int(rint(try_divide(x, unit))))"
    keyed_points = points.withColumn("identity", expr(dedup_key))
    # The hash only speeds up the sort; duplicates are identified by comparing the vectors.
    partition_keys = [xxhash64("identity"), "identity"]
    return top_per_key(keyed_points, partition_keys, [KEY], k).select(points.columns)


def _search_cells(
    points: DataFrame, queries: DataFrame, field: Field, k: int, effort: JoinEffort
) -> DataFrame:
    spark = points.sparkSession
    exact_scoring = Scoring.of(probing.to_ranking_field(field), {})
    (centroids, assigned), pilot_sample = together(
        spark,
        lambda: _assign_cells(points, field, k, effort),
        lambda: training.shuffled_sample(
            queries, "query_id", training.NUM_PILOT_QUERIES, queries.count()
        ),
    )
    cell_sizes = centroids.members
    recall_per_level = effort.recall ** (1 / effort.levels)
    training_result = training.TrainingResult(centroids, pilot_sample)
    probes = probing.calibrate_probes(
        assigned, training_result, recall_per_level, exact_scoring
    )
    probe_factor = least("copies", lit(effort.popular_factor))
    num_cells = len(centroids)
    queries = probing.route_by_recall(
        queries, centroids, probes, probe_factor, effort.least_rows
    )
    if effort.levels == 2:
        assigned, sub_centroids = _split_into_sub_cells(
            assigned, cell_sizes, field, effort
        )
        ground_truth = probing.find_neighbour_cells(
            assigned, pilot_sample, k, exact_scoring
        )
        pilot_queries = probing.build_pilot_queries(spark, pilot_sample, k)
        pilot_queries = probing.route_by_recall(pilot_queries, centroids, probes)
        # Sub-cells are never empty, so probing k of them always yields k results.
        calibrated = _calibrate_sub_probes(
            sub_centroids, pilot_queries, ground_truth, field, recall_per_level
        )
        sub_probes = max(k, effort.least_rows, calibrated)
        queries = _route_to_sub_cells(
            materialize(queries), sub_centroids, field, sub_probes * probe_factor
        )
        num_cells = sub_centroids.count()

    groups_per_tile = choose_groups_per_tile(spark, centroids.total_members, num_cells)
    scoring = replace(Scoring.of(field, {}), groups_per_tile=groups_per_tile)
    return tiled_hit_lists(
        assigned.withColumnRenamed("cell", "group"), materialize(queries), scoring
    )


def _assign_cells(
    points: DataFrame, field: Field, k: int, effort: JoinEffort
) -> tuple[BroadcastCentres, DataFrame]:
    """Return trained centroids with their cell sizes, and candidate points with their ``cell``."""
    points = spread_for_reuse(points)
    num_distinct = training.PointCounts.of(points).distinct
    default_cells = training.default_num_cells(points.sparkSession, field, num_distinct)
    num_cells = max(1, min(default_cells, num_distinct // effort.cell_rows))
    centroids = training.learn_centres(points, field, num_cells, num_distinct).centres
    assigned = materialize(
        centroids.assign(_limit_duplicate_vectors(points, field, k)).drop("distance")
    )
    return centroids.counted(assigned), assigned


def _split_into_sub_cells(
    assigned: DataFrame, cell_sizes: np.ndarray, field: Field, effort: JoinEffort
) -> tuple[DataFrame, DataFrame]:
    """Return the points reassigned to sub-cells, and non-empty sub-cells ``(pk, vector, group)``."""
    split_counts = [
        max(1, min(math.isqrt(size), size // effort.cell_rows)) for size in cell_sizes
    ]
    spark = assigned.sparkSession
    sample_sizes = {
        count: training.sample_size(spark, field, count) for count in set(split_counts)
    }
    fractions = [
        sample_sizes[count] / max(1, size)
        for count, size in zip(split_counts, cell_sizes)
    ]
    cell_ids = np.arange(len(cell_sizes), dtype=np.int32)
    split_plan = pa.table({"cell": cell_ids, "parts": split_counts, "share": fractions})
    with_plan = lookup_join(assigned, spark.createDataFrame(split_plan), "cell", KEY)
    with_random = with_plan.withColumn(
        "draw", expr(f"xxhash64('draw', {KEY}) / {2.0**64} + 0.5")
    )
    metric = "cosine" if field.metric == "cosine" else "l2"

    def init_sub_centroids(sample: pa.Table) -> pa.Table:
        cell = sample["cell"][0].as_py()
        count = sample["parts"][0].as_py()
        seeds = init_centroids(
            to_matrix(sample.sort_by("draw")["vector"]), count, metric
        )
        local_ids = np.arange(len(seeds))
        parent_ids = np.full(len(seeds), cell, np.int32)
        return pa.table(
            {
                KEY: (cell << _SUB_CELL_BITS) + local_ids,
                "vector": to_list_array(seeds),
                "group": parent_ids,
            }
        )

    samples = with_random.where("draw <= share").groupBy("cell")
    seeds_df = samples.applyInArrow(
        init_sub_centroids, f"{KEY} long, vector array<double>, group int"
    )
    sub_centroids = materialize(seeds_df)
    point_queries = assigned.selectExpr(
        f"{KEY} AS query_id", "vector", "array(cell) AS groups"
    )
    routed = _route_to_sub_cells(
        point_queries, sub_centroids, field.with_metric(metric), 1
    )
    assigned = materialize(
        routed.selectExpr(f"query_id AS {KEY}", "vector", "groups[0] AS cell")
    )
    non_empty_cells = assigned.selectExpr(f"cell AS {KEY}").distinct()
    return assigned, materialize(sub_centroids.join(non_empty_cells, KEY, "left_semi"))


def _route_to_sub_cells(
    queries: DataFrame, sub_centroids: DataFrame, field: Field, num_probes: Column | int
) -> DataFrame:
    """Replace each query's ``groups`` with the nearest sub-cells within those groups."""
    probe_queries = queries.select(
        "query_id", lit(num_probes).alias("k"), "vector", "groups"
    )
    nearest = tiled_hit_lists(
        sub_centroids, probe_queries, Scoring.of(probing.to_ranking_field(field), {})
    )
    routes = nearest.selectExpr("query_id", f"hits.{KEY} AS groups")
    return queries.drop("groups").join(routes, "query_id")


def _calibrate_sub_probes(
    sub_centroids: DataFrame,
    pilot_queries: DataFrame,
    ground_truth: DataFrame,
    field: Field,
    recall: float,
) -> int:
    """Return the minimum number of sub-cell probes to reach ``recall`` within the probed cells."""
    scoring = Scoring.of(probing.to_ranking_field(field), {})
    ranked = top_k_join(
        sub_centroids,
        pilot_queries.withColumn("k", lit(sub_centroids.count())),
        scoring,
    )
    probe_ranks = ranked.selectExpr("query_id", f"{KEY} AS cell", "rank AS turn")
    required_probes = ground_truth.join(probe_ranks, ["query_id", "cell"]).agg(
        percentile("turn", recall)
    )
    return math.ceil(required_probes.first()[0] or 1)
