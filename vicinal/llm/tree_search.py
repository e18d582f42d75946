"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

Each row is assigned to a leaf. Each query traverses the tree in best-bin-first order and is
shuffled to the leaves it probes, so both sides can be of any size. The number of probes is
calibrated by answering pilot queries by brute force, then increasing it until recall is on target.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr

from vicinal.errors import InvalidArgument
from vicinal.kernels.arrays import sizes_to_offsets, to_matrix, whole
from vicinal.kernels.masks import overlaps
from vicinal.llm.kmeans_tree import KMeansTree, TreeSearcher, build_tree
from vicinal.llm.sampling import sample_by_hash
from vicinal.llm.tree_index import build_tree_index
from vicinal.plans.ranking import top_per_key
from vicinal.plans.scratch import local_frame, materialize
from vicinal.plans.sizing import MEBIBYTE, shuffle_parallelism

Batches = Iterator[pa.RecordBatch]

_log = logging.getLogger(__name__)

_HITS_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_MAX_SCORES_PER_BATCH = 1 << 20
_MAX_QUERIES_PER_BATCH = 512
_PROBES_PER_TASK = 1 << 19
_WIDENING = 1.05
_STANDARD_ERRORS = 2


@dataclass(frozen=True)
class TreeSearchConfig:
    """Configuration for :func:`nearest_neighbours`.

    The tree has ``branching`` children per node. Its top levels are fitted on a hash sample of at
    most ``sample_bytes`` of vectors, with up to ``leaf_rows`` sampled rows per leaf;
    :func:`build_tree_index` adds up to ``extra_levels`` where the full table makes a leaf
    oversized. Up to ``pilots`` queries, also sampled by hash, calibrate the number of probes so
    that ``recall`` is met with a margin of two standard errors. Each task processes about
    ``tile_rows`` rows and ``tile_queries`` queries at a time.
    """

    recall: float = 0.95
    branching: int = 16
    leaf_rows: int = 48
    sample_bytes: int = 16 * MEBIBYTE
    extra_levels: int = 6
    pilots: int = 256
    tile_rows: int = 4096
    tile_queries: int = 2048

    def __post_init__(self) -> None:
        if not 0 < self.recall <= 1 or self.branching < 2:
            raise InvalidArgument(
                "recall must be above 0 and at most 1, and branching at least 2"
            )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: TreeSearchConfig = TreeSearchConfig(),
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the approximate top ``k`` by inner product.

    Both inputs have columns ``(vec_id, embedding)``. A query never matches the row with its own id,
    and returns fewer than ``k`` rows only if no more exist. Scores are exact in double precision,
    and ties are broken by the smaller id.

    Rows are dropped if the id is null, or the vector is null, all zeros, or contains a null, NaN or
    infinity. An inner product requires equal dimensions, so a separate tree is built per dimension.
    Rows are deduplicated by id, keeping the greatest vector. Empty input produces an empty result.
    """
    if k < 1:
        raise InvalidArgument("k must be at least 1")
    rows = _deduplicate_by_id(_filter_valid_vectors(vectors))
    valid_queries = materialize(_deduplicate_by_id(_filter_valid_vectors(queries)))
    embedding_size = F.size("embedding")
    results = (
        _search(
            rows.where(embedding_size == dims),
            valid_queries.where(embedding_size == dims),
            dims,
            k,
            config,
        )
        for (dims,) in valid_queries.select(embedding_size).distinct().collect()
    )
    return reduce(
        DataFrame.union,
        filter(None, results),
        local_frame(rows.sparkSession, [], _RESULT_SCHEMA),
    )


def _search(
    rows: DataFrame, asked: DataFrame, dims: int, k: int, config: TreeSearchConfig
) -> DataFrame | None:
    # Only the first k + 1 copies of a vector can appear in a result, as one may be the query itself.
    rows = materialize(top_per_key(rows, ["embedding"], ["vec_id"], k + 1).drop("rank"))
    sample = _sample_by_hash(rows, max(1, config.sample_bytes // (8 * dims)))
    if not len(sample):
        return None
    initial_tree = build_tree(
        to_matrix(sample["embedding"]), config.branching, config.leaf_rows
    )
    tree_params = config.branching, config.leaf_rows, config.extra_levels
    broadcast_tree, indexed_rows, leaf_sizes = build_tree_index(
        rows, initial_tree, *tree_params
    )
    tree = KMeansTree(*broadcast_tree.value)

    num_probes = _calibrate_num_probes(
        tree, indexed_rows, _sample_by_hash(asked, config.pilots), k, config.recall
    )
    _log.info("each query visits %d of %d leaves", num_probes, tree.leaves)
    hits = _search_leaves(
        indexed_rows, asked, broadcast_tree, leaf_sizes, num_probes, k, config
    )
    return _top_k_per_query(hits, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    is_valid = f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    return vectors.select(col("vec_id").cast("long"), "embedding").where(is_valid)


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    return rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _sample_by_hash(rows: DataFrame, size: int) -> pa.Table:
    return sample_by_hash(rows, size, "vec_id").toArrow()


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    return top_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k)


def _calibrate_num_probes(
    tree: KMeansTree,
    indexed_rows: DataFrame,
    pilot_queries: pa.Table,
    k: int,
    target_recall: float,
) -> int:
    """Return the number of leaves to probe to reach ``target_recall`` on the pilot queries."""
    if not len(pilot_queries):
        return tree.leaves
    query_ids = pilot_queries["vec_id"].to_numpy()
    queries = to_matrix(pilot_queries["embedding"])

    def search_brute_force(batches: Batches) -> Batches:
        for batch in batches:
            rows = to_matrix(batch["embedding"])
            candidates = _select_candidates(
                queries, rows, k + 1, lambda query_slice: queries[query_slice] @ rows.T
            )
            yield _rescore_top_k(query_ids, queries, batch, rows, *candidates, k)

    ground_truth = (
        _top_k_per_query(indexed_rows.mapInArrow(search_brute_force, _HITS_SCHEMA), k)
        .select("query_id", "leaf")
        .toArrow()
    )
    truth_query_ids = ground_truth["query_id"].to_numpy()
    truth_leaves = ground_truth["leaf"].to_numpy()
    searcher = TreeSearcher(tree)
    probe_ranks = [
        _leaf_visit_order(
            searcher.best_bins(query),
            truth_leaves[truth_query_ids == query_id].tolist(),
        )
        for query_id, query in zip(query_ids, queries)
        if query_id in truth_query_ids
    ]
    num_probes = 1
    while probe_ranks and num_probes < tree.leaves:
        recalls = np.array([(ranks < num_probes).mean() for ranks in probe_ranks])
        if (
            recalls.mean() - _STANDARD_ERRORS * recalls.std() / math.sqrt(len(recalls))
            >= target_recall
        ):
            return num_probes
        num_probes = math.ceil(num_probes * _WIDENING)
    return tree.leaves


def _leaf_visit_order(traversal: Iterator[int], leaves: list[int]) -> np.ndarray:
    """Return the position of each of ``leaves`` in ``traversal``, stopping once all are found."""
    target_leaves = set(leaves)
    matches = (
        (leaf, rank) for rank, leaf in enumerate(traversal) if leaf in target_leaves
    )
    rank_by_leaf = dict(islice(matches, len(target_leaves)))
    return np.array([rank_by_leaf[leaf] for leaf in leaves])


def _search_leaves(
    indexed_rows: DataFrame,
    asked: DataFrame,
    broadcast_tree: Broadcast,
    leaf_sizes: np.ndarray,
    num_probes: int,
    k: int,
    config: TreeSearchConfig,
) -> DataFrame:
    """Return each query's top ``k`` hits from every tile that contains a leaf it probes.

    Adjacent leaves are grouped into shards, and a query is routed once per shard. A shard with many
    rows or queries is split into a grid of tiles. The broadcast tables have at most one row per leaf.
    """
    spark = indexed_rows.sparkSession
    shard_by_leaf = ((np.cumsum(leaf_sizes) - leaf_sizes) // config.tile_rows).astype(
        np.int32
    )

    def select_leaves(traversal: Iterator[int]) -> np.ndarray:
        visited = np.fromiter(traversal, np.int32, num_probes)
        while leaf_sizes[visited].sum() <= k and len(visited) < len(leaf_sizes):
            visited = np.append(visited, np.int32(next(traversal)))
        return np.sort(visited[leaf_sizes[visited] > 0])

    def route_queries(batches: Batches) -> Batches:
        searcher = TreeSearcher(KMeansTree(*broadcast_tree.value))
        for batch in batches:
            for start in range(0, len(batch), _MAX_QUERIES_PER_BATCH):
                chunk = batch.slice(start, _MAX_QUERIES_PER_BATCH)
                probes = [
                    select_leaves(searcher.best_bins(query))
                    for query in to_matrix(chunk["embedding"])
                ]
                query_idx = np.repeat(range(len(chunk)), [*map(len, probes)])
                leaf_ids = np.hstack(probes)
                query_shard_keys = query_idx * len(leaf_sizes) + shard_by_leaf[leaf_ids]
                _, first_indices, counts = np.unique(
                    query_shard_keys, return_index=True, return_counts=True
                )
                shards = pa.array(shard_by_leaf[leaf_ids[first_indices]])
                routed_batch = chunk.take(query_idx[first_indices]).append_column(
                    "shard", shards
                )
                yield routed_batch.append_column(
                    "leaves",
                    pa.ListArray.from_arrays(sizes_to_offsets(counts), leaf_ids),
                )

    routed_schema = asked.selectExpr(
        "*", "int(NULL) AS shard", "array(int(NULL)) AS leaves"
    ).schema
    # Tree traversal costs far more than a query's byte size suggests, so size tasks by probe count.
    num_tasks = min(
        shuffle_parallelism(spark), 1 + asked.count() * num_probes // _PROBES_PER_TASK
    )
    routed_queries = materialize(
        asked.repartition(num_tasks, "vec_id").mapInArrow(route_queries, routed_schema)
    )
    slices_per_shard = np.ceil(
        np.bincount(shard_by_leaf, leaf_sizes) / config.tile_rows / 2
    ).astype(int)
    layout = zip(
        range(len(leaf_sizes)),
        shard_by_leaf.tolist(),
        slices_per_shard[shard_by_leaf].tolist(),
    )
    layout_df = local_frame(spark, list(layout), "leaf int, shard int, slices int")
    num_blocks = expr(f"int(ceil(count(*) / {config.tile_queries})) AS blocks")
    grid = materialize(
        routed_queries.groupBy("shard")
        .agg(num_blocks)
        .join(broadcast(layout_df), "shard")
    )

    tiled_rows = indexed_rows.join(broadcast(grid), "leaf").selectExpr(
        *indexed_rows.columns,
        "shard + 0 AS shard",
        "int(pmod(xxhash64(vec_id), slices)) AS slice",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    tiled_queries = routed_queries.join(
        broadcast(grid.drop("leaf").distinct()), "shard"
    ).selectExpr(
        "vec_id",
        "embedding",
        "leaves",
        "shard",
        "explode(sequence(0, slices - 1)) AS slice",
        "int(pmod(xxhash64(vec_id), blocks)) AS block",
    )
    tile_keys = ("shard", "slice", "block")
    tiles = tiled_queries.groupBy(*tile_keys).cogroup(tiled_rows.groupBy(*tile_keys))
    return tiles.applyInArrow(
        lambda query_table, row_table: _search_tile(query_table, row_table, k),
        _HITS_SCHEMA,
    )


def _search_tile(query_table: pa.Table, row_table: pa.Table, k: int) -> pa.Table:
    """Score each leaf in a tile against only the queries that probe it."""
    row_table = row_table.sort_by("leaf")
    queries = to_matrix(query_table["embedding"])
    rows = to_matrix(row_table["embedding"])
    leaves, starts = np.unique(row_table["leaf"].to_numpy(), return_index=True)
    probe_mask = overlaps(whole(query_table["leaves"]), pa.array(leaves))

    def compute_scores(query_slice: slice) -> np.ndarray:
        scores = np.full((len(queries[query_slice]), len(rows)), -np.inf)
        for query_mask, start, end in zip(
            probe_mask[query_slice].T, starts, [*starts[1:], len(rows)]
        ):
            scores[query_mask, start:end] = (
                queries[query_slice][query_mask] @ rows[start:end].T
            )
        return scores

    candidates = _select_candidates(queries, rows, k + 1, compute_scores)
    return pa.table(
        _rescore_top_k(
            query_table["vec_id"].to_numpy(), queries, row_table, rows, *candidates, k
        )
    )


def _select_candidates(
    queries: np.ndarray,
    rows: np.ndarray,
    top_n: int,
    score_fn: Callable[[slice], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and row indices for each query's ``top_n`` rows, including possible ties.

    ``score_fn`` scores a slice of the queries, returning ``-inf`` for rows they do not probe.
    """
    flat_indices = [np.zeros(0, int)]
    num_columns = max(1, len(rows))
    batch_size = max(1, _MAX_SCORES_PER_BATCH // num_columns)
    kth = max(0, len(rows) - top_n)
    error_bounds = _rounding_error_bound(queries, rows)
    for start in range(0, len(queries) if len(rows) else 0, batch_size):
        query_slice = slice(start, start + batch_size)
        scores = score_fn(query_slice)
        thresholds = (
            np.partition(scores, kth, axis=1)[:, kth] - error_bounds[query_slice]
        )
        flat_indices.append(
            start * num_columns
            + np.flatnonzero(scores >= np.nan_to_num(thresholds)[:, None])
        )
    return np.divmod(np.concatenate(flat_indices), num_columns)


def _rounding_error_bound(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return a per-query bound on how much summation order can change an inner product."""
    relative_error = 4 * queries.shape[1] * np.finfo(float).eps
    return relative_error * np.abs(queries).sum(axis=1) * np.abs(rows).max(initial=0)


def _rescore_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    row_table: pa.Table | pa.RecordBatch,
    rows: np.ndarray,
    query_idx: np.ndarray,
    row_idx: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` hits. A fixed summation order makes identical vectors tie."""
    vec_ids = row_table["vec_id"].to_numpy()
    not_self_match = query_ids[query_idx] != vec_ids[row_idx]
    query_idx = query_idx[not_self_match]
    row_idx = row_idx[not_self_match]
    scores = np.zeros(len(query_idx))
    for query_components, row_components in zip(queries.T, rows.T):
        scores += query_components[query_idx] * row_components[row_idx]
    order = np.lexsort((vec_ids[row_idx], -scores, query_idx))
    top_k = order[_positions_within_groups(query_idx[order]) < k]
    leaf_ids = row_table["leaf"].to_numpy()[row_idx[top_k]]
    columns = [
        query_ids[query_idx[top_k]],
        vec_ids[row_idx[top_k]],
        scores[top_k],
        leaf_ids,
    ]
    return pa.record_batch(columns, names=["query_id", "vec_id", "score", "leaf"])


def _positions_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's position within its run of equal values in a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)
