"""Tests for k-means tree search: recall against brute force, pruning and invalid vectors."""

import logging

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import collect_sorted_rows, table
from tests.support import generate_clustered_vectors
from vicinal.llm.jobs import embedding_neighbours
from vicinal.llm.kmeans_tree import KMeansTree, TreeSearcher, build_tree
from vicinal.llm.tree_index import build_tree_index
from vicinal.llm.tree_search import TreeSearchConfig, nearest_neighbours
from vicinal.plans.sizing import CENTRE_BYTES

VECTOR_SCHEMA = "vec_id long, embedding array<float>, leaf string, rank string"


def check_hits_and_get_recall(
    hits_df, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Assert that each query has ``k`` ranked hits with exact scores, and return recall@k."""
    vectors_f64 = vectors.astype(float)
    hits = sorted(hits_df.collect())
    true_positives = 0
    assert [row[:2] for row in hits] == [
        (query_id, n + 1) for query_id in query_ids for n in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        query_hits, dot_products = hits[i * k : (i + 1) * k], (
            vectors_f64 * vectors_f64[query_id]
        ).sum(axis=1)
        dot_products[query_id] = -np.inf
        assert [row.score for row in query_hits] == pytest.approx(
            [dot_products[row.vec_id] for row in query_hits]
        )
        assert query_hits == sorted(
            query_hits, key=lambda row: (-row.score, row.vec_id)
        )
        true_positives += len(
            {row.vec_id for row in query_hits}
            & set(np.argsort(-dot_products, kind="stable")[:k])
        )
    return true_positives / len(hits)


def test_reaches_target_recall_with_few_leaf_visits_on_clustered_vectors(spark, caplog):
    vectors = generate_clustered_vectors(6000, 24, seed=1)
    vectors_df = table(spark, enumerate(vectors), VECTOR_SCHEMA)
    config = TreeSearchConfig(
        sample_bytes=8 * 24 * 3000, leaf_rows=24, tile_rows=500, tile_queries=40
    )
    with caplog.at_level(logging.INFO, "vicinal.llm.tree_search"):
        hits_df = nearest_neighbours(
            vectors_df, vectors_df.where("vec_id % 10 = 0"), 10, config
        )
    num_visits, num_leaves = caplog.records[-1].args
    assert num_visits < 0.1 * num_leaves
    assert check_hits_and_get_recall(hits_df, vectors, range(0, 6000, 10), 10) >= 0.93


def test_tree_grows_beyond_small_training_sample(spark, caplog):
    vectors = generate_clustered_vectors(6000, 24, seed=4)
    vectors_df = table(spark, enumerate(vectors), VECTOR_SCHEMA)
    config = TreeSearchConfig(sample_bytes=8 * 24 * 20, branching=8, leaf_rows=12)
    with caplog.at_level(logging.INFO, "vicinal.llm.tree_search"):
        hits_df = nearest_neighbours(
            vectors_df, vectors_df.where("vec_id % 10 = 0"), 10, config
        )
    num_visits, num_leaves = caplog.records[-1].args
    # The sample alone yields two leaves, so a query would have to visit half of the tree.
    assert num_leaves > 6000 / (8 * 12) and num_visits < 0.2 * num_leaves
    assert check_hits_and_get_recall(hits_df, vectors, range(0, 6000, 10), 10) >= 0.93


def test_tree_growth_stops_at_size_limit_or_identical_vectors(spark):
    session = spark.newSession()
    session.conf.set(CENTRE_BYTES.key, 10 * 8 * 8)
    for vectors, expected_nodes in (
        (generate_clustered_vectors(500, 8, seed=5), 9),
        (np.ones((500, 8), np.float32), 1),
    ):
        vectors_df = table(
            session, enumerate(vectors), "vec_id long, embedding array<float>"
        )
        index = build_tree_index(
            vectors_df,
            build_tree(vectors[:1].astype(float), 4, 8),
            4,
            8,
            extra_levels=6,
        )
        tree = KMeansTree(*index.tree.value)
        assert len(tree.centre) == expected_nodes
        assert index.sizes.tolist() == np.bincount(tree.leaf_of(vectors)).tolist()


def test_tiles_duplicate_vectors_and_breaks_ties_by_lowest_id(spark):
    vectors = generate_clustered_vectors(900, 8, seed=2)
    vectors[::3] = 3 * vectors[0]
    vectors[1::3] = vectors[1] + np.random.default_rng(0).normal(0, 1e-4, (300, 8))
    vectors_df = table(spark, enumerate(vectors), VECTOR_SCHEMA)
    config = TreeSearchConfig(recall=1.0, leaf_rows=200, tile_rows=20, tile_queries=25)
    hits_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 5 = 0"), 5, config
    )
    assert check_hits_and_get_recall(hits_df, vectors, range(0, 900, 5), 5) == 1.0


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (2, [-1.0, 0.0]),
        (2, [-2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0],
    ]
    vectors_df = table(
        spark,
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, start=10)],
        VECTOR_SCHEMA,
    )
    assert collect_sorted_rows(
        nearest_neighbours(vectors_df, vectors_df.where("vec_id != 2"), 20)
    ) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, -1.0),
        (1, 1, 0, 2.0),
        (1, 2, 2, -2.0),
    ]


def test_searches_each_dimensionality_separately(spark):
    vectors = [[1.0, 0.0], [2.0, 1.0], [3.0, 0.0], [2.0], [4.0], [1.0, 1.0, 1.0]]
    vectors_df = table(spark, enumerate(vectors), VECTOR_SCHEMA)
    actual = collect_sorted_rows(
        nearest_neighbours(vectors_df, vectors_df, 1), "query_id", "vec_id", "score"
    )
    assert actual == [(0, 2, 3.0), (1, 2, 6.0), (2, 1, 6.0), (3, 4, 8.0), (4, 3, 8.0)]


@pytest.mark.parametrize("stored, asked", [(0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_when_no_neighbours_exist(spark, stored, asked):
    input_dfs = (
        table(spark, [(0, [1.0])] * num_rows, VECTOR_SCHEMA)
        for num_rows in (stored, asked)
    )
    hits_df = nearest_neighbours(*input_dfs, 3)
    assert (
        hits_df.columns == ["query_id", "rank", "vec_id", "score"]
        and hits_df.count() == 0
    )


def test_traversal_visits_every_leaf_once():
    sample = generate_clustered_vectors(2000, 8, seed=3).astype(float)
    tree = build_tree(sample, branching=4, leaf_rows=20)
    assert sorted(TreeSearcher(tree).best_bins(sample[0])) == list(range(tree.leaves))
    assert tree.children.max() == 4 and np.bincount(tree.leaf_of(sample)).max() <= 30


def test_report_reaches_90_percent_recall(spark, large_tables):
    embeddings = pq.read_table(f"{large_tables}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    hits_df = embedding_neighbours(spark, large_tables)
    assert (
        check_hits_and_get_recall(hits_df, vectors, range(0, len(vectors), 20), 20)
        >= 0.9
    )
