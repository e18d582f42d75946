"""Tests for block joins of two large inputs, which shuffle rows once regardless of block count."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tests.support import (
    brute_force_top_k,
    generate_clustered_vectors,
    get_physical_plan,
    make_query_df,
    compute_exact_distances,
    to_sorted_tuples,
    uniform,
    make_vector_df,
)
from vicinal import QueryBatch, bounded_knn_join, vector_field
from vicinal.plans import sizing
from vicinal.plans.blocks import shuffle_blocks


@pytest.fixture
def small_tiles(spark) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.vicinal.tileCopies", 0)
    session.conf.set(sizing.TILE_QUERIES.key, 20)
    session.conf.set(sizing.TILE_DOCUMENTS.key, 50)
    return session


def test_partial_result_count_does_not_grow_with_document_count(small_tiles):
    def count_documents(query_block, doc_blocks):
        block_sizes = [len(block) for block in doc_blocks]
        assert max(block_sizes) <= 100 and len(query_block) <= 40
        yield pa.table(
            {
                "query_id": query_block["query_id"],
                "met": np.full(len(query_block), sum(block_sizes)),
            }
        )

    schema = StructType.fromDDL("query_id long, met long")
    partial_result_counts = []
    queries = small_tiles.range(320).toDF("query_id")
    for num_docs in (2000, 4000):
        result_df = shuffle_blocks(
            small_tiles.range(num_docs).toDF("pk"), queries, count_documents, schema, 8
        ).rows
        query_ids, doc_counts = np.array(to_sorted_tuples(result_df)).T
        assert np.bincount(query_ids, doc_counts).tolist() == [num_docs] * 320
        partial_result_counts.append(len(query_ids))
    assert partial_result_counts[1] <= partial_result_counts[0]
    assert "Exchange" not in get_physical_plan(result_df)


def test_grouped_blocks_cover_each_pair_exactly_once(small_tiles):
    def count_group_matches(query_block, doc_blocks):
        doc_groups = [
            group
            for block in doc_blocks
            for group in block["group"].to_pylist()
            if group
        ]
        query_groups = query_block["groups"].to_pylist()
        counts = [
            sum(group in (groups or ()) for group in doc_groups)
            for groups in query_groups
        ]
        yield pa.table({"query_id": query_block["query_id"], "met": counts})

    documents = small_tiles.range(1200).selectExpr(
        "id AS pk", "string(nullif(id % 4, 3)) AS group"
    )
    groups_expr = "CASE id WHEN 0 THEN NULL WHEN 1 THEN array() ELSE array(string(id % 2), '2') END"
    queries = small_tiles.range(200).selectExpr(
        "id AS query_id", f"{groups_expr} AS groups"
    )
    schema = StructType.fromDDL("query_id long, met long")
    result_df = shuffle_blocks(documents, queries, count_group_matches, schema, 8).rows
    query_ids, match_counts = np.array(to_sorted_tuples(result_df)).T
    assert np.bincount(query_ids, match_counts).tolist() == [0, 0] + [600] * 198
    assert "Exchange" not in get_physical_plan(result_df)


def test_exact_join_of_streamed_blocks_matches_brute_force(small_tiles):
    doc_vectors = generate_clustered_vectors(1500, 24, seed=1)
    doc_vectors[1], doc_vectors[10:40] = 0, doc_vectors[2]
    query_vectors = np.concatenate(
        [
            generate_clustered_vectors(60, 24, seed=2),
            uniform(160, 24, seed=3),
            doc_vectors[:3],
        ]
    )
    documents = make_vector_df(small_tiles, doc_vectors)
    queries = make_query_df(small_tiles, query_vectors)
    hits = bounded_knn_join(
        documents, vector_field("vec", 24), QueryBatch(queries, "id")
    )
    assert "CartesianProduct" in get_physical_plan(hits)
    assert to_sorted_tuples(hits) == brute_force_top_k(
        compute_exact_distances("cosine", query_vectors, doc_vectors), 10
    )
