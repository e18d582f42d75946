"""Tests that batch filters reduce the work of the scan, Python workers and distance kernel."""

import re

import numpy as np
import pyarrow as pa

from tests.support import (
    brute_force_top_k,
    get_physical_plan,
    make_query_df,
    compute_exact_distances,
    to_sorted_tuples,
    uniform,
    make_vector_df,
)
from vicinal import QueryBatch, knn_join, vector_field
from vicinal.kernels import masks
from vicinal.kernels.selection import select_top_k
from vicinal.operators.conditions import at_least, equals
from vicinal.operators.pushdown import push_down_filters, bucketize_filter_values
from vicinal.plans.scratch import local_frame, stored

ROWS = [
    ("a", 1999, ["x", None]),
    ("b", 2005, ["z", "y", "x", "y"]),
    ("c", 2009, []),
    ("d", 2010, None),
    ("e", None, ["z"]),
]
COLUMNS = "pk string, year int, tags array<string>"


def test_batch_wide_predicates_are_pushed_down_to_scan(spark, path):
    doc_vectors = uniform(300, 8, seed=1)
    query_vectors = uniform(6, 8, seed=2)
    doc_ids, query_ids = np.arange(300), np.arange(6)
    documents = stored(
        make_vector_df(spark, doc_vectors, year=doc_ids, kind=doc_ids % 9).coalesce(1),
        path,
    )
    queries = make_query_df(
        spark, query_vectors, since=200 + query_ids, kind=query_ids % 2
    )
    batch = QueryBatch(
        queries, "id", 5, where=[at_least("year", "since"), equals("kind", "kind")]
    )
    hits = knn_join(documents, vector_field("vec", 8), batch)
    pushed_filters = re.search("PushedFilters: (.*)", get_physical_plan(hits))[1]
    assert (
        "GreaterThanOrEqual(year,200)" in pushed_filters
        and "In(kind, [0,1])" in pushed_filters
    )
    filter_mask = (doc_ids >= 200 + query_ids[:, None]) & (
        doc_ids % 9 == query_ids[:, None] % 2
    )
    distances = np.where(
        filter_mask,
        compute_exact_distances("cosine", query_vectors, doc_vectors),
        np.inf,
    )
    assert to_sorted_tuples(hits) == brute_force_top_k(distances, 5)


def test_pushdown_keeps_all_documents_if_any_query_is_unfiltered(spark):
    documents = local_frame(spark, ROWS, COLUMNS)

    def get_matching_keys(column, mask, query_values) -> str:
        filtered_df = push_down_filters(
            documents, pa.table({column: query_values}), {column: mask}
        )
        return "".join(row.pk for row in filtered_df.collect())

    assert get_matching_keys("year", masks.reaches, [2009, 2030]) == "cd"
    assert get_matching_keys("year", masks.reaches, [2009, None]) == "abcde"
    assert get_matching_keys("tags", masks.overlaps, [["x", None], None, []]) == "ab"
    assert (
        get_matching_keys("tags", masks.overlaps_each, [[["y"], ["z"]], [["w"]]])
        == "be"
    )
    assert get_matching_keys("tags", masks.overlaps_each, [[["y"]], None]) == "abcde"


def test_bucketize_merges_values_equivalent_under_all_filters(spark):
    queries = pa.table({"year": [2010, None, 2000], "tags": [["y"], ["x"], None]})
    filters = {"year": masks.reaches, "tags": masks.overlaps}
    assert bucketize_filter_values(
        local_frame(spark, ROWS, COLUMNS), queries, filters
    ).collect() == [
        ("a", None, ["x"]),
        ("b", 2000, ["x", "y"]),
        ("c", 2000, []),
        ("d", 2010, None),
        ("e", None, []),
    ]


def test_skips_distance_computation_for_unmatched_queries_and_documents():
    scored_shapes = []

    def record_distance_call(query_block, documents):
        scored_shapes.append((len(query_block), len(documents)))
        return np.zeros(scored_shapes[-1])

    queries = pa.table({"query_id": [1, 2, 3], "k": [1] * 3, "year": [500, 197, 190]})
    blocks = [
        pa.table({"pk": years, "year": years})
        for years in np.arange(200).reshape(2, 100)
    ]
    (top_k,) = select_top_k(
        queries, blocks, record_distance_call, {"year": masks.reaches}
    )
    assert scored_shapes == [(2, 10)]
    assert {row["query_id"]: row["hits"][0]["pk"] for row in top_k.to_pylist()} == {
        2: 197,
        3: 190,
    }
