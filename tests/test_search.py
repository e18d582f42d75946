"""Tests for exact search and fusion on plain DataFrames, checked against brute force."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, size

from tests.support import (
    brute_force_top_k,
    key_of,
    make_query_df,
    compute_exact_distances,
    to_sorted_tuples,
    uniform,
    make_vector_df,
)
from vicinal import (
    QueryBatch,
    RankFusion,
    WeightedFusion,
    bm25_top_k,
    hybrid_search,
    knn_join,
    knn_self_join,
    scalar_field,
    sparse_field,
    vector_field,
)
from vicinal.errors import InvalidArgument
from vicinal.operators.conditions import at_least, equals, has_any_term
from vicinal.operators.fusion import SearchArm, fuse
from vicinal.operators.knn import filter_to_query_terms
from vicinal.operators.text import bm25_encode
from vicinal.plans import sizing
from vicinal.plans.scratch import local_frame
from vicinal.schema import METRICS

VECTOR_FIELD = vector_field("vec", 8)
STORED = uniform(300, 8, seed=1)
ASKED = uniform(30, 8, seed=2)
STORED[::3], STORED[1], ASKED[0], ASKED[1:10] = STORED[0], 0, 0, STORED[0]


@pytest.mark.parametrize("metric", METRICS)
def test_knn_join_matches_brute_force_for_each_metric(either, metric):
    batch = QueryBatch(make_query_df(either, ASKED), "id", k=12)
    hits = knn_join(
        make_vector_df(either, STORED), VECTOR_FIELD.with_metric(metric), batch
    )
    assert to_sorted_tuples(hits) == brute_force_top_k(
        compute_exact_distances(metric, ASKED, STORED), 12
    )


def test_knn_join_with_conditions_and_group_key(either):
    doc_ids, query_ids = np.arange(300), np.arange(30)
    documents = make_vector_df(
        either, STORED, site=doc_ids % 4, year=doc_ids, kind=doc_ids % 5
    )
    queries = make_query_df(
        either, ASKED, site=query_ids % 5, since=query_ids * 11, kind=query_ids % 3
    )
    conditions = [at_least("year", "since"), equals("kind", "kind")]
    hits = knn_join(
        documents,
        VECTOR_FIELD,
        QueryBatch(queries, "id", 5, where=conditions, within="site"),
    )
    query_ids = query_ids[:, None]
    filter_mask = (
        (doc_ids % 4 == query_ids % 5)
        & (doc_ids >= query_ids * 11)
        & (doc_ids % 5 == query_ids % 3)
    )
    distances = np.where(
        filter_mask, compute_exact_distances("cosine", ASKED, STORED), np.inf
    )
    assert to_sorted_tuples(hits) == brute_force_top_k(distances, 5)


def test_knn_join_with_skewed_group_sizes(spark):
    session = spark.newSession()
    session.conf.set(sizing.BROADCAST_BYTES.key, 0)
    session.conf.set(sizing.TILE_DOCUMENTS.key, 1000)
    doc_vectors = uniform(6000, 8, seed=3)
    query_vectors = uniform(900, 8, seed=4)
    sites = np.where(np.arange(6000) % 3 == 0, 0, np.arange(6000) % 701)
    batch = QueryBatch(
        make_query_df(session, query_vectors, site=sites[:900]), "id", 4, within="site"
    )
    hits = knn_join(
        make_vector_df(session, doc_vectors, site=sites), VECTOR_FIELD, batch
    )
    distances = compute_exact_distances("cosine", query_vectors, doc_vectors)
    assert to_sorted_tuples(hits) == brute_force_top_k(
        np.where(sites[:900, None] == sites, distances, np.inf), 4
    )


def test_self_join_excludes_only_self_matches(either):
    distances = compute_exact_distances("cosine", STORED[:90], STORED[:90])
    np.fill_diagonal(distances, np.inf)
    expected = [
        (key_of(doc_id), *rest) for doc_id, *rest in brute_force_top_k(distances, 4)
    ]
    assert (
        to_sorted_tuples(
            knn_self_join(make_vector_df(either, STORED[:90]), VECTOR_FIELD, 4)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rows", "k", "results"), [(20, 5, 5), (20, 1, 1), (5, 100, 5), (0, 5, 0)]
)
def test_result_sizes(spark, rows, k, results):
    batch = QueryBatch(make_query_df(spark, ASKED[-1:]), "id", k)
    assert (
        knn_join(make_vector_df(spark, STORED[:rows]), VECTOR_FIELD, batch).count()
        == results
    )


def test_reports_rejected_queries_with_reasons(spark):
    rows = [
        (1, 3, [1.0] * 8),
        (2, 3, [1.0]),
        (3, 3, None),
        (4, 0, [1.0] * 8),
        (5, None, [0.0] * 8),
    ]
    queries = local_frame(spark, rows, "id int, k int, vec array<float>")
    batch = QueryBatch(queries, "id", col("k"))
    expected_reasons = [
        (2, "bad_vector"),
        (3, "bad_vector"),
        (4, "bad_top_k"),
        (5, "bad_top_k"),
    ]
    assert to_sorted_tuples(batch.refused(VECTOR_FIELD)) == expected_reasons
    assert {
        hit[0]
        for hit in to_sorted_tuples(
            knn_join(make_vector_df(spark, STORED), VECTOR_FIELD, batch)
        )
    } == {1}


def test_rejects_non_vector_field_and_unknown_metric(spark):
    documents = make_vector_df(spark, STORED)
    with pytest.raises(InvalidArgument):
        knn_join(documents, scalar_field("vec", "int32"), QueryBatch(documents, "pk"))
    with pytest.raises(InvalidArgument):
        VECTOR_FIELD.with_metric("hamming")


def test_sparse_search_requires_overlapping_dimension(either):
    rows = [
        ("a", {42: 0.5, 99: 2}),
        ("b", {}),
        ("c", {0: 0}),
        ("d", {42: -1}),
        ("e", {7: 9}),
    ]
    documents = local_frame(either, rows, "pk string, terms map<bigint, float>")
    queries = local_frame(
        either, [(1, {0: 1, 42: 2, 99: 1})], "id int, terms map<bigint, float>"
    )
    hits = knn_join(documents, sparse_field("terms"), QueryBatch(queries, "id"))
    assert to_sorted_tuples(hits) == [
        (1, 1, "a", 3.0),
        (1, 2, "c", 0.0),
        (1, 3, "d", -2.0),
    ]


def test_documents_are_filtered_to_query_terms_in_jvm(spark):
    texts = [("a", "Red red fox and hen"), ("b", "owl"), ("c", None)]
    queries = local_frame(spark, [(1, "red"), (2, "hen wolf")], "id int, text string")
    batch = QueryBatch(queries, "id", where=[has_any_term("body", "text")])
    documents = local_frame(spark, texts, "pk string, body string").select(
        "pk", *batch.stored_columns()
    )
    assert to_sorted_tuples(filter_to_query_terms(documents, batch)) == [
        ("a", ["red", "hen"])
    ]


def test_bm25_encoded_vectors_match_bm25_ranking(spark):
    texts = [
        ("a", "red red fox"),
        ("b", "red"),
        ("c", None),
        ("d", "an old fox ran"),
        ("e", "?"),
    ]
    documents = local_frame(spark, texts, "pk string, body string")
    encoding = bm25_encode(documents, "body")
    term_to_index = {
        row.term: row.sparse_index for row in encoding.dictionary.collect()
    }
    assert sorted(term_to_index, key=term_to_index.get) == [
        "an",
        "fox",
        "old",
        "ran",
        "red",
    ]
    sizes = to_sorted_tuples(encoding.vectors.select("pk", size("vector")))
    assert sizes == [("a", 2), ("b", 1), ("c", 0), ("d", 4), ("e", 0)]
    query = (1, "Red fox", {term_to_index["red"]: 1.0, term_to_index["fox"]: 1.0})
    queries = local_frame(
        spark, [query], "id int, text string, vector map<bigint, float>"
    )
    batch = QueryBatch(queries, "id")
    text_hits = to_sorted_tuples(bm25_top_k(documents, "body", batch.but(query="text")))
    vector_hits = to_sorted_tuples(
        knn_join(encoding.vectors, sparse_field("vector"), batch)
    )
    assert [hit[2] for hit in text_hits] == ["a", "b", "d"]
    assert vector_hits == [pytest.approx(hit, abs=2e-6) for hit in text_hits]


@pytest.fixture(scope="module")
def two_lists(spark):
    schema = "id int, rank int, pk string, score double"
    cosine_hits = local_frame(spark, [(1, 1, "a", 0.0), (1, 2, "b", 1.0)], schema)
    l2_hits = local_frame(spark, [(1, 1, "c", 1.0), (1, 2, "b", 3.0)], schema)
    return [
        SearchArm(cosine_hits, VECTOR_FIELD),
        SearchArm(l2_hits, VECTOR_FIELD.with_metric("l2")),
    ]


def test_rank_fusion(two_lists):
    fused = fuse(two_lists, "id", RankFusion(2)).drop("positions")
    assert to_sorted_tuples(fused) == [
        (1, 1, "b", 0.5),
        (1, 2, "a", 0.333333333),
        (1, 3, "c", 0.333333333),
    ]


def test_weighted_fusion(two_lists):
    fused = fuse(two_lists, "id", WeightedFusion([0.7, 0.3]), k=2).drop("positions")
    assert to_sorted_tuples(fused) == [(1, 1, "a", 0.7), (1, 2, "b", 0.425)]


@pytest.mark.parametrize(
    "fusion",
    [RankFusion(-1), WeightedFusion([1.0]), WeightedFusion([1.0, float("nan")])],
)
def test_rejects_invalid_fusion_settings(two_lists, fusion):
    with pytest.raises(InvalidArgument):
        fuse(two_lists, "id", fusion)


def test_hybrid_search_with_per_query_k(spark):
    search = partial(knn_join, make_vector_df(spark, STORED))
    batch = QueryBatch(
        make_query_df(spark, ASKED, size=np.arange(30) % 4), "id", col("size")
    )
    actual = to_sorted_tuples(
        hybrid_search(search, [VECTOR_FIELD, VECTOR_FIELD], batch)
    )
    exact_hits = brute_force_top_k(compute_exact_distances("cosine", ASKED, STORED), 3)
    assert [hit[:3] for hit in actual] == [
        hit[:3] for hit in exact_hits if hit[1] <= hit[0] % 4
    ]


def test_hybrid_search_requires_at_least_two_sub_queries(spark):
    search = partial(knn_join, make_vector_df(spark, STORED))
    with pytest.raises(InvalidArgument, match="2 sub-queries"):
        hybrid_search(
            search, [VECTOR_FIELD], QueryBatch(make_query_df(spark, ASKED), "id")
        )
