"""Tests for single queries against a stored collection."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    brute_force_top_k,
    key_of,
    get_physical_plan,
    make_query_df,
    compute_exact_distances,
    uniform,
    make_vector_df,
)
from vicinal import (
    Collection,
    MultiQuery,
    QueryBatch,
    RankFusion,
    Schema,
    SubQuery,
    VectorQuery,
    WeightedFusion,
    array_field,
    scalar_field,
    sparse_field,
    text_field,
    vector_field,
)
from vicinal.errors import FailedPrecondition, InvalidArgument, NotFound
from vicinal.operators.conditions import has_any_term
from vicinal.operators.knn import rescore

VECTORS = uniform(50, 16, seed=42)
NUMBERS = np.arange(50)
TOPICS = ["Quantum physics", "classical physics", "quantum computing", None, "cooking"]


@pytest.fixture(scope="module")
def library(spark, tmp_path_factory):
    schema = Schema(
        [
            vector_field("vec", 16),
            sparse_field("words"),
            scalar_field("category", "string"),
            scalar_field("year", "int32"),
            array_field("tags", "string", indexed=True),
            text_field("topic", nullable=True),
        ]
    )
    documents = make_vector_df(
        spark,
        VECTORS,
        words=pa.array(
            [[(n, 1.0), (99, n)] for n in range(50)], pa.map_(pa.int64(), pa.float32())
        ),
        category=["history" if n % 2 else "science" for n in NUMBERS],
        year=2000 + NUMBERS,
        tags=[[f"tag_{n % 5}", f"kind_{n % 3}"] for n in NUMBERS],
        topic=TOPICS * 10,
    )
    collection = Collection.create(
        spark, str(tmp_path_factory.mktemp("library") / "all"), schema
    )
    collection.insert(documents)
    collection.create_index("vec", quantization="int8")
    collection.create_index("words")
    return collection.reopen()


def nearest(filter_mask, k=10):
    distances = np.where(
        filter_mask, compute_exact_distances("cosine", VECTORS[7:8], VECTORS), np.inf
    )
    return [hit[1:] for hit in brute_force_top_k(distances, k)]


@pytest.mark.parametrize(
    ("restrictions", "visible"),
    [
        ({}, True),
        ({"filter": "category = 'science'"}, NUMBERS % 2 == 0),
        (
            {"filter": "year >= 2040 AND category = 'history'"},
            (NUMBERS >= 40) & (NUMBERS % 2 == 1),
        ),
        ({"filter": "year > 9999"}, False),
        (
            {"filter": "tags CONTAIN_ANY ('tag_1', 'tag_2')"},
            np.isin(NUMBERS % 5, [1, 2]),
        ),
        (
            {"filter": "year = 2001 OR NOT tags CONTAIN_ANY ('kind_1', 'kind_2')"},
            (NUMBERS == 1) | (NUMBERS % 3 == 0),
        ),
        ({"fts": "quantum AND physics"}, NUMBERS % 5 == 0),
        ({"fts": ""}, False),
        (
            {"fts_match": "quantum cooking", "filter": "year < 2003"},
            np.isin(NUMBERS, [0, 2]),
        ),
    ],
)
def test_vector_queries(library, restrictions, visible):
    hits = library.query(VectorQuery("vec", VECTORS[7], **restrictions)).collect()
    assert hits == nearest(visible)


def test_scalar_filter_is_pushed_down_and_tag_filter_uses_index(library):
    filtered_df = library.where(
        "year >= 2040 AND tags CONTAIN_ANY ('tag_1', 'tag_2')"
    ).select("pk")
    plan = get_physical_plan(filtered_df)
    assert "GreaterThanOrEqual(year,2040)" in plan
    assert "ReadSchema: struct<pk:string,year:int,_number:bigint>" in plan
    assert sorted(filtered_df.collect()) == [
        (key_of(doc_id),) for doc_id in (41, 42, 46, 47)
    ]


@pytest.mark.parametrize(
    "restriction", [{"filter": "year >= 2040"}, {"fts": "quantum"}]
)
def test_filtered_queries_read_candidates_from_index(library, restriction, monkeypatch):
    input_files = []

    def spy_rescore(candidates, *args):
        input_files.extend(candidates.inputFiles())
        return rescore(candidates, *args)

    monkeypatch.setattr("vicinal.indexes.flat.rescore", spy_rescore)
    library.query(VectorQuery("vec", VECTORS[7], **restriction))
    assert input_files and all("_table=vec.entries" in file for file in input_files)


def test_term_filter_requires_full_text_index(spark, library):
    batch = QueryBatch(make_query_df(spark, VECTORS[:1], text=["science"]), "id")
    with pytest.raises(FailedPrecondition, match="full-text"):
        library.search("vec", batch.but(where=[has_any_term("category", "text")]))


def test_sparse_query(library):
    hits = library.query(VectorQuery("words", {3: 100.0, 99: 1.0}, top_k=2)).collect()
    assert hits == [(1, key_of(3), 103.0), (2, key_of(49), 49.0)]


def test_keyword_query(library):
    hits = library.query(VectorQuery("topic", "computing", top_k=2)).collect()
    assert [hit.pk for hit in hits] == [key_of(2), key_of(7)]


@pytest.mark.parametrize("constant", [1, 60])
def test_rank_fusion_of_dense_and_sparse_queries(library, constant):
    sub_queries = [SubQuery("vec", VECTORS[7]), SubQuery("words", {7: 1.0})]
    hits = library.query(MultiQuery(sub_queries, 5, RankFusion(constant))).collect()
    assert [hit.pk for hit in hits] == [key for _, key, _ in nearest(True, 5)]
    assert hits[0].fused_score == round(2 / (constant + 1), 9)


def test_weights_and_filter_apply_to_all_sub_queries(library):
    sub_queries = [
        SubQuery("vec", VECTORS[7], candidates=3),
        SubQuery("words", {99: 1.0}, candidates=1),
    ]
    query = MultiQuery(
        sub_queries, 10, WeightedFusion([0.1, 0.9]), filter="year < 2005"
    )
    keys = [hit.pk for hit in library.query(query).collect()]
    assert keys[0] == key_of(4)
    assert set(keys) == {key_of(4)} | {key for _, key, _ in nearest(NUMBERS < 5, 3)}


@pytest.mark.parametrize(
    ("query", "error", "message"),
    [
        (VectorQuery("vec", [1.0]), InvalidArgument, "does not fit"),
        (VectorQuery("vec", [np.nan] * 16), InvalidArgument, "does not fit"),
        (VectorQuery("words", {-1: 1.0}), InvalidArgument, "does not fit"),
        (VectorQuery("year", [1.0]), InvalidArgument, "does not fit"),
        (VectorQuery("vec", VECTORS[0], top_k=0), InvalidArgument, "at least one"),
        (VectorQuery("other", VECTORS[0]), NotFound, "other"),
        (
            VectorQuery("vec", VECTORS[0], fts="x", text_field="tags"),
            FailedPrecondition,
            "index",
        ),
        (MultiQuery([SubQuery("vec", VECTORS[0])]), InvalidArgument, "2 sub-queries"),
    ],
)
def test_rejects_invalid_queries(library, query, error, message):
    with pytest.raises(error, match=message):
        library.query(query)


def test_concurrent_queries_on_shared_collection(library):
    def get_top_hit(doc_id):
        return library.query(VectorQuery("vec", VECTORS[doc_id], top_k=1)).first()

    with ThreadPoolExecutor(10) as pool:
        assert list(pool.map(get_top_hit, range(10))) == [
            (1, key_of(n), 0.0) for n in range(10)
        ]
