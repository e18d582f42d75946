"""Tests for sparse and BM25 search on sharded posting lists: exact filtered results and pruning."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_rows,
    measure_bytes_read,
    key_of,
    get_physical_plan,
    to_sorted_tuples,
)
from vicinal import (
    Collection,
    QueryBatch,
    Schema,
    knn_join,
    scalar_field,
    sparse_field,
    text_field,
)
from vicinal.indexes import SparseIndex
from vicinal.kernels.block_max import BlockedPostingLists
from vicinal.operators.conditions import at_least, has_any_term
from vicinal.operators.text import bm25_top_k
from vicinal.plans.numbering import SHARD_SIZE
from vicinal.plans.scratch import local_frame

WEIGHTS_FIELD = sparse_field("weights")
SCHEMA = Schema(
    [WEIGHTS_FIELD, text_field("body"), scalar_field("year", "int32", nullable=True)]
)
QUERY_SCHEMA = "id int, weights map<bigint, float>, body string, since int, k int"


def generate_rows(count: int) -> list[tuple]:
    """Generate rows with dimensions 0 and 1 in every vector and ``the`` and ``of`` in most texts."""
    rng = np.random.default_rng(0)

    def make_row(doc_id: int) -> tuple:
        rare_weights = {int(dim): rng.normal() for dim in rng.integers(2, 400, 4)}
        words = ["the"] * rng.poisson(3) + ["of"] * rng.poisson(2)
        words += [
            f"w{term_id}" for term_id in rng.integers(0, 900, rng.integers(2, 40))
        ]
        weights = dict(enumerate(rng.lognormal(-1, 0.7, 2))) | rare_weights
        return key_of(doc_id), weights, " ".join(words), doc_id % 50 or None

    return list(map(make_row, range(count)))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Return the path of a multi-shard collection with duplicate content and unmerged writes."""
    rows, path = generate_rows(900), str(tmp_path_factory.mktemp("ranked") / "stored")
    rows += [(f"copy_{i}", *rows[1][1:]) for i in range(300)]
    collection = Collection.create(
        spark, path, SCHEMA, local_frame(spark, rows, SCHEMA.ddl)
    )
    collection.create_index("weights")
    updated_doc = {
        "pk": key_of(7),
        "weights": {0: 50.0},
        "body": "the the w8",
        "year": 49,
    }
    collection.upsert([updated_doc, {**updated_doc, "pk": "gone"}])
    collection.delete(["gone", "copy_0", "copy_100"])
    return path


def requests(spark) -> QueryBatch:
    _, weights, body, _ = generate_rows(2)[1]
    rows = [
        (0, {0: 1.0, 1: 0.5}, "the of", None, 10),
        (1, {0: -1.0, 5: 2.0, 999: 1.0}, "w8 the unknown", 30, 40),
        (2, weights, body, 1, 7),
        (3, {7: -1.0, 8: 0.0}, "w1", 48, 5000),
        (4, {999: 1.0}, "unknown", None, 3),
        (5, {0: 1.0}, "the", 99, 3),
    ]
    return QueryBatch(local_frame(spark, rows, QUERY_SCHEMA), "id", col("k"))


def exact_search(collection: Collection, field: str, batch: QueryBatch):
    documents = collection.documents()
    if field == "body":
        return bm25_top_k(documents, field, batch)
    return knn_join(documents, WEIGHTS_FIELD, batch)


small_sparse_vectors = st.lists(
    st.dictionaries(st.integers(0, 70), st.integers(-3, 3)), max_size=4
)


@settings(deadline=None, max_examples=300)
@given(
    small_sparse_vectors,
    st.integers(1, 5),
    st.sets(st.integers(0, 70)),
    st.integers(-9, 4),
    st.data(),
)
def test_block_max_pruning_matches_brute_force(
    posting_lists, k, excluded, min_score, data
):
    query_weights = [data.draw(st.integers(-2, 2)) for _ in posting_lists]
    allowed_mask = ~np.isin(np.arange(SHARD_SIZE), list(excluded))
    weights = np.array(
        [weight for postings in posting_lists for weight in postings.values()], float
    )
    blocked_lists = BlockedPostingLists(
        pa.array(map(list, posting_lists), pa.list_(pa.int16())), weights
    )
    actual = blocked_lists.rank(
        np.arange(len(posting_lists)),
        np.array(query_weights, float),
        k,
        min_score,
        allowed_mask,
    )
    scores = {
        position: sum(
            weight * postings.get(position, 0)
            for weight, postings in zip(query_weights, posting_lists)
        )
        for position in set().union(*posting_lists) - excluded
    }
    expected = sorted(
        (-score, position) for position, score in scores.items() if score >= min_score
    )[:k]
    assert list(zip(-actual.scores, actual.positions)) == expected


@pytest.mark.parametrize("field", ["weights", "body"])
@pytest.mark.parametrize("filtered", [False, True])
def test_index_search_matches_full_scan(spark, either, folder, field, filtered):
    conditions = [at_least("year", "since")] if filtered else []
    actual = Collection.open(either, folder).search(
        field, requests(either).but(where=conditions)
    )
    batch = requests(spark).but(where=conditions)
    assert_same_rows(actual, exact_search(Collection.open(spark, folder), field, batch))


def test_sparse_search_with_shared_filter_and_text_condition(spark, folder):
    collection = Collection.open(spark, folder)
    batch = requests(spark).but(where=[has_any_term("body", "body")])
    expected = knn_join(collection.where("year % 3 = 1"), WEIGHTS_FIELD, batch)
    assert_same_rows(collection.search("weights", batch, "year % 3 = 1"), expected)


def test_shared_filter_does_not_change_bm25_scores(spark, folder, path):
    indexed = Collection.open(spark, folder)
    batch = requests(spark)
    unindexed_schema = SCHEMA.with_field(scalar_field("body", "string"))
    unindexed = Collection.create(spark, path, unindexed_schema, indexed.documents())
    expected = to_sorted_tuples(
        exact_search(indexed, "body", batch.but(where=[at_least("year", lit(40))]))
    )
    for collection in (indexed, unindexed):
        assert (
            to_sorted_tuples(collection.search("body", batch, "year >= 40")) == expected
        )


def test_filtered_text_search_does_not_read_text_column(metered, path):
    rng = np.random.default_rng(1)
    # Pad with punctuation to make the texts large without adding terms to the index.
    padding = ("".join(rng.choice(list("!#$%&()*+,-./:;"), 20_000)) for _ in range(300))
    rows = [
        (key_of(n), {}, f"the w{n % 9} {pad}", n % 50) for n, pad in enumerate(padding)
    ]
    collection = Collection.create(
        metered, path, SCHEMA, local_frame(metered, rows, SCHEMA.ddl)
    )
    batch = requests(metered).but(where=[at_least("year", "since")])
    hit_count, bytes_read = measure_bytes_read(
        metered, lambda: collection.search("body", batch).count()
    )
    assert hit_count and bytes_read < collection.store.size("documents") / 5


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory) -> Collection:
    documents = local_frame(spark, generate_rows(40_000), SCHEMA.ddl).coalesce(4)
    path = str(tmp_path_factory.mktemp("large") / "stored")
    collection = Collection.create(spark, path, SCHEMA, documents)
    collection.create_index("weights")
    return collection


@pytest.mark.parametrize("field", ["weights", "body"])
def test_common_term_queries_score_few_postings(spark, large, field):
    batch = requests(spark)
    common_term_batch = batch.but(frame=batch.frame.where("id IN (0, 5)"))
    assert large.index(field).scored_share(common_term_batch) < 0.1
    actual = large.search(field, common_term_batch)
    assert "hashpartitioning(pk" not in get_physical_plan(actual)
    assert_same_rows(actual, exact_search(large, field, common_term_batch))


def test_prunes_shards_with_low_score_upper_bound(spark, path):
    rows = [(key_of(n), {0: 1 / (1 + n)}) for n in range(4000)]
    documents = local_frame(spark, rows, "pk string, weights map<bigint, float>")
    index = SparseIndex.create(
        documents.repartitionByRange(16, "pk"), WEIGHTS_FIELD, path
    )
    batch = QueryBatch(local_frame(spark, [(0, {0: 1.0})], QUERY_SCHEMA), "id", k=300)
    assert index.scored_share(batch) == pytest.approx(4 / 16, abs=0.05)
    assert [key for _, _, key, _ in to_sorted_tuples(index.search(batch))] == [
        key for key, _ in rows[:300]
    ]
