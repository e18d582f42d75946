"""Tests that tag and term posting sets give correct results without shuffling documents."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    measure_bytes_read,
    key_of,
    get_physical_plan,
    to_sorted_tuples,
    uniform,
    make_vector_df,
)
from vicinal import (
    Collection,
    QueryBatch,
    Schema,
    array_field,
    text_field,
    vector_field,
)
from vicinal.operators import value_sets
from vicinal.operators.conditions import contains_any
from vicinal.operators.postings import get_query_value_lists
from vicinal.plans.numbering import SHARD_SIZE
from vicinal.plans.scratch import local_frame

SCHEMA = Schema(
    [
        vector_field("vec", 1, "l2", index_type=None),
        array_field("tags", "string", indexed=True, nullable=True),
        text_field("body"),
    ]
)
ROW_COUNT = SHARD_SIZE + 3000
TAG_INTERVALS = {"all": 1, "half": 2, "third": 3, "some": 200, "rare": 17_001}
DELETED_ROWS = {0, 6}


def holders(tag: str) -> set[int]:
    return set(range(0, ROW_COUNT, TAG_INTERVALS.get(tag, ROW_COUNT))) - DELETED_ROWS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write two shards from one task, upsert one document, delete another and return the path."""
    tag_exprs = ", ".join(
        f"if(id % {interval} = 0, '{tag}', NULL)"
        for tag, interval in TAG_INTERVALS.items()
    )
    documents = spark.range(ROW_COUNT, numPartitions=1).selectExpr(
        "format_string('doc_%06d', id) AS pk",
        "array(id) AS vec",
        f"array({tag_exprs}) AS tags",
        f"concat_ws(' ', {tag_exprs}) AS body",
    )
    path = str(tmp_path_factory.mktemp("sets") / "stored")
    collection = Collection.create(spark, path, SCHEMA, documents)
    collection.upsert({"pk": key_of(0), "vec": [0], "tags": None, "body": ""})
    collection.delete(key_of(6))
    return path


def test_stores_common_values_as_bitmaps_and_rare_values_as_lists(spark, folder):
    sets_df = Collection.open(spark, folder).index("tags").sets()
    bitmap_rows = to_sorted_tuples(
        sets_df.where("bitmap IS NOT NULL AND positions IS NULL").select(
            "value", "shard"
        )
    )
    assert bitmap_rows == [
        (tag, shard) for tag in ("all", "half", "third") for shard in (0, 1)
    ]
    assert sets_df.count() == 2 * len(TAG_INTERVALS)


def test_filter_on_common_tags_adds_no_shuffle(either, folder):
    predicate = "tags CONTAIN_ANY ('half', 'rare') AND NOT tags CONTAIN_ANY ('third')"
    collection = Collection.open(either, folder)
    filtered_df = collection.where(predicate).select("pk")
    baseline_shuffles = get_physical_plan(collection.documents()).count(
        "hashpartitioning"
    )
    assert get_physical_plan(filtered_df).count("hashpartitioning") == baseline_shuffles
    expected_ids = (holders("half") | holders("rare")) - holders("third")
    assert to_sorted_tuples(filtered_df) == [
        (key_of(doc_id),) for doc_id in sorted(expected_ids)
    ]


def test_search_by_common_tags_does_not_shuffle_documents(spark, folder):
    queries = local_frame(
        spark, [(1, [0.0], ["half"])], "id int, vec array<float>, of array<string>"
    )
    batch = QueryBatch(queries, "id", k=3, where=[contains_any("tags", "of")])
    hits = Collection.open(spark, folder).search("vec", batch)
    assert get_physical_plan(hits).count("hashpartitioning") == 1
    assert "hashpartitioning(query_id" in get_physical_plan(hits)
    assert [key for _, _, key, _ in to_sorted_tuples(hits)] == [
        key_of(2),
        key_of(4),
        key_of(8),
    ]


def test_rare_tag_filter_reads_only_matching_pages(metered, path):
    tags = [[f"tag{doc_id % 5000}"] for doc_id in range(40_000)]
    schema = Schema([vector_field("vec", 64, index_type=None), SCHEMA["tags"]])
    documents = make_vector_df(metered, uniform(len(tags), 64, seed=1), tags=tags)
    collection = Collection.create(metered, path, schema, documents)
    actual, bytes_read = measure_bytes_read(
        metered, lambda: to_sorted_tuples(collection.where("tags CONTAIN_ANY ('tag7')"))
    )
    assert [key for key, *_ in actual] == [
        key_of(doc_id) for doc_id in range(7, 40_000, 5000)
    ]
    assert bytes_read < collection.store.size("documents") / 10


def test_lookup_counts_distinct_matching_values(spark, either, folder):
    tags_by_query = {
        1: ["third", "some", "some", None],
        2: ["rare", "unknown"],
        3: [],
        4: None,
    }
    batch = QueryBatch(
        local_frame(either, tags_by_query.items(), "id int, tags array<string>"), "id"
    )
    actual = Collection.open(either, folder).index("tags").lookup(batch)
    assert either is not spark or "hashpartitioning" not in get_physical_plan(actual)
    expected = []
    for query_id, tags in tags_by_query.items():
        counts = np.bincount(
            [doc_id for tag in set(tags or ()) for doc_id in holders(tag)]
        )
        expected += [
            (query_id, key_of(doc_id), counts[doc_id])
            for doc_id in np.flatnonzero(counts)
        ]
    assert to_sorted_tuples(actual) == expected


def test_conjunctions_and_disjunctions_of_terms(either, folder):
    texts = [
        "half AND third",
        "all AND rare AND third",
        "some AND rare",
        "all AND unknown",
        "rare",
    ]
    batch = QueryBatch(
        local_frame(either, list(enumerate(texts)), "id int, body string"), "id"
    )
    index = Collection.open(either, folder).index("body")
    for search, set_op in (index.matching_all, set.intersection), (
        index.matching_any,
        set.union,
    ):
        matches = (set_op(*map(holders, text.split(" AND "))) for text in texts)
        expected = [
            (query_id, key_of(doc_id))
            for query_id, doc_ids in enumerate(matches)
            for doc_id in sorted(doc_ids)
        ]
        assert to_sorted_tuples(search(batch)) == expected


def test_conjunction_joins_only_shards_containing_rarest_value(spark):
    one_doc_per_shard = spark.range(500).selectExpr(f"id * {SHARD_SIZE} AS _number")
    value_col = expr(
        "explode(if(_number = 0, array('a', 'b', 'rare'), array('a', 'b'))) AS value"
    )
    sets_df = value_sets.sets_from_postings(
        one_doc_per_shard.select(value_col, "_number")
    )
    queries = local_frame(
        spark, [(1, ["a", "rare", "b"])], "id int, terms array<string>"
    )
    query_values = get_query_value_lists(queries, "id", "terms")
    assert value_sets.collect_sets_by_rarest_value(sets_df, query_values).count() == 3
    assert to_sorted_tuples(value_sets.match_all_values(sets_df, query_values)) == [
        (1, 0)
    ]
