"""Tests for index recall, storage layout and maintenance, and for approximate kNN joins."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import explode, expr

from tests.support import (
    assert_same_rows,
    brute_force_top_k,
    generate_clustered_vectors,
    get_physical_plan,
    make_query_df,
    check_hits_and_get_recall,
    compute_exact_distances,
    to_sorted_tuples,
    uniform,
    make_vector_df,
)
from vicinal import (
    Collection,
    JoinEffort,
    QueryBatch,
    Schema,
    approximate_knn_join,
    neighbour_links,
    scalar_field,
    text_field,
    vector_field,
)
from vicinal.errors import InvalidArgument, NotFound, NotSupported
from vicinal.indexes import FlatIndex, HnswIndex, IvfIndex, TextIndex, open_index
from vicinal.operators import probing
from vicinal.operators.centre_table import CentreTable
from vicinal.operators.centres import BroadcastCentres
from vicinal.operators.conditions import at_least
from vicinal.plans import sizing
from vicinal.plans.scratch import local_frame, stored
from vicinal.schema import METRICS
from vicinal.sources.store import VersionedStore

VECTOR_FIELD = vector_field("vec", 24)
STORED = generate_clustered_vectors(6000, 24, seed=1)
ASKED = generate_clustered_vectors(60, 24, seed=2)


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    df = make_vector_df(spark, STORED, year=np.arange(6000), site=np.arange(6000) % 7)
    return stored(df, str(tmp_path_factory.mktemp("vectors") / "all"))


@pytest.fixture(scope="module")
def batch(spark):
    since = np.resize([0, 3000, 5900, 5995, 9999], 60)
    return QueryBatch(
        make_query_df(spark, ASKED, since=since, site=np.arange(60) % 8), "id"
    )


@pytest.mark.parametrize("metric", METRICS)
def test_flat_index_is_exact(documents, batch, path, metric):
    index = FlatIndex.create(documents, VECTOR_FIELD.with_metric(metric), path)
    assert to_sorted_tuples(index.search(batch)) == brute_force_top_k(
        compute_exact_distances(metric, ASKED, STORED), 10
    )


@pytest.mark.parametrize(
    ("kind", "metric", "quantization"),
    [
        (FlatIndex, "mips_l2", "int4"),
        (IvfIndex, "l2", "int8"),
        (IvfIndex, "ip", None),
        (IvfIndex, "mips_l2", "fp16"),
        (HnswIndex, "cosine", "int8"),
        (HnswIndex, "l2", None),
    ],
)
def test_recall_of_reopened_indexes(
    spark, documents, batch, path, kind, metric, quantization
):
    kind.create(
        documents, VECTOR_FIELD.with_metric(metric), path, quantization=quantization
    )
    index = open_index(spark, path, "vec")
    hits = (
        index.search_and_rescore(batch, documents)
        if quantization
        else index.search(batch)
    )
    assert (
        check_hits_and_get_recall(
            hits, compute_exact_distances(metric, ASKED, STORED), 10
        )
        > 0.95
    )


@pytest.mark.parametrize(
    ("kind", "rows", "dims", "floor"),
    [(IvfIndex, 1000, 64, 0.90), (HnswIndex, 100_000, 128, 0.95)],
)
def test_recall_on_uniform_data(spark, tmp_path, kind, rows, dims, floor):
    vectors = uniform(rows, dims, seed=1)
    queries = uniform(50, dims, seed=2)
    documents = stored(make_vector_df(spark, vectors), str(tmp_path / "vectors"))
    index = kind.create(documents, vector_field("vec", dims), str(tmp_path / "index"))
    query_batch = QueryBatch(make_query_df(spark, queries), "id")
    assert index.scanned_share(query_batch) < 1
    assert (
        check_hits_and_get_recall(
            index.search(query_batch),
            compute_exact_distances("cosine", queries, vectors),
            10,
        )
        > floor
    )


def test_optimize_builds_default_index_with_low_scan_fraction(
    spark, documents, batch, path
):
    Collection.create(spark, path, Schema([VECTOR_FIELD]), documents).optimize()
    collection = Collection.open(spark, path)
    assert collection.index("vec").kind == "hnsw"
    assert collection.index("vec").scanned_share(batch) < 0.1
    distances = compute_exact_distances("cosine", ASKED, STORED)
    assert (
        check_hits_and_get_recall(collection.search("vec", batch), distances, 10) > 0.95
    )
    collection.drop_index("vec")
    collection.optimize()
    assert collection.indexes() == {}


def test_ivf_builds_requested_number_of_cells(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(sizing.CENTRE_BYTES.key, 8 * 24 * 3000)
    df = make_vector_df(session, STORED)
    for num_cells in (3000, 3001):
        index = IvfIndex.create(
            df, VECTOR_FIELD, f"{tmp_path}/{num_cells}", cells=num_cells, iterations=1
        )
        assert len(index.stored_centres()) == num_cells


def test_fp16_quantization_keeps_out_of_range_vectors(spark, path):
    vectors = np.array([[70_000.0, 0.0], [0.0, 1.0], [3e38, -3e38], [65_519.0, 9.0]])
    schema = Schema([vector_field("vec", 2, "l2")])
    collection = Collection.create(spark, path, schema, make_vector_df(spark, vectors))
    index = collection.create_index("vec", "flat", quantization="fp16")
    query_batch = QueryBatch(make_query_df(spark, vectors[:1]), "id")
    for search in (index.search, lambda batch: collection.search("vec", batch)):
        assert [
            int(key[4:]) for _, _, key, _ in to_sorted_tuples(search(query_batch))
        ] == [0, 3, 1, 2]


def test_ivf_partitions_by_cell_and_prunes_partitions(documents, batch, path):
    index = IvfIndex.create(
        documents, VECTOR_FIELD, path, cells=30, folder_per_cell=True
    )
    assert len(list(Path(path).rglob("cell=*"))) == 30
    assert index.calibration["10"] < 10
    single_query_hits = index.search(batch.but(frame=batch.frame.limit(1)))
    assert 0 < len(single_query_hits.inputFiles()) < 10
    expected = brute_force_top_k(compute_exact_distances("cosine", ASKED, STORED), 10)
    assert to_sorted_tuples(index.search(batch, probes=30)) == expected


def test_calibration_is_robust_to_near_duplicates(spark, tmp_path):
    originals = uniform(1500, 24, seed=1)
    queries = uniform(60, 24, seed=2)
    vectors = np.repeat(originals, 12, axis=0) + uniform(18_000, 24, seed=3) / 100
    documents = stored(make_vector_df(spark, vectors), f"{tmp_path}/vectors")
    index = IvfIndex.create(documents, VECTOR_FIELD, f"{tmp_path}/index")
    hits = index.search(QueryBatch(make_query_df(spark, queries), "id"))
    assert (
        check_hits_and_get_recall(
            hits, compute_exact_distances("cosine", queries, vectors), 10
        )
        > 0.95
    )


def test_filters_preserve_recall_and_result_size(documents, batch, path):
    index = IvfIndex.create(documents, VECTOR_FIELD, path, include=["year", "site"])
    hits = index.search(batch.but(where=[at_least("year", "since")], within="site"))
    pushed_filters = (
        get_physical_plan(hits).split("PushedFilters: ")[1].split("ReadSchema")[0]
    )
    for predicate in ("In(cell", "In(fields.site", "GreaterThanOrEqual(fields.year"):
        assert predicate in pushed_filters
    since, site = (
        np.array(batch.frame.toArrow()[name])[:, None] for name in ("since", "site")
    )
    filter_mask = (np.arange(6000) >= since) & (np.arange(6000) % 7 == site)
    distances = np.where(
        filter_mask, compute_exact_distances("cosine", ASKED, STORED), np.inf
    )
    assert check_hits_and_get_recall(hits, distances, 10) > 0.95
    with pytest.raises(InvalidArgument):
        index.search(batch.but(where=[at_least("other", "since")]))


@pytest.mark.parametrize(
    ("condition", "visible"),
    [
        ("year >= 5000", np.arange(6000) >= 5000),
        ("year >= 0 AND site = 1", np.arange(6000) % 7 == 1),
        ("year < 50 AND site = 1", (np.arange(6000) < 50) & (np.arange(6000) % 7 == 1)),
    ],
)
def test_filter_on_any_field_uses_index(
    spark, documents, batch, path, condition, visible
):
    schema = Schema(
        [VECTOR_FIELD, scalar_field("year", "int64"), scalar_field("site", "int64")]
    )
    collection = Collection.create(spark, path, schema, documents)
    collection.create_index("vec", "ivf", include=["year"])
    hits = collection.search("vec", batch, condition)
    assert all("_table=vec.entries" in file for file in hits.inputFiles())
    distances = np.where(
        visible, compute_exact_distances("cosine", ASKED, STORED), np.inf
    )
    assert check_hits_and_get_recall(hits, distances, 10) > 0.95


@pytest.mark.parametrize("kind", [IvfIndex, HnswIndex])
def test_search_with_batch_too_large_to_broadcast(cramped, path, kind):
    index = kind.create(make_vector_df(cramped, STORED[:200]), VECTOR_FIELD, path)
    hits = index.search(QueryBatch(make_query_df(cramped, ASKED[:20]), "id"))
    assert (
        check_hits_and_get_recall(
            hits, compute_exact_distances("cosine", ASKED[:20], STORED[:200]), 10
        )
        > 0.95
    )


@pytest.mark.parametrize("element", ["int8", "fp64"])
def test_search_supports_other_element_types(spark, batch, path, element):
    vectors = np.clip(np.round(STORED[:300] * 100), -128, 127)
    collection = Collection.create(
        spark, path, Schema([vector_field("vec", 24, element=element)])
    )
    assert collection.insert(make_vector_df(spark, vectors)).error_count == 0
    expected = brute_force_top_k(compute_exact_distances("cosine", ASKED, vectors), 10)
    assert to_sorted_tuples(collection.search("vec", batch)) == expected
    collection.create_index("vec", "ivf", recall=1.0)
    assert to_sorted_tuples(collection.search("vec", batch)) == expected


def test_quantization_reduces_index_size(documents, tmp_path):
    sizes = [
        FlatIndex.create(
            documents, VECTOR_FIELD, f"{tmp_path}/{codec}", quantization=codec
        ).size()
        for codec in ("int4", "int8", "fp16", None)
    ]
    assert sizes == sorted(sizes) and sizes[1] < sizes[3] / 2


def test_hnsw_layer_sizes_and_node_degrees(documents, path):
    edges = to_sorted_tuples(
        HnswIndex.create(documents, VECTOR_FIELD, path, m=4, ef_construction=50).links(
            documents
        )
    )
    degrees = Counter((layer, src) for layer, src, _, _ in edges)
    assert len(set(edges)) == len(edges)
    assert all(src != dst and (layer, dst) in degrees for layer, src, dst, _ in edges)
    assert all(degree <= (4 if layer else 8) for (layer, _), degree in degrees.items())
    layer_sizes = Counter(layer for layer, _ in degrees)
    assert layer_sizes[0] == 6000 and layer_sizes[1] == pytest.approx(6000 / 4, rel=0.1)


@pytest.mark.parametrize(
    ("kind", "options"),
    [
        ("flat", {}),
        ("ivf", {}),
        ("hnsw", {"folder_per_cell": True, "retrain_after": 9}),
    ],
)
def test_indexes_are_updated_on_write(spark, documents, batch, path, kind, options):
    collection = Collection.create(
        spark, path, Schema([VECTOR_FIELD]), documents.where("year < 5000")
    )
    collection.create_index("vec", kind, **options)
    updated_vectors = np.concatenate([ASKED, STORED[60:]])
    collection.upsert(make_vector_df(spark, ASKED))
    collection.insert(documents.where("year >= 5000"))
    collection.delete(documents.where("year BETWEEN 30 AND 4999"))
    distances = compute_exact_distances("cosine", ASKED, updated_vectors)
    distances[:, 30:5000] = np.inf
    assert (
        check_hits_and_get_recall(
            collection.reopen().search("vec", batch), distances, 10
        )
        > 0.95
    )
    collection.optimize()
    assert (
        check_hits_and_get_recall(
            collection.reopen().search("vec", batch), distances, 10
        )
        > 0.95
    )


def test_small_writes_update_cell_sizes_without_retraining(spark, documents, path):
    collection = Collection.create(spark, path, Schema([VECTOR_FIELD]), documents)
    centroids = collection.create_index("vec", "ivf").stored_centres().matrix
    collection.upsert(make_vector_df(spark, ASKED))
    collection.delete(documents.where("year BETWEEN 30 AND 499"))
    for _ in range(2):
        index = collection.reopen().index("vec")
        recounted = index.stored_centres().counted(index.entries())
        assert index.current_centres().members.tolist() == recounted.members.tolist()
        assert recounted.members.sum() == 5530 and np.array_equal(
            recounted.matrix, centroids
        )
        collection.optimize()


@pytest.mark.parametrize("centre_table", [False, True])
def test_index_build_does_not_scan_entries_to_count_or_sample(
    spark, documents, path, monkeypatch, centre_table
):
    centroids_cls = CentreTable if centre_table else BroadcastCentres
    counted_files = []
    plans = {}
    original_counted = centroids_cls.counted
    original_append = VersionedStore.append

    def spy_counted(centroids, df, *args):
        counted_files.extend(df.inputFiles())
        return original_counted(centroids, df, *args)

    def spy_append(store, table, df, *args, **kwargs):
        plans[table] = get_physical_plan(df)
        return original_append(store, table, df, *args, **kwargs)

    schema = Schema([VECTOR_FIELD, scalar_field("site", "int64", nullable=True)])
    input_df = documents.selectExpr(
        "pk", "if(year < 10, NULL, vec) AS vec", "nullif(site, 0) AS site"
    )
    collection = Collection.create(spark, path, schema, input_df.repartition(3))
    collection.upsert(make_vector_df(spark, ASKED[[0] * 30]))
    monkeypatch.setattr(centroids_cls, "counted", spy_counted)
    monkeypatch.setattr(VersionedStore, "append", spy_append)
    index = collection.create_index("vec", "ivf", cells=20, centre_table=centre_table)
    assert any("vec.summaries" in file for file in counted_files)
    assert not any("vec.entries" in file for file in counted_files)
    assert "rangepartitioning" not in plans["vec.places"]

    cell_sizes_df = (
        index.stored_centres().frame().where("members > 0").select("cell", "members")
    )
    assert to_sorted_tuples(cell_sizes_df) == to_sorted_tuples(
        index.entries().groupBy("cell").count()
    )
    assignments_df = collection.store.read("vec.places")
    assert_same_rows(assignments_df, index.entries().select("_number", "cell"))
    for file in assignments_df.inputFiles():
        doc_numbers = spark.read.parquet(file).toArrow()["_number"].to_pylist()
        assert doc_numbers == sorted(doc_numbers)


def test_optimize_keeps_cell_assignments_correct(spark, documents, path):
    collection = Collection.create(spark, path, Schema([VECTOR_FIELD]), documents)
    collection.create_index("vec", "ivf", cells=40, folder_per_cell=True)
    collection.upsert(make_vector_df(spark, ASKED[:2]))
    collection.delete(documents.where("year BETWEEN 200 AND 999"))
    collection.optimize()
    index = collection.reopen().index("vec")
    vectors_df = collection.documents().selectExpr("pk", "vec AS vector")
    expected_df = index.stored_centres().assign(vectors_df).select("pk", "cell")
    assert sorted(index.entries().select("pk", "cell").collect()) == sorted(
        expected_df.collect()
    )
    assert not index.is_fragmented


def test_index_can_be_created_on_empty_collection(spark, documents, batch, path):
    collection = Collection.create(spark, path, Schema([VECTOR_FIELD]))
    collection.create_index("vec")
    assert collection.search("vec", batch).isEmpty()
    collection.insert(documents)
    distances = compute_exact_distances("cosine", ASKED, STORED)
    assert (
        check_hits_and_get_recall(collection.search("vec", batch), distances, 10) > 0.95
    )
    collection.optimize()
    assert len(collection.index("vec").stored_centres()) > 1
    assert (
        check_hits_and_get_recall(collection.search("vec", batch), distances, 10) > 0.95
    )


def test_drop_and_replace_index(spark, documents, path):
    collection = Collection.create(spark, path, Schema([VECTOR_FIELD]), documents)
    collection.create_index("vec", "flat", quantization="int8")
    collection.drop_index("vec")
    assert collection.reopen().indexes() == {}
    assert collection.reopen().schema["vec"].index_type is None
    with pytest.raises(NotFound):
        collection.drop_index("vec")
    collection.create_index("vec", "flat", metric="l2")
    assert collection.reopen().schema["vec"] == vector_field("vec", 24, "l2", "flat")


@pytest.mark.parametrize(
    ("options", "error"),
    [
        ({"index_type": "tree"}, InvalidArgument),
        ({"index_type": "fts"}, NotSupported),
        ({"quantization": "int2"}, InvalidArgument),
        ({"m": 1}, InvalidArgument),
        ({"recall": 1.5}, InvalidArgument),
    ],
)
def test_create_index_rejects_invalid_options(spark, path, options, error):
    with pytest.raises(error):
        Collection.create(spark, path, Schema([VECTOR_FIELD])).create_index(
            "vec", **options
        )


def test_incremental_text_index_matches_full_rebuild(spark, tmp_path):
    def make_text_df(*rows):
        return local_frame(spark, rows, "pk string, body string")

    body_field = text_field("body", nullable=True)
    initial_df = make_text_df(
        ("a", "red fox fox"), ("b", "red hen"), ("c", "lone wolf")
    )
    collection = Collection.create(
        spark, f"{tmp_path}/kept", Schema([body_field]), initial_df
    )
    for _ in range(2):
        collection.upsert(make_text_df(("a", "fox"), ("b", None), ("d", "red red owl")))
        collection.delete(["c", "x"])
    incremental_index = collection.reopen().index("body")
    rebuilt_index = TextIndex.create(
        collection.documents(), body_field, f"{tmp_path}/fresh"
    )
    assert incremental_index.totals == rebuilt_index.totals == (3, 4)
    assert to_sorted_tuples(incremental_index.frequencies()) == [
        ("fox", 1, 1),
        ("owl", 1, 1),
        ("red", 1, 2),
    ]
    assert_same_rows(incremental_index.postings(), rebuilt_index.postings())
    assert_same_rows(incremental_index.lengths(), rebuilt_index.lengths())
    batch = QueryBatch(make_text_df(("q", "red fox wolf")).toDF("id", "body"), "id")
    assert_same_rows(incremental_index.search(batch), rebuilt_index.search(batch))


@pytest.mark.parametrize("metric", ["l2", "mips_l2"])
def test_approximate_join(documents, batch, metric):
    hits = approximate_knn_join(documents, VECTOR_FIELD.with_metric(metric), batch)
    assert (
        check_hits_and_get_recall(
            hits, compute_exact_distances(metric, ASKED, STORED), 10
        )
        > 0.9
    )


def test_approximate_join_with_two_levels_of_cells(spark):
    session = spark.newSession()
    session.conf.set(sizing.TILE_DOCUMENTS.key, 64)
    effort = JoinEffort(levels=2, cell_rows=8)
    batch = QueryBatch(make_query_df(session, ASKED), "id", k=5)
    hits = approximate_knn_join(
        make_vector_df(session, STORED), VECTOR_FIELD, batch, effort
    )
    assert (
        check_hits_and_get_recall(
            hits, compute_exact_distances("cosine", ASKED, STORED), 5
        )
        > 0.9
    )


def test_neighbour_links_with_duplicate_and_scaled_vectors(spark):
    vectors = STORED[:4500].copy()
    vectors[::3], vectors[1] = vectors[0], 0
    vectors[::6] *= np.linspace(0.5, 9, 750, dtype=np.float32)[:, None]
    distances = compute_exact_distances("cosine", vectors, vectors)
    np.fill_diagonal(distances, np.inf)
    edges_df = neighbour_links(make_vector_df(spark, vectors), VECTOR_FIELD, 6)
    assert (
        check_hits_and_get_recall(
            edges_df.withColumn("pk", expr("int(substr(pk, 5))")), distances, 6
        )
        > 0.9
    )


def test_near_duplicates_do_not_cause_all_pairs_comparison(spark, monkeypatch):
    vectors = STORED.copy()
    original_route = probing.route_by_recall
    pair_counts = []
    vectors[::3] = vectors[0] + uniform(2000, 24, seed=5) / 100

    def spy_route(queries, centroids, *args):
        routed_df = original_route(queries, centroids, *args)
        probe_counts = centroids.counted(
            routed_df.select(explode("groups").alias("cell"))
        )
        pair_counts.append(probe_counts.members @ centroids.members)
        return routed_df

    monkeypatch.setattr(probing, "route_by_recall", spy_route)
    edges_df = neighbour_links(
        make_vector_df(spark, vectors), VECTOR_FIELD, 6, JoinEffort(cell_rows=64)
    )
    distances = compute_exact_distances("cosine", vectors, vectors)
    np.fill_diagonal(distances, np.inf)
    assert (
        check_hits_and_get_recall(
            edges_df.withColumn("pk", expr("int(substr(pk, 5))")), distances, 6
        )
        > 0.9
    )
    assert sum(pair_counts) < 0.15 * 6000**2
