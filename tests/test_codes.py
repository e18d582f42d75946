"""Tests for the default index: residual quantization and page-level reads of original vectors."""

import re

import numpy as np
import pytest

from tests.support import (
    measure_bytes_read,
    generate_clustered_vectors,
    key_of,
    get_physical_plan,
    make_query_df,
    check_hits_and_get_recall,
    compute_exact_distances,
    to_sorted_tuples,
    uniform,
    make_vector_df,
)
from vicinal import Collection, QueryBatch, Schema, vector_field
from vicinal.functions.quantization import QUANTIZATIONS
from vicinal.kernels import codecs
from vicinal.kernels.arrays import to_list_array
from vicinal.kernels.residuals import pack_residuals, unpack_residuals
from vicinal.plans import sizing
from vicinal.plans.numbering import NUMBER
from vicinal.plans.scratch import local_frame
from vicinal.plans.seeking import seek_numbers, seek_spans, seek_values
from vicinal.sources.files import write_parquet


def max_reconstruction_error(
    vectors: np.ndarray, centroids: np.ndarray, codec: str
) -> float:
    packed = pack_residuals(vectors, centroids, "l2", codec)
    return np.abs(unpack_residuals(packed, centroids, codec) - vectors).max()


@pytest.mark.parametrize("codec", QUANTIZATIONS)
def test_residual_quantization_reduces_error_and_never_increases_it(codec):
    centroids = 10.0 * uniform(200, 9, seed=1).astype(float)
    vectors = centroids + uniform(200, 9, seed=2) / 10
    baseline_errors = np.abs(
        codecs.unpack_matrix(codecs.pack(to_list_array(vectors), codec), codec)
        - vectors
    )
    assert (
        max_reconstruction_error(vectors, centroids, codec) < baseline_errors.max() / 20
    )
    assert (
        max_reconstruction_error(vectors, centroids + 70_000, codec)
        <= baseline_errors.max() * 1.001
    )
    assert max_reconstruction_error(centroids, centroids, codec) == 0


def test_default_index_reads_less_than_flat_scan_on_unclustered_data(metered, path):
    vectors = uniform(100_000, 128, seed=1)
    queries = uniform(50, 128, seed=2)
    schema = Schema([vector_field("vec", 128)])
    collection = Collection.create(
        metered, path, schema, make_vector_df(metered, vectors)
    )
    batch = QueryBatch(make_query_df(metered, queries), "id")
    collection.optimize()
    assert collection.index("vec").quantization == "int8"
    hits, small_batch_bytes = measure_bytes_read(
        metered, lambda: collection.search("vec", batch).toArrow()
    )
    assert (
        check_hits_and_get_recall(
            hits, compute_exact_distances("cosine", queries, vectors), 10
        )
        > 0.95
    )
    large_batch = QueryBatch(make_query_df(metered, uniform(500, 128, seed=3)), "id")
    _, large_batch_bytes = measure_bytes_read(
        metered, lambda: collection.search("vec", large_batch).toArrow()
    )
    collection.create_index("vec", "flat")
    _, flat_scan_bytes = measure_bytes_read(
        metered, lambda: collection.search("vec", batch).toArrow()
    )
    assert (
        flat_scan_bytes >= vectors.nbytes and small_batch_bytes < 0.7 * flat_scan_bytes
    )
    assert large_batch_bytes < 1.1 * flat_scan_bytes


def test_explicit_quantization_stores_only_quantized_vectors(spark, path):
    vectors = uniform(30_000, 128, seed=1)
    schema = Schema([vector_field("vec", 128)])
    collection = Collection.create(spark, path, schema, make_vector_df(spark, vectors))
    assert (
        collection.create_index("vec", quantization="int8").size()
        < 0.35 * vectors.nbytes
    )


@pytest.mark.parametrize(
    ("metric", "quantization"), [("l2", "int4"), ("mips_l2", "int8")]
)
def test_quantization_preserves_recall_for_vectors_far_from_origin(
    spark, path, metric, quantization
):
    vectors, queries = (
        generate_clustered_vectors(num_rows, 24, seed=num_rows) + 20
        for num_rows in (4000, 40)
    )
    schema = Schema([vector_field("vec", 24, metric)])
    collection = Collection.create(spark, path, schema, make_vector_df(spark, vectors))
    collection.create_index("vec", quantization=quantization)
    hits = collection.reopen().search(
        "vec", QueryBatch(make_query_df(spark, queries), "id")
    )
    assert (
        check_hits_and_get_recall(
            hits, compute_exact_distances(metric, queries, vectors), 10
        )
        > 0.95
    )


def test_rescoring_prunes_partitions_without_candidates(spark, path):
    documents_df = spark.range(4800, numPartitions=48).selectExpr(
        "string(id) AS pk", "array(id) AS vec"
    )
    collection = Collection.create(
        spark, path, Schema([vector_field("vec", 1, "l2")]), documents_df
    )
    collection.create_index("vec", "flat", quantization="int8")
    hits = collection.search(
        "vec", QueryBatch(make_query_df(spark, np.array([[2000]])), "id", k=1)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*_volume#\d+L = 1\)", get_physical_plan(hits)
    )
    assert to_sorted_tuples(hits) == [(0, 1, "2000", 0.0)]


def test_quantized_flat_index_breaks_ties_by_key_regardless_of_write_order(
    either, path
):
    duplicates_df = make_vector_df(either, np.ones((60, 2)))
    collection = Collection.create(
        either,
        path,
        Schema([vector_field("vec", 2)]),
        duplicates_df.where(f"pk >= '{key_of(30)}'"),
    )
    collection.create_index("vec", "flat", quantization="int8")
    collection.insert(duplicates_df.where(f"pk < '{key_of(30)}'"))
    hits = collection.search(
        "vec", QueryBatch(make_query_df(either, np.ones((1, 2))), "id", k=2)
    )
    assert to_sorted_tuples(hits) == [(0, 1, key_of(0), 0.0), (0, 2, key_of(1), 0.0)]


def test_quantized_flat_index_reads_few_original_vectors(metered, path):
    vectors = uniform(40_000, 128, seed=1)
    queries = uniform(5, 128, seed=2)
    schema = Schema([vector_field("vec", 128)])
    collection = Collection.create(
        metered, path, schema, make_vector_df(metered, vectors)
    )
    index_bytes = collection.create_index("vec", "flat", quantization="int8").size()
    batch = QueryBatch(make_query_df(metered, queries), "id")
    hits, bytes_read = measure_bytes_read(
        metered, lambda: collection.search("vec", batch).toArrow()
    )
    assert (
        check_hits_and_get_recall(
            hits, compute_exact_distances("cosine", queries, vectors), 10
        )
        == 1
    )
    assert bytes_read - index_bytes < 0.2 * vectors.nbytes


@pytest.mark.parametrize("seek_bytes", [1000, 200_000])
def test_seek_returns_all_requested_rows_and_skips_pages(metered, path, seek_bytes):
    metered.conf.set(sizing.SEEK_BYTES.key, seek_bytes)
    source_df = metered.range(60_000, numPartitions=2).selectExpr(
        f"id AS {NUMBER}", "sha2(string(id), 512) AS load"
    )
    write_parquet(source_df, path, page_rows=32)
    parquet_df = metered.read.parquet(path)
    row_numbers = [
        start + 150 * step for start in (5, 31_000, 57_000) for step in range(20)
    ]
    ranges_df = local_frame(
        metered, list(zip(row_numbers, row_numbers)), "low long, high long"
    )
    _, full_scan_bytes = measure_bytes_read(metered, parquet_df.toArrow)
    row_number_lookups = seek_spans(parquet_df, ranges_df), seek_numbers(
        parquet_df, np.array(row_numbers)
    )
    for pruned_df in (
        *row_number_lookups,
        seek_values(parquet_df, NUMBER, row_numbers),
    ):
        result, bytes_read = measure_bytes_read(metered, pruned_df.toArrow)
        assert (
            set(result[NUMBER].to_pylist()) >= set(row_numbers)
            and bytes_read < full_scan_bytes / 5
        )
    assert to_sorted_tuples(seek_spans(parquet_df, ranges_df.limit(0))) == []
