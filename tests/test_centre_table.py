"""Tests for IVF indexes with too many centroids to broadcast."""

import numpy as np
import pytest
from pyspark.sql import SparkSession

from tests.support import (
    generate_clustered_vectors,
    make_query_df,
    check_hits_and_get_recall,
    compute_exact_distances,
    to_sorted_tuples,
    make_vector_df,
)
from vicinal import Collection, QueryBatch, Schema, scalar_field, vector_field
from vicinal.indexes import IvfIndex
from vicinal.kernels.arrays import to_matrix
from vicinal.operators.centre_table import CentreTable
from vicinal.operators.centres import BroadcastCentres
from vicinal.plans import sizing

MOST_BROADCAST, CELLS = 20, 400
STORED = generate_clustered_vectors(8000, 24, seed=1)
ASKED = generate_clustered_vectors(40, 24, seed=2)


@pytest.fixture
def small_memory(spark, monkeypatch) -> SparkSession:
    """Return a session in which broadcasting more than ``MOST_BROADCAST`` centroids fails."""
    session = spark.newSession()
    original_init = BroadcastCentres.__init__
    session.conf.set(sizing.CENTRE_BYTES.key, 8 * 24 * MOST_BROADCAST)

    def init_with_size_check(self, spark, table, *args, **kwargs):
        assert len(table) <= MOST_BROADCAST
        original_init(self, spark, table, *args, **kwargs)

    monkeypatch.setattr(BroadcastCentres, "__init__", init_with_size_check)
    return session


def test_trains_all_cells_and_compares_vectors_with_few_centroids(small_memory, path):
    documents_df = make_vector_df(small_memory, STORED)
    index = IvfIndex.create(documents_df, vector_field("vec", 24), path, cells=CELLS)
    centroid_table = index.stored_centres()
    assert (
        isinstance(centroid_table, CentreTable)
        and centroid_table.reach <= len(centroid_table.guides) / 4
    )
    centroids = centroid_table.frame().toArrow().sort_by("cell")
    assert centroids["cell"].to_pylist() == list(range(CELLS))
    assigned_cells = [
        cell for _, cell in to_sorted_tuples(index.entries().select("pk", "cell"))
    ]
    assert (
        centroids["members"].to_pylist()
        == np.bincount(assigned_cells, minlength=CELLS).tolist()
    )
    nearest_cells = compute_exact_distances(
        "cosine", STORED, to_matrix(centroids["centre"])
    ).argmin(axis=1)
    assert np.mean(nearest_cells == assigned_cells) > 0.95
    batch = QueryBatch(make_query_df(small_memory, ASKED), "id")
    assert (
        check_hits_and_get_recall(
            index.search(batch), compute_exact_distances("cosine", ASKED, STORED), 10
        )
        > 0.95
    )
    assert index.scanned_share(batch) < 0.1


def test_centroid_table_supports_quantization_filters_and_inserts(small_memory, path):
    documents_df = make_vector_df(small_memory, STORED[:3000], year=np.arange(3000))
    schema = Schema([vector_field("vec", 24, "ip"), scalar_field("year", "int64")])
    collection = Collection.create(
        small_memory, path, schema, documents_df.where("year < 2500")
    )
    index = collection.create_index("vec", iterations=1, quantization="int8")
    assert len(index.stored_centres()) > 2 * MOST_BROADCAST
    collection.insert(documents_df.where("year >= 2500"))
    batch = QueryBatch(make_query_df(small_memory, ASKED), "id")
    distances = compute_exact_distances("ip", ASKED, STORED[:3000])
    distances[:, :2000] = np.inf
    assert (
        check_hits_and_get_recall(
            collection.reopen().search("vec", batch, "year >= 2000"), distances, 10
        )
        > 0.95
    )


def test_extra_cells_stay_empty_with_few_distinct_vectors(small_memory, path):
    duplicates_df = make_vector_df(small_memory, np.repeat(STORED[:3], 200, axis=0))
    index = IvfIndex.create(
        duplicates_df, vector_field("vec", 24, "l2"), path, cells=50, iterations=1
    )
    cell_sizes = to_sorted_tuples(
        index.stored_centres().frame().select("cell", "members")
    )
    assert cell_sizes == list(enumerate([200] * 3 + [0] * 47))
