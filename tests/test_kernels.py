"""The in-task arithmetic against plain Python, on generated inputs."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import brute_force, clustered, key_of, true_distances, uniform
from vicinal.kernels import codecs, masks
from vicinal.kernels.arrays import to_lists
from vicinal.kernels.clustering import nearest_cells, starting_centres
from vicinal.kernels.measures import (
    dense_costs,
    dense_measure,
    round_scores,
    sparse_measure,
)
from vicinal.kernels.selection import best_matches

examples = settings(deadline=None, database=None, derandomize=True)
coordinates = st.floats(-60000, 60000, width=32)
vector_lists = st.lists(
    st.lists(coordinates, min_size=1, max_size=9), min_size=2, max_size=6
)
tag_lists = st.none() | st.lists(st.none() | st.integers(0, 4), max_size=4)
sparse_vectors = st.lists(
    st.dictionaries(st.integers(0, 5), st.integers(-3, 3)), min_size=1
)


def select(queries, documents, k, metric="cosine", block_rows=1500, **columns):
    """Runs the kernel over shuffled blocks and returns ``(id, rank, pk, score)``."""
    sizes = np.broadcast_to(k, len(queries))
    asked = pa.table(
        {"query_id": range(len(queries)), "k": sizes, "vector": to_lists(queries)}
    )
    stored = pa.table(
        {"pk": map(key_of, range(len(documents))), "vector": to_lists(documents)}
    )
    if columns:
        asked = asked.append_column("groups", pa.array(columns["groups"]))
        stored = stored.append_column("group", pa.array(columns["group"]))
    stored = stored.take(np.random.default_rng(0).permutation(len(stored)))
    blocks = map(pa.table, stored.to_batches(block_rows))
    (best,) = best_matches(asked, blocks, dense_measure(metric), {})
    return [
        (row["query_id"], rank, hit["pk"], hit["cost"])
        for row in best.to_pylist()
        for rank, hit in enumerate(row["hits"], start=1)
    ]


@pytest.mark.parametrize("metric", ["cosine", "l2", "ip"])
def test_selection_with_floods_of_ties(metric):
    documents = uniform(9000, 6, seed=1)
    queries = uniform(300, 6, seed=2)
    documents[::3], documents[1::50] = documents[0], 0
    queries[:100], queries[100] = documents[0], 0
    wanted = brute_force(true_distances(metric, queries, documents), 25)
    assert select(queries, documents, 25, metric) == wanted


def test_selection_with_a_size_and_groups_per_query():
    documents = uniform(12000, 4, seed=1)
    queries = uniform(400, 4, seed=2)
    random = np.random.default_rng(3)
    group = np.where(random.random(12000) < 0.4, 0, random.integers(300, size=12000))
    groups = [
        random.choice(310, random.integers(4), replace=False).tolist() for _ in queries
    ]
    groups[::7] = [[0, 5]] * len(groups[::7])
    sizes = random.choice([1, 10, 200], 400)
    visible = np.array([np.isin(group, own) for own in groups])
    distances = np.where(visible, true_distances("cosine", queries, documents), np.inf)
    wanted = [hit for hit in brute_force(distances, 200) if hit[1] <= sizes[hit[0]]]
    assert (
        select(queries, documents, sizes, block_rows=11000, group=group, groups=groups)
        == wanted
    )


def test_euclidean_distance_of_huge_nearly_equal_vectors():
    vectors = np.array([[1e7, 3.0], [1e7, 3.25]])
    assert dense_costs("l2", vectors, vectors).tolist() == [[0.0, 0.25], [0.25, 0.0]]


def test_scores_round_halves_away_from_zero():
    rounded = round_scores(np.array([2.0**-7, -(2.0**-7), -1e-9]))
    assert list(map(str, rounded)) == ["0.007813", "-0.007813", "0.0"]


@examples
@given(vector_lists, st.sampled_from(["int8", "int4"]))
def test_integer_codes(vectors, codec):
    level, wanted = codecs.LEVELS[codec], []
    for vector in vectors[1:]:
        peak = max(map(abs, vector)) or 1.0
        wanted += [
            math.copysign(math.floor(abs(level * x / peak) + 0.5), x) for x in vector
        ]
    packed = codecs.pack(pa.array(vectors, pa.list_(pa.float32())), codec)
    assert codecs.unpack(packed[1:], codec)[0].tolist() == wanted
    per_byte = 2 if codec == "int4" else 1
    sizes = [len(codes) for codes in packed.field("codes").to_pylist()]
    assert sizes == [math.ceil(len(vector) / per_byte) for vector in vectors]


@examples
@given(vector_lists)
def test_unquantized_packing_loses_nothing(vectors):
    packed = codecs.pack(pa.array(vectors, pa.list_(pa.float32())), "fp32")
    assert codecs.unpack(packed, "fp32")[0].tolist() == [
        x for vector in vectors for x in vector
    ]


@examples
@given(st.lists(st.none() | st.lists(tag_lists, max_size=3)), st.lists(tag_lists))
def test_list_conditions(queries, documents):
    def passes(clauses, held):
        return all(
            set(clause or ()) & set(held or ()) - {None} for clause in clauses or ()
        )

    tags = pa.list_(pa.int32())
    found = masks.overlaps_each(
        pa.array(queries, pa.list_(tags)), pa.array(documents, tags)
    )
    assert found.tolist() == [
        [passes(clauses, held) for held in documents] for clauses in queries
    ]


@examples
@given(sparse_vectors, sparse_vectors)
def test_sparse_costs(queries, documents):
    def table(vectors):
        entries = pa.list_(pa.struct([("key", pa.int64()), ("value", pa.float32())]))
        return pa.table(
            {"vector": pa.array([list(each.items()) for each in vectors], entries)}
        )

    def cost(query, document):
        shared = query.keys() & document.keys()
        return -sum(query[at] * document[at] for at in shared) if shared else math.inf

    wanted = [[cost(query, document) for document in documents] for query in queries]
    assert sparse_measure(table(queries), table(documents)).tolist() == wanted


@pytest.mark.parametrize("count", [1, 2, 64, 65, 700, 5000])
def test_seeding_gives_as_many_useful_centres_as_asked(count):
    sample = clustered(6000, 8, seed=1).astype(float)
    centres = starting_centres(
        np.concatenate([sample, sample[:1].repeat(3000, 0)]), count, "l2"
    )
    assert len(np.unique(centres, axis=0)) == count
    assert len(set(nearest_cells(sample, centres, "l2")[0])) > 0.98 * count


def test_seeding_needs_different_rows():
    multiples = np.array([[1.0, 0.0], [2.0, 0.0], [0.0, 1.0], [0.0, 1.0]])
    assert [
        len(starting_centres(multiples, 9, metric)) for metric in ("cosine", "l2")
    ] == [2, 3]
