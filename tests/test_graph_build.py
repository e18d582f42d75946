"""Tests for layered graph connectivity and build cost."""

from collections import Counter

from pyspark.sql import DataFrame

from tests.support import generate_clustered_vectors, make_vector_df
from vicinal import vector_field
from vicinal.operators.graph import build_layered_graph

VECTOR_FIELD = vector_field("vec", 24)


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total shuffle records written by a DataFrame that has already been collected."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_connects_every_node_without_shuffling_most_edges(spark):
    vectors = generate_clustered_vectors(1500, 24, seed=1)
    vectors[100:160] = vectors[0]
    graph_df = build_layered_graph(
        make_vector_df(spark, vectors), VECTOR_FIELD, 16, 200
    )
    edges = [(row.pk, row.neighbour_pk) for row in graph_df.collect() if row.layer == 0]
    out_degrees = Counter(node for node, _ in edges)
    assert len(set(edges)) == len(edges) and max(out_degrees.values()) == 32
    assert (
        len(out_degrees) == len({neighbour for _, neighbour in edges}) == len(vectors)
    )
    assert 0 < count_shuffled_rows(graph_df) < len(edges) / 2


def test_builds_all_layers_in_a_single_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents_df = make_vector_df(spark, generate_clustered_vectors(400, 24, seed=1))
    graph_df = build_layered_graph(
        documents_df.mapInArrow(count_rows, documents_df.schema), VECTOR_FIELD, 8, 50
    )
    assert len({row.layer for row in graph_df.collect()}) > 1
    assert rows_read.value == 400
