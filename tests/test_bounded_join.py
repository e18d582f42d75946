"""Tests for pair pruning in exact k-NN joins and version pruning in point-in-time searches."""

import numpy as np
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import timestamp_micros

from tests.support import (
    brute_force_top_k,
    generate_clustered_vectors,
    make_query_df,
    compute_exact_distances,
    to_sorted_tuples,
    uniform,
    make_vector_df,
)
from vicinal import QueryBatch, bounded_knn_join, vector_field
from vicinal.operators.history import SINCE, UNTIL, bucket_by_time
from vicinal.plans import sizing

VECTOR_FIELD = vector_field("vec", 24)

small_vectors = st.lists(
    st.lists(st.integers(-2, 2), min_size=3, max_size=3), min_size=1
)


@pytest.mark.parametrize("metric", ["l2", "mips_l2"])
def test_matches_brute_force_for_queries_inside_and_outside_clusters(spark, metric):
    vectors = generate_clustered_vectors(5000, 24, seed=1)
    queries = np.concatenate(
        [generate_clustered_vectors(30, 24, seed=2), uniform(30, 24, seed=3) / 50]
    )
    batch = QueryBatch(make_query_df(spark, queries), "id")
    hits = bounded_knn_join(
        make_vector_df(spark, vectors), VECTOR_FIELD.with_metric(metric), batch
    )
    assert to_sorted_tuples(hits) == brute_force_top_k(
        compute_exact_distances(metric, queries, vectors), 10
    )


def test_time_bucketing_prunes_join_without_dropping_valid_versions(spark):
    session = spark.newSession()
    session.conf.set(sizing.TILE_QUERIES.key, 50)
    events_df = session.range(1000).selectExpr("id", "id % 2 AS site")
    versions_df = events_df.selectExpr(
        "id AS pk", "site", f"id AS {SINCE}", f"id + 9 AS {UNTIL}"
    )
    batch = QueryBatch(
        events_df.withColumn("at", timestamp_micros("id")), "id", within="site"
    )
    versions_df, batch = bucket_by_time(versions_df, batch, "at")
    joined_df = batch.frame.select("id", batch.within).join(versions_df, batch.within)
    assert joined_df.count() < 0.15 * 2 * 500**2
    valid_count = joined_df.where(f"{SINCE} <= id AND id < {UNTIL}").count()
    assert valid_count == sum(min(5, timestamp // 2 + 1) for timestamp in range(1000))
