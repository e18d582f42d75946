"""Tests for size checks, skew handling, and physical plan structure."""

import re
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.types import StructType

from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    simulate_executor_loss,
    get_physical_plan,
    to_sorted_tuples,
)
from vicinal.errors import FailedPrecondition
from vicinal.jobs.catalog import JOBS
from vicinal.plans import joins, ordering, scratch, sizing
from vicinal.plans.blocks import shuffle_blocks


def make_skewed_df(spark, num_rows, id_col="id"):
    """Return a DataFrame in which a third of the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 11 != 0 THEN id % 40 END"
    return spark.range(num_rows).selectExpr(f"id AS {id_col}", f"{key_expr} AS key")


def test_size_checks_measure_bytes_not_rows(spark):
    session = spark.newSession()
    session.conf.set(sizing.BROADCAST_BYTES.key, 10_000)
    narrow_df = session.range(10)
    for wide_expr in (
        "repeat('x', 2000)",
        "array(repeat('x', 2000))",
        "map(1, sequence(1, 500))",
    ):
        assert not sizing.fits_broadcast(
            narrow_df.selectExpr(f"struct({wide_expr}) AS wide")
        )
        assert (
            sizing.collect_if_small(
                narrow_df.selectExpr(f"{wide_expr} AS wide"), row_bytes=8
            )
            is None
        )
    assert sizing.fits_broadcast(narrow_df) and not sizing.fits_broadcast(
        session.range(5000)
    )
    variable_width_df = narrow_df.selectExpr(
        "struct(id) AS id", "repeat('x', 100 * id) AS text"
    )
    assert_same_rows(
        sizing.collect_if_small(variable_width_df, row_bytes=100), variable_width_df
    )
    assert sizing.collect_if_small(session.range(5000), row_bytes=8) is None


def test_size_checks_short_circuit_on_large_files(spark, path):
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.set(sizing.BROADCAST_BYTES.key, 10_000)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    df = scratch.stored(session.range(200_000, numPartitions=40), path)
    sc.setJobGroup(path, "size checks")
    assert (
        not sizing.fits_broadcast(df)
        and sizing.collect_if_small(df, row_bytes=8) is None
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(path))
    assert (
        sum(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        == 2
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(cramped, how):
    skewed_df = make_skewed_df(cramped, 900)
    lookup_df = cramped.range(60).selectExpr("id % 30 AS key", "id AS tag")
    assert_same_rows(
        joins.lookup_join(skewed_df, lookup_df, "key", "id", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(cramped):
    session = cramped.newSession()
    session.conf.set(sizing.ROWS_PER_SALT.key, 50)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined_df = joins.salted_join(
        make_skewed_df(session, 9000), session.range(40).toDF("key"), "key", "id"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_tiles_are_bounded_and_cover_every_pair_once(cramped):
    documents = make_skewed_df(cramped, 1500, "pk").withColumnRenamed("key", "group")
    queries = make_skewed_df(cramped, 150, "query_id").selectExpr(
        "query_id", "array(key) AS groups"
    )

    def count_tile_rows(query_table, blocks):
        yield pa.table({"asked": [len(query_table)], "stored": [sum(map(len, blocks))]})

    schema = StructType.fromDDL("asked long, stored long")
    tile_sizes = to_sorted_tuples(
        shuffle_blocks(documents, queries, count_tile_rows, schema, row_bytes=8).rows
    )
    expected_pairs = documents.join(queries, expr("group = groups[0]")).count()
    assert (
        sum(num_queries * num_docs for num_queries, num_docs in tile_sizes)
        == expected_pairs
    )
    assert max(
        num_queries for num_queries, _ in tile_sizes
    ) <= 2 * sizing.TILE_QUERIES.of(cramped)
    assert max(num_docs for _, num_docs in tile_sizes) <= 2 * sizing.TILE_DOCUMENTS.of(
        cramped
    )


def test_filter_by_values_escapes_string_literals(either):
    rows = [
        ("it's",),
        ("${env:HOME}",),
        ("back\\",),
        ("",),
        ("é",),
        (None,),
        ("other",),
    ]
    df = scratch.local_frame(either, rows, "value string")
    values_df = scratch.local_frame(either, rows[:-1], "wanted string")
    assert to_sorted_tuples(joins.filter_by_values(df, "value", values_df)) == sorted(
        rows[:-2]
    )


def test_row_numbers_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(5000).selectExpr("md5(string(id)) AS name")
    numbered_rows = to_sorted_tuples(ordering.number_rows(df, "name", "position"))
    assert [position for _, position in numbered_rows] == list(range(5000))


def test_previous_value_is_forward_filled_across_slices(spark):
    columns = "0 AS key", "id * id AS at", "if(id % 701 = 5, id, NULL) AS v"
    events_df = spark.range(3000).selectExpr(*columns)
    initial_df = scratch.local_frame(spark, [(0, -1)], "key int, v long")
    actual = to_sorted_tuples(
        ordering.with_previous_value(events_df, "key", "at", "v", initial_df, "before")
    )
    values = [value for _, _, value, _ in actual[:-1]]
    expected = accumulate(
        values, lambda last, value: last if value is None else value, initial=-1
    )
    assert [previous for *_, previous in actual] == list(expected)


def test_only_unsplittable_input_is_repartitioned(spark, large_tables, path):
    single_file_df = spark.read.parquet(f"{large_tables}/articles.parquet")
    assert sizing.spread(single_file_df).rdd.getNumPartitions() > 1
    multi_file_df = scratch.stored(
        single_file_df.repartition(spark.sparkContext.defaultParallelism), path
    )
    assert sizing.spread(multi_file_df) is multi_file_df


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    checkpointed_df = scratch.materialize(spark.range(3))
    assert list(Path(checkpoint_dir).glob("*/rdd-*")) and checkpointed_df.count() == 3
    assert scratch.resolve_output_dir(spark).startswith(checkpoint_dir)


@pytest.mark.parametrize(
    "job", ["bm25_sparse_encode", "write_outcomes", "text_boolean_match"]
)
def test_results_survive_executor_loss(spark, odd_tables, job):
    result_df = JOBS[job](spark, odd_tables)
    result_df.collect()
    simulate_executor_loss(spark)
    assert_matches_reference_sql(result_df, job, odd_tables)


def test_cluster_requires_shared_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(FailedPrecondition, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=sc))


@pytest.mark.parametrize("job", ["knn_filter_year", "sparse_topk"])
def test_small_batch_shuffles_only_results(spark, sample_tables, job):
    plan = get_physical_plan(JOBS[job](spark, sample_tables))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("MapInArrow")
    assert "body" not in re.search("ReadSchema: (.*)", plan)[1]


def test_group_filter_is_pushed_down_to_scan(spark, sample_tables):
    assert "In(category" in get_physical_plan(
        JOBS["knn_filter_category"](spark, sample_tables)
    )


@pytest.mark.parametrize("job", ["hybrid_rrf_dense", "text_boolean_match"])
def test_plan_has_no_cross_joins_or_row_at_a_time_udfs(spark, sample_tables, job):
    plan = get_physical_plan(JOBS[job](spark, sample_tables))
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython|SinglePartition", plan)
