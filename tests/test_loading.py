"""Tests for resumable loads, job output directories, and the command line."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    measure_bytes_read,
    to_sorted_tuples,
)
from vicinal import Collection, Schema, scalar_field, sparse_field
from vicinal.errors import AlreadyExists
from vicinal.jobs.catalog import JOBS
from vicinal.jobs.tables import ARTICLE, read_table
from vicinal.loading import (
    get_batch_counts,
    get_log_outcomes,
    resume_insert,
    resume_log,
)
from vicinal.plans.scratch import local_frame
from vicinal.sources.json_lines import parse_documents


def test_resumed_load_is_independent_of_stop_point(spark, odd_tables, path):
    feed_df = read_table(spark, odd_tables, "article_feed")
    Collection.create(spark, path, ARTICLE)
    for until in (-100, 11, None):
        resume_insert(
            Collection.open(spark, path), feed_df, "feed_id", "batch_id", until
        )
    collection = Collection.open(spark, path)
    assert_matches_reference_sql(
        get_batch_counts(collection), "bulk_load_resume", odd_tables
    )
    success_count = sum(
        row.success_count for row in get_batch_counts(collection).collect()
    )
    assert collection.documents().count() == success_count
    resume_insert(collection.reopen(), feed_df, "feed_id", "batch_id")
    assert collection.reopen().store.version == collection.store.version


def test_late_row_with_lower_sequence_replaces_existing_row_and_is_counted(spark, path):
    collection = Collection.create(spark, path, Schema([scalar_field("n", "int32")]))
    feed_rows = [
        (5, "x", "a", 50),
        (6, "x", "b", 60),
        (2, "y", "a", 20),
        (3, "y", "c", None),
    ]
    for num_rows in (2, 4):
        feed_df = local_frame(
            spark, feed_rows[:num_rows], "id int, batch string, pk string, n int"
        )
        resume_insert(collection, feed_df, "id", "batch")
    assert to_sorted_tuples(collection.reopen().documents("id")) == [
        ("a", 20, 2),
        ("b", 60, 6),
    ]
    assert to_sorted_tuples(get_batch_counts(collection)) == [("x", 1, 1), ("y", 1, 1)]
    rejected_df = collection.refused().select("_sequence", "_outcome")
    assert to_sorted_tuples(rejected_df) == [
        (3, "invalid_argument"),
        (5, "already_exists"),
    ]


def test_duplicate_delivery_is_detected_without_scanning_older_runs(metered, path):
    collection = Collection.create(metered, path, Schema([scalar_field("n", "int32")]))
    feed_df = metered.range(100_000).selectExpr(
        "id", "0 AS batch", "string(id) AS pk", "1 AS n"
    )
    latest_df = feed_df.where("id >= 99990")

    def load_and_measure_bytes(df, until=None) -> int:
        return measure_bytes_read(
            metered, lambda: resume_insert(collection, df, "id", "batch", until)
        )[1]

    load_and_measure_bytes(feed_df, until=99_989)
    load_and_measure_bytes(latest_df)
    version = collection.store.version
    assert load_and_measure_bytes(latest_df) < load_and_measure_bytes(feed_df) / 5
    assert collection.store.version == version
    assert to_sorted_tuples(get_batch_counts(collection)) == [(0, 100_000, 0)]


def test_late_insert_replays_previously_rejected_update(spark, path):
    collection = Collection.create(spark, path, Schema([scalar_field("n", "int32")]))
    log = [(5, "update", "a", ["n"], 50), (7, "insert", "a", None, 70)]
    log.append((1, "insert", "a", None, 10))
    for num_rows in (2, 3):
        log_schema = "seq int, op string, pk string, set_fields array<string>, n int"
        report = resume_log(
            collection, local_frame(spark, log[:num_rows], log_schema), "seq"
        )
    assert report.counts == {("insert", "ok"): 1}
    assert to_sorted_tuples(collection.reopen().documents("seq")) == [("a", 50, 5)]
    assert [row[-1] for row in to_sorted_tuples(get_log_outcomes(collection))] == [
        "ok",
        "ok",
        "already_exists",
    ]


def test_incremental_loads_match_single_run(spark, sample_tables, tmp_path):
    def load_in_chunks(job: str, table_name: str):
        table = pq.read_table(f"{sample_tables}/{table_name}.parquet")
        input_dir = tmp_path / table_name
        (input_dir / f"{table_name}.parquet").mkdir(parents=True)
        (input_dir / "articles.parquet").symlink_to(f"{sample_tables}/articles.parquet")
        for start in range(0, len(table), chunk_size := len(table) // 3 + 1):
            pq.write_table(
                table.slice(start, chunk_size),
                input_dir / f"{table_name}.parquet/{start}.parquet",
            )
            actual = JOBS[job](spark, str(input_dir), str(tmp_path / job)).toArrow()
        assert_matches_reference_sql(actual, job, sample_tables)

    table_by_job = {"write_log_replay": "write_log", "bulk_load_resume": "article_feed"}
    with ThreadPoolExecutor(len(table_by_job)) as pool:
        list(pool.map(load_in_chunks, table_by_job, table_by_job.values()))
    outcomes_df = get_log_outcomes(
        Collection.open(spark, str(tmp_path / "write_log_replay"))
    )
    renamed_df = outcomes_df.toDF("seq", "op", "pk", "outcome")
    assert_matches_reference_sql(renamed_df, "write_outcomes", sample_tables)


def test_load_index_search_creates_index_before_optimize(
    spark, odd_tables, path, monkeypatch
):
    original_optimize = Collection.optimize
    indexed_fields = []
    monkeypatch.setattr(
        Collection,
        "optimize",
        lambda self: (indexed_fields.extend(self.indexes()), original_optimize(self)),
    )
    JOBS["load_index_search"](spark, odd_tables, path)
    assert indexed_fields == ["content_vec"]


def test_replacing_index_preserves_documents(spark, odd_tables, path):
    JOBS["drop_and_replace_index"](spark, odd_tables, path)
    collection = Collection.open(spark, path)
    assert_same_rows(collection.documents(), read_table(spark, odd_tables, "articles"))
    assert not any(
        "_table=documents" in folder for folder in collection.store.unused_folders()
    )


def test_json_numeric_literals_and_duplicate_keys(spark):
    schema = Schema(
        [scalar_field("big", "uint64", nullable=True), sparse_field("terms")]
    )
    cases = {
        '"big": 10000000000000000001': (10**19 + 1, None),
        '"big": 1000000000000000001.0': (None, "misfit"),
        '"big": 1.0, "big": 10000000000000000001': (10**19 + 1, None),
        '"big": 10000000000000000001, "big": 10000000000000000001.00': (None, "misfit"),
        '"x": {"y": 1, "y": 2}': (None, None),
    }
    json_lines = [
        f'{{"pk": "a", "terms": {{"1": "x", "1": 2}}, {fragment}}}'
        for fragment in cases
    ]
    lines_df = local_frame(
        spark.newSession(), list(enumerate(json_lines)), "n int, text string"
    )
    parsed_df = parse_documents(lines_df, "text", schema).orderBy("n")
    actual = parsed_df.selectExpr("big", "_problems.big", "terms[1]").collect()
    assert actual == [(*expected, 2.0) for expected in cases.values()]


def test_bulk_load_rejects_existing_path(spark, odd_tables, tmp_path):
    with pytest.raises(AlreadyExists):
        JOBS["bulk_load_collection"](spark, odd_tables, str(tmp_path))


@pytest.mark.parametrize(
    "job",
    ["upsert_documents", "delete_documents", "write_log_replay", "text_index_refresh"],
)
def test_job_is_idempotent(spark, odd_tables, path, job):
    JOBS[job](spark, odd_tables, path)
    assert_matches_reference_sql(JOBS[job](spark, odd_tables, path), job, odd_tables)


def test_validation_writes_valid_and_invalid_partitions(spark, odd_tables, path):
    invalid_ids = (
        JOBS["validate_documents"](spark, odd_tables, path).select("feed_id").distinct()
    )
    all_ids = read_table(spark, odd_tables, "article_feed").select("feed_id")
    for verdict, expected_ids in (
        ("faulty", invalid_ids),
        ("conforming", all_ids.subtract(invalid_ids)),
    ):
        output_df = spark.read.parquet(f"{path}/verdict={verdict}")
        assert to_sorted_tuples(output_df.select("feed_id")) == to_sorted_tuples(
            expected_ids
        )


@pytest.mark.parametrize("job", ["knn_filter_expression"])
def test_rejected_requests_are_stored(spark, odd_tables, path, job):
    answered_ids = {row[0] for row in JOBS[job](spark, odd_tables, path).collect()}
    rejected_ids = {row[0] for row in spark.read.parquet(f"{path}/refused").collect()}
    assert rejected_ids and not rejected_ids & answered_ids
