"""Tests for streaming with out-of-order data, incremental input and restarts."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    run_sql,
    get_selected_jobs,
    get_reference_sql,
    to_sorted_tuples,
)
from vicinal import Collection, Schema, scalar_field
from vicinal.jobs.catalog import JOBS
from vicinal.plans.scratch import local_frame
from vicinal.sources.store import VersionedStore
from vicinal.streaming.ingest import stream_writes
from vicinal.streaming.sink import start_transactional_sink

STREAMED_TABLES = {
    "stream_upsert_feed": "article_feed",
    "stream_text_index": "article_feed",
    "stream_ivf_append": "article_feed",
    "stream_ingest_counts": "article_feed",
    "stream_standing_topk": "article_feed",
    "stream_write_log": "write_log",
    "stream_search_log": "search_log",
}


@pytest.fixture(scope="module")
def piece_by_piece(request, spark, odd_tables, tmp_path_factory):
    """Map each job to a future of its (actual, expected) results after each new file and restart."""

    def run_incrementally(job, work_dir):
        table = f"{STREAMED_TABLES[job]}.parquet"
        results = []
        input_dir = shutil.copytree(
            odd_tables, work_dir / "in", ignore=shutil.ignore_patterns(table)
        )
        (input_dir / table).mkdir()
        for part_file in sorted(Path(odd_tables, table).iterdir()):
            shutil.copy(part_file, input_dir / table)
            actual = JOBS[job](spark, str(input_dir), str(work_dir / "out")).toArrow()
            results.append((actual, run_sql(get_reference_sql(job), str(input_dir))))
        return results

    with ThreadPoolExecutor(len(STREAMED_TABLES)) as pool:
        jobs = get_selected_jobs(request)
        yield {
            job: pool.submit(run_incrementally, job, tmp_path_factory.mktemp(job))
            for job in jobs
        }


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_result_matches_reference_after_each_input_file(job, piece_by_piece):
    results = piece_by_piece[job].result()
    assert len(results) == 3
    for actual, expected in results:
        assert_same_rows(actual, expected)


def test_write_stream_resumes_after_direct_delete_and_optimize(spark, tmp_path, path):
    schema = Schema([scalar_field("n", "int32")])
    log_schema = "seq long, op string, pk string, set_fields array<string>, n int"

    def run_stream(*writes):
        local_frame(spark, writes, log_schema).write.mode("append").parquet(
            f"{tmp_path}/in"
        )
        stream_df = spark.readStream.schema(log_schema).parquet(f"{tmp_path}/in")
        stream_writes(stream_df, collection, "seq").awaitTermination()
        return to_sorted_tuples(collection.reopen().documents())

    collection = Collection.create(spark, path, schema)
    assert run_stream((1, "insert", "a", None, 1), (5, "update", "b", ["n"], 5)) == [
        ("a", 1)
    ]
    collection.delete("a")
    collection.optimize()
    assert run_stream((6, "update", "a", ["n"], 6), (4, "insert", "b", None, 4)) == [
        ("b", 5)
    ]


@pytest.mark.parametrize("moment", ["before_commit", "after_commit"])
def test_sink_writes_exactly_once_after_crash(
    spark, tmp_path, path, monkeypatch, moment
):
    spark.range(30, numPartitions=3).selectExpr("id % 25 AS id").write.parquet(
        f"{tmp_path}/in"
    )
    reader = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1)
    stream_df = reader.parquet(f"{tmp_path}/in").dropDuplicates(["id"])
    original_commit = VersionedStore._commit

    def run_stream():
        store = VersionedStore.open_or_create(spark, path)
        query = start_transactional_sink(
            stream_df, store, "copy", lambda batch_df: store.append("seen", batch_df)
        )
        query.awaitTermination()

    def crash_in_second_batch(store):
        is_second_batch = store.version == 1
        if not is_second_batch or moment == "after_commit":
            original_commit(store)
        if is_second_batch:
            raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedStore, "_commit", crash_in_second_batch)
        run_stream()
    run_stream()
    assert to_sorted_tuples(VersionedStore.open(spark, path).read("seen")) == [
        (row_id,) for row_id in range(25)
    ]
