"""Tests for batch and streaming write log replay across schema changes."""

import pytest

from tests.support import assert_matches_reference_sql, to_sorted_tuples
from vicinal import Collection, Schema, scalar_field
from vicinal.jobs.catalog import JOBS
from vicinal.loading import resume_log
from vicinal.plans.scratch import local_frame
from vicinal.streaming.ingest import stream_writes

SCHEMA = Schema([scalar_field(name, "int32", nullable=True) for name in ("n", "m")])


@pytest.fixture
def collection(spark, path) -> Collection:
    return Collection.create(
        spark, path, SCHEMA, local_frame(spark, [("old", 3, 4)], SCHEMA.ddl)
    )


@pytest.fixture
def apply(spark, collection, tmp_path):
    """Provide a function that applies writes and returns the resulting documents.

    Each write is a ``(seq, op, pk, set_fields, *fields)`` tuple.
    """

    def apply_writes(
        fields_ddl: str, *writes: tuple, streamed: bool = False
    ) -> list[tuple]:
        log_schema = (
            f"seq long, op string, pk string, set_fields array<string>, {fields_ddl}"
        )
        log_df = local_frame(spark, writes, log_schema)
        name = f"from-{writes[0][0]}"
        if streamed:
            log_df.write.parquet(f"{tmp_path}/{name}")
            stream_df = spark.readStream.schema(log_schema).parquet(
                f"{tmp_path}/{name}"
            )
            stream_writes(stream_df, collection, "seq", name=name).awaitTermination()
        else:
            resume_log(collection, log_df, "seq")
        return to_sorted_tuples(collection.reopen().documents())

    return apply_writes


@pytest.mark.parametrize("streamed", [False, True])
def test_add_rename_drop_and_re_add_columns(collection, apply, streamed):
    first_writes = (1, "insert", "a", None, 1, 2), (
        2,
        "update",
        "a",
        ["m", "later"],
        None,
        5,
    )
    assert apply("n int, m int", *first_writes, streamed=streamed) == [
        ("a", 1, 5),
        ("old", 3, 4),
    ]
    collection.add_column("total", "int32", default="n + m")
    collection.add_column("later", "int32")
    collection.rename_column("m", "size")
    collection.drop_column("n")
    collection.add_column("n", "int32", default="99")
    second_writes = (3, "update", "a", ["later", "n"], 7), (
        4,
        "update",
        "old",
        ["later"],
        8,
    )
    actual = apply(
        "later int", *second_writes, (5, "insert", "b", None, 9), streamed=streamed
    )
    assert collection.schema.names == ["size", "total", "later", "n"]
    assert actual == [
        ("a", 5, 6, 7, 99),
        ("b", None, None, 9, None),
        ("old", 4, 7, 8, 99),
    ]


def test_late_write_predating_added_column_gets_default_value(collection, apply):
    apply("n int", (2, "insert", "a", None, 1), (10, "update", "b", ["n"], 6))
    collection.add_column("twice", "int32", nullable=False, default="2 * n")
    collection.rename_column("n", "count")
    late_writes = (3, "update", "a", ["count"], 5), (4, "insert", "b", None, 0)
    late_writes += (5, "update", "old", ["count"], 7), (
        11,
        "update",
        "old",
        ["count"],
        8,
    )
    expected = [("a", 5, None, 10), ("b", 6, None, 12), ("old", 8, 4, 14)]
    assert (
        apply("count int", *late_writes, (12, "insert", "incomplete", None, 1))
        == expected
    )
    collection.optimize()
    assert apply("m int", (13, "update", "b", ["m"], 1))[1] == ("b", 6, 1, 12)


def test_lower_sequence_number_is_applied_last_after_journal_settle(collection, apply):
    apply("n int", (9, "upsert", "old", None, 9))
    collection.journal.settle()
    assert apply("n int", (1, "update", "old", ["n"], 1)) == [("old", 1, None)]


@pytest.mark.parametrize("job", ["write_log_schema_change", "stream_schema_change"])
def test_job_resumes_after_failure_during_schema_change(
    spark, odd_tables, path, monkeypatch, job
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Collection, "drop_column", lambda *_: 1 / 0)
        JOBS[job](spark, odd_tables, path)
    assert "release_year" in Collection.open(spark, path).schema
    assert_matches_reference_sql(JOBS[job](spark, odd_tables, path), job, odd_tables)
    version = Collection.open(spark, path).store.version
    JOBS[job](spark, odd_tables, path)
    assert Collection.open(spark, path).store.version == version
