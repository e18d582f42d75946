"""Tests for collection lifecycle, writes and schema evolution."""

from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import (
    measure_bytes_read,
    key_of,
    to_sorted_tuples,
    uniform,
    make_vector_df,
)
from vicinal import Collection, Field, Schema, array_field, scalar_field, vector_field
from vicinal.errors import (
    AlreadyExists,
    FailedPrecondition,
    InvalidArgument,
    NotFound,
    NotSupported,
)
from vicinal.indexes import InvertedIndex
from vicinal.plans import sizing
from vicinal.plans.numbering import VOLUME_SIZE
from vicinal.plans.scratch import local_frame
from vicinal.schema import SPARK_TYPES
from vicinal.sources.documents import DocumentTable
from vicinal.sources.files import StorageDirectory
from vicinal.sources.store import VersionedStore

SCHEMA = Schema(
    [
        vector_field("vec", 2),
        scalar_field("title", "string"),
        scalar_field("count", "int32", nullable=True),
    ]
)
COLUMNS = "pk string, vec array<float>, title string, count int"
A = ("a", [1.0, 0.0], "first", 1)
B = ("b", [0.0, 1.0], "second", 2)


@pytest.fixture
def rows(spark):
    return lambda *values, columns=COLUMNS: local_frame(spark, values, columns)


@pytest.fixture
def filled(spark, path, rows):
    return Collection.create(spark, path, SCHEMA, rows(A, B))


def stored(collection):
    return to_sorted_tuples(collection.reopen().documents())


def get_rejection_reasons(report):
    return to_sorted_tuples(report.refused().select("pk", "_outcome", "_reason"))


def test_empty_collection_persists_schema(spark, path):
    Collection.create(spark, path, SCHEMA)
    reopened = Collection.open(spark, path)
    assert reopened.schema == SCHEMA
    assert reopened.documents().columns == ["pk", "vec", "title", "count"]
    assert reopened.documents().isEmpty()


def test_create_rejects_existing_path_and_open_rejects_missing_collection(
    spark, filled, tmp_path
):
    for existing_path in (filled.path, str(tmp_path)):
        with pytest.raises(AlreadyExists):
            Collection.create(spark, existing_path, SCHEMA)
    for missing_path in (str(tmp_path), f"{tmp_path}/nothing"):
        with pytest.raises(NotFound):
            Collection.open(spark, missing_path)


@pytest.mark.parametrize(
    "declare",
    [
        lambda: vector_field("vec", 0),
        lambda: vector_field("vec", 2, metric="manhattan"),
        lambda: scalar_field("when", "timestamp"),
        lambda: scalar_field("_hidden", "int32"),
        lambda: Schema([scalar_field("pk", "string")]),
        lambda: Schema([scalar_field("x", "int32"), scalar_field("X", "int32")]),
    ],
)
def test_rejects_invalid_field_and_schema_definitions(declare):
    with pytest.raises(ValueError):
        declare()


def test_all_data_types_round_trip(spark, path, rows):
    scalars = {
        "binary": b"\x00\xff",
        "string": "é",
        "bool": True,
        "int32": -(2**31),
        "int64": 2**63 - 1,
        "uint32": 2**32 - 1,
        "uint64": Decimal(2**64 - 1),
        "float": 1.5,
        "double": 0.1,
    }
    values = scalars | {
        f"array_{dtype}": [value, None] for dtype, value in scalars.items()
    }
    for dtype in SPARK_TYPES:
        if dtype.startswith("vector"):
            values[dtype] = [0.5, -2.0] if "fp" in dtype else [7, -8]
        elif dtype.startswith("sparse"):
            values[dtype] = {0: 0.5, 100_000: -1.0}
    schema = Schema(Field(f"a_{dtype}", dtype, dims=2) for dtype in values)
    columns = ", ".join(
        f"{field.name} {field.spark_type.simpleString()}" for field in schema
    )
    collection = Collection.create(spark, path, schema)
    collection.insert(rows(("a", *values.values()), columns=f"pk string, {columns}"))
    assert values.keys() == SPARK_TYPES.keys()
    assert tuple(collection.reopen().documents().first()) == ("a", *values.values())


def test_values_are_cast_or_rejected(spark, path, rows):
    schema = Schema(
        [
            scalar_field("size", "uint32"),
            array_field("ids", "int32", nullable=True),
            vector_field("half", 1, element="fp16"),
        ]
    )
    input_df = rows(
        ("fine", "7", [1, None], [0.1]),
        ("negative", "-1", None, [1.0]),
        ("wordy", "seven", None, [1.0]),
        ("wide", "7", [2**40], [1e5]),
        columns="pk string, size string, ids array<long>, half array<double>",
    )
    collection = Collection.create(spark, path, schema)
    assert get_rejection_reasons(collection.insert(input_df)) == [
        ("negative", "invalid_argument", "size: out_of_range"),
        ("wide", "invalid_argument", "ids: misfit, half: out_of_range"),
        ("wordy", "invalid_argument", "size: misfit"),
    ]
    assert stored(collection) == [("fine", 7, [1, None], [0.0999755859375])]


def test_integer_field_rejects_fractional_values(spark, path, rows):
    schema = Schema(
        [scalar_field("n", "int32"), array_field("ids", "int64", nullable=True)]
    )
    values = ("whole", 2.0, [3.0, None]), ("part", 1.7, None), ("listed", 1.0, [2.5])
    collection = Collection.create(spark, path, schema)
    report = collection.insert(
        rows(*values, columns="pk string, n double, ids array<float>")
    )
    assert get_rejection_reasons(report) == [
        ("listed", "invalid_argument", "ids: misfit"),
        ("part", "invalid_argument", "n: misfit"),
    ]
    assert stored(collection) == [("whole", 2, [3, None])]
    with pytest.raises(InvalidArgument):
        collection.insert({"pk": "part", "n": 1.7})


@pytest.mark.parametrize(("count", "dims"), [(10_000, 16), (3, 1), (3, 2048)])
def test_bulk_insert(spark, path, count, dims):
    documents_df = make_vector_df(spark, uniform(count, dims, seed=1))
    collection = Collection.create(spark, path, Schema([vector_field("vec", dims)]))
    report = collection.insert(documents_df)
    assert (report.success_count, report.error_count) == (count, 0)
    assert stored(collection) == to_sorted_tuples(documents_df)


def test_insert_keeps_first_valid_row_per_key(filled, rows):
    invalid = ("c", [1.0], None, 3)
    first = ("c", *A[1:])
    second = ("c", *B[1:])
    report = filled.insert(rows(invalid, first, second, ("a", *B[1:]), ("", *A[1:])))
    assert (report.success_count, report.error_count) == (1, 4)
    assert stored(filled) == [A, B, first]
    assert get_rejection_reasons(report) == get_rejection_reasons(filled.reopen())
    assert get_rejection_reasons(report) == [
        ("", "invalid_argument", "pk: missing"),
        ("a", "already_exists", "pk: already_exists"),
        ("c", "already_exists", "pk: already_exists"),
        ("c", "invalid_argument", "vec: wrong_dimension, title: missing"),
    ]


def test_upsert_keeps_last_valid_row_per_key(filled, rows):
    replacement = ("a", [2.0, 2.0], "again", None)
    new_row = ("c", *B[1:])
    updates_df = rows(("a", *B[1:]), replacement, ("a", None, "broken", 9), new_row)
    for _ in range(2):
        report = filled.upsert(updates_df)
        assert (report.success_count, report.error_count) == (3, 1)
        assert stored(filled) == [replacement, B, new_row]


def test_upsert_with_keep_newer_ignores_stale_rows(filled, rows):
    for title, sequence in (("newer", 9), ("late", 5)):
        updates_df = rows(
            ("a", A[1], title, 1, sequence), columns=f"{COLUMNS}, sent int"
        )
        filled.upsert(updates_df, "sent", keep_newer=True)
    assert stored(filled)[0][2] == "newer"


def test_update_sets_only_the_supplied_fields(filled, rows):
    report = filled.update(rows(("a", None), ("x", 5), columns="pk string, count int"))
    assert report.counts == {("update", "ok"): 1, ("update", "not_found"): 1}
    assert stored(filled) == [(*A[:3], None), B]


def test_writes_accept_documents_as_dicts(filled):
    assert (
        filled.insert({"pk": "c", "vec": np.ones(2), "title": "third"}).success_count
        == 1
    )
    assert filled.upsert({"pk": "c", "title": "no vector"}).error_count == 1
    filled.update([{"pk": "a", "title": "new"}, {"pk": "b", "count": None}])
    assert stored(filled) == [
        ("a", A[1], "new", 1),
        (*B[:3], None),
        ("c", [1, 1], "third", None),
    ]
    for invalid_document in ({"pk": "d", "count": "many"}, {"pk": "d", "colour": 1}):
        with pytest.raises(InvalidArgument):
            filled.insert(invalid_document)


def test_deleted_keys_can_be_reinserted(filled, rows):
    filled.delete(["a", "a", "never stored", None])
    filled.delete("a")
    assert stored(filled) == [B]
    assert filled.insert(rows(A)).success_count == 1
    assert stored(filled) == [A, B]


def test_readers_keep_their_snapshot_and_stale_writers_fail(filled):
    snapshot = filled.reopen()
    filled.delete("a")
    filled.optimize()
    assert to_sorted_tuples(snapshot.documents()) == [A, B]
    with pytest.raises(FailedPrecondition):
        snapshot.delete("b")
    assert stored(filled) == [B]


def test_optimize_compacts_files_and_preserves_rows(filled, rows):
    filled.create_index("count", "invert")
    filled.upsert(rows(("a", *B[1:]), ("c", *A[1:])))
    filled.delete("b")
    rows_before = stored(filled)
    num_files_before = len(filled.documents().inputFiles())
    for _ in range(2):
        filled.optimize()
        assert stored(filled) == rows_before
    assert len(filled.documents().inputFiles()) == 1 < num_files_before
    assert to_sorted_tuples(filled.reopen().index("count").postings()) == [
        (1, "c"),
        (2, "a"),
    ]


def test_small_write_reads_only_pages_with_matching_keys(metered, path):
    metered.conf.set(sizing.BROADCAST_BYTES.key, 100_000)
    schema = Schema([vector_field("vec", 64, index_type=None)])
    documents_df = make_vector_df(metered, uniform(30_000, 64, seed=1))
    collection = Collection.create(metered, path, schema, documents_df)
    report = collection.insert(
        [{"pk": key, "vec": np.ones(64)} for key in ("new", key_of(5))]
    )
    assert (report.success_count, report.error_count) == (1, 1)
    updates = [{"pk": key_of(i), "vec": np.zeros(64)} for i in range(5, 30_000, 1500)]
    _, bytes_read = measure_bytes_read(metered, lambda: collection.update(updates))
    assert bytes_read < collection.store.size("documents") / 5
    assert collection.documents().where("array_max(vec) = 0").count() == len(updates)


def test_row_ids_are_never_reused_and_match_their_volume(spark, path):
    schema = Schema([vector_field("vec", 2)])
    documents_df = make_vector_df(spark, uniform(100, 2, seed=1))
    collection = Collection.create(spark, path, schema, documents_df.repartition(15))
    table, id_volume_pairs = DocumentTable(collection.store), []
    for write in (lambda _: None, table.fill, collection.upsert):
        with collection.store.transaction():
            write(documents_df.withColumn("_sequence", lit(None).cast("long")))
        id_volume_pairs += table.live().select("_number", "_volume").collect()
    assert len(set(id_volume_pairs)) == 300
    assert all(row_id // VOLUME_SIZE == volume for row_id, volume in id_volume_pairs)


def test_optimize_compacts_into_one_directory_sorted_by_key(filled, rows):
    filled.upsert(rows(("c", *A[1:]), ("0", *B[1:]), A))
    filled.optimize()
    assert len(filled.store.parts("documents")) == 1 and not filled.store.parts(
        "retired"
    )
    row_ids_df = filled.scope().documents.select("_number", "pk")
    assert [key for _, key in to_sorted_tuples(row_ids_df)] == ["0", "a", "b", "c"]


def test_repeated_optimize_writes_no_files(filled, rows):
    filled.create_index("count", "invert")
    filled.upsert(rows(("a", *B[1:])))
    filled.optimize()
    files_before = set(Path(filled.path).rglob("*"))
    filled.optimize()
    assert set(Path(filled.path).rglob("*")) == files_before


def test_only_first_of_two_conflicting_commits_succeeds(spark, tmp_path, monkeypatch):
    # Simulate a race where both writers check for the file before either has published it.
    monkeypatch.setattr(StorageDirectory, "exists", lambda *_: False)
    directory = StorageDirectory(spark, str(tmp_path))
    assert [directory.publish_text("1.json", text) for text in "ab"] == [True, False]
    assert directory.read_text("1.json") == "a" and len(list(tmp_path.iterdir())) == 1


def test_open_or_create_rejects_schema_mismatch(spark, filled):
    filled.create_index("vec", "flat", metric="l2")
    assert Collection.open_or_create(spark, filled.path, SCHEMA).schema == filled.schema
    with pytest.raises(FailedPrecondition, match="count.*title"):
        Collection.open_or_create(spark, filled.path, SCHEMA.select("vec"))


def test_unused_folders_lists_directories_of_superseded_versions(filled):
    (initial_dir,) = {
        Path(file).parents[2].name for file in filled.documents().inputFiles()
    }
    assert filled.store.unused_folders() == []
    filled.add_column("twice", "int32", default="2 * count")
    assert filled.store.unused_folders() == [
        f"{filled.path}/data/{initial_dir}/_table=documents"
    ]


@pytest.mark.parametrize("change", ["upsert", "optimize"])
def test_failed_write_is_not_visible_to_readers(filled, rows, monkeypatch, change):
    filled.create_index("count", "invert")
    filled.upsert(rows(A))
    args = [rows(("a", *B[1:]))] if change == "upsert" else []
    files_before = set(Path(filled.path).rglob("*.parquet"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(InvertedIndex, "update", lambda *_: 1 / 0)
        getattr(filled, change)(*args)
    assert files_before < set(Path(filled.path).rglob("*.parquet"))
    assert stored(filled) == to_sorted_tuples(filled.documents()) == [A, B]
    assert to_sorted_tuples(filled.reopen().index("count").postings()) == [
        (1, "a"),
        (2, "b"),
    ]
    getattr(filled, change)(*args)


def test_failed_create_can_be_retried(spark, path, rows, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedStore, "_commit", lambda _: 1 / 0)
        Collection.open_or_create(spark, path, SCHEMA, rows(A, B))
    assert stored(Collection.open_or_create(spark, path, SCHEMA, rows(A))) == [A]
    assert stored(Collection.open_or_create(spark, path, SCHEMA, rows(B))) == [A]
    with pytest.raises(AlreadyExists):
        Collection.open_or_create(spark, str(tmp_path), SCHEMA)


def test_added_columns_are_backfilled_and_writable(filled, rows):
    filled.add_column("twice", "double", nullable=False, default="count * 2")
    filled.add_column("below", "uint32", default="count - 2")
    filled.add_column("later", "int64")
    filled.insert(
        rows(("c", *A[1:], 0.5, 9), columns=f"{COLUMNS}, twice double, later long")
    )
    assert [row[4:] for row in stored(filled)] == [
        (2, None, None),
        (4, 0, None),
        (0.5, None, 9),
    ]


def test_drop_and_rename_column_do_not_rewrite_data_files(filled):
    files_before = filled.documents().inputFiles()
    filled.rename_column("count", "total")
    assert to_sorted_tuples(filled.reopen().documents().select("total")) == [(1,), (2,)]
    filled.drop_column("total")
    filled.add_column("count", "int32")
    assert stored(filled) == [(*A[:3], None), (*B[:3], None)]
    assert filled.documents().inputFiles() == files_before


@pytest.mark.parametrize(
    ("change", "arguments", "error"),
    [
        ("add_column", ("note", "string"), NotSupported),
        ("add_column", ("rank", "int32", False), InvalidArgument),
        ("add_column", ("rank", "uint32", False, "count - 2"), InvalidArgument),
        ("add_column", ("rank", "int32", True, "nothing + 1"), InvalidArgument),
        ("add_column", ("count", "int32"), AlreadyExists),
        ("drop_column", ("title",), NotSupported),
        ("drop_column", ("vec",), NotSupported),
        ("drop_column", ("pk",), NotSupported),
        ("drop_column", ("nothing",), NotFound),
        ("rename_column", ("title", "name"), NotSupported),
        ("rename_column", ("nothing", "name"), NotFound),
        ("rename_column", ("count", "title"), AlreadyExists),
        ("rename_column", ("count", "pk"), AlreadyExists),
    ],
)
def test_rejected_schema_changes_leave_collection_unchanged(
    filled, change, arguments, error
):
    with pytest.raises(error):
        getattr(filled, change)(*arguments)
    assert filled.schema == filled.reopen().schema == SCHEMA
    assert filled.reopen().store.version == 1


def test_cannot_drop_column_included_in_index(filled):
    filled.create_index("vec", "flat", include=["count"])
    with pytest.raises(FailedPrecondition):
        filled.drop_column("count")


def test_upsert_fails_on_null_sequence_value(filled, rows):
    with pytest.raises(Exception, match="must not be null"):
        filled.upsert(rows(A).withColumn("sent", lit(None)), "sent")
    assert stored(filled) == [A, B]
