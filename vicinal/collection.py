"""A persistent collection of typed documents with a primary key and synchronized indexes."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit

from vicinal.errors import (
    ALREADY_EXISTS,
    INVALID_ARGUMENT,
    OK,
    FailedPrecondition,
    InvalidArgument,
    NotFound,
)
from vicinal.indexes import Index, VectorIndex, index_class, stored_index
from vicinal.indexes.lookups import SearchFilters, SearchContext
from vicinal.operators import evolution, write_log, writes
from vicinal.operators.batch import QueryBatch
from vicinal.operators.conditions import as_column
from vicinal.operators.evolution import NewColumn
from vicinal.operators.knn import knn_join
from vicinal.operators.text import bm25_top_k
from vicinal.operators.writes import OP, OUTCOME, REASON, SEQUENCE, IS_WINNER
from vicinal.plans.concurrency import run_concurrently
from vicinal.plans.joins import semi_join
from vicinal.plans.numbering import NUMBER, VOLUME
from vicinal.plans.scratch import local_frame, materialize
from vicinal.plans.sizing import MEBIBYTE, spread
from vicinal.queries import MultiQuery, VectorQuery
from vicinal.schema import KEY, Field, Schema
from vicinal.sources.documents import DOCUMENTS, REJECTED_TABLE, DocumentTable
from vicinal.sources.journal import Journal
from vicinal.sources.records import SUPPLIED_FIELDS_COLUMN, Records, from_records
from vicinal.sources.store import TABLE_COLUMN, VersionedStore

log = logging.getLogger(__name__)

Rows = DataFrame | Records

# These index types need no training, so they are created on the first write to a field that
# declares them. All other types are built by optimize().
_AUTOMATIC_INDEXES = ("invert", "fts")


@dataclass(frozen=True)
class WriteReport:
    """The result of a bulk write.

    ``counts`` holds the row count per ``(op, outcome)``, with duplicates counted once.
    """

    counts: dict[tuple[str, str], int]
    table: DocumentTable
    part: int

    @property
    def success_count(self) -> int:
        return sum(
            count for (_, outcome), count in self.counts.items() if outcome == OK
        )

    @property
    def error_count(self) -> int:
        return sum(self.counts.values()) - self.success_count

    def written(self) -> DataFrame:
        """Return the written documents, each with the ``_sequence`` of its latest write."""
        return self.table.written(self.part).drop(NUMBER, VOLUME)

    def refused(self) -> DataFrame:
        """Return the rejected rows, with ``_sequence``, ``_op``, ``_outcome`` and ``_reason``."""
        return self.table.refused(self.part)


class Collection:
    """A handle to one version of a collection, which advances with each of its own commits.

    Every change is one atomic, durable commit that includes the indexes. A write stores only
    the changed documents and hides their older versions until :meth:`optimize` compacts them.
    A collection supports one writer at a time and any number of readers.
    """

    def __init__(self, store: VersionedStore) -> None:
        self.store = store
        self.spark = store.spark
        self._table = DocumentTable(store)
        self.journal = Journal(self._table)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: Schema,
        documents: DataFrame | None = None,
    ) -> Collection:
        """Create a collection at an unused path.

        ``documents``, such as the rows of an existing table, are loaded without validation
        and must have unique keys.
        """
        return cls(VersionedStore.create(spark, path))._initialized(schema, documents)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Collection:
        """Open the latest version of the collection at ``path``."""
        collection = cls(VersionedStore.open(spark, path))
        if not collection._table.is_declared:
            raise NotFound(f"{path} holds no collection")
        return collection

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        path: str,
        schema: Schema,
        documents: DataFrame | None = None,
    ) -> Collection:
        """Open the collection, or create it if it does not exist. Useful for restartable jobs.

        An existing collection must have the fields of ``schema``; metrics and indexes may differ.
        """
        store = VersionedStore.open_or_create(spark, path)
        if not store.version:
            return cls(store)._initialized(schema, documents)
        collection = cls.open(spark, path)
        if mismatched := collection.schema.differing_fields(schema):
            raise FailedPrecondition(
                f"the collection at {path} differs in the fields {mismatched}"
            )
        return collection

    def reopen(self) -> Collection:
        """Return a new handle to the latest version, loaded entirely from storage."""
        return self.open(self.spark, self.path)

    @property
    def path(self) -> str:
        return self.store.folder.path

    @property
    def schema(self) -> Schema:
        return self._table.schema

    def documents(self, sequence: str | None = None) -> DataFrame:
        """Return the live documents.

        :param sequence: if given, the name of an output column for the sequence number of each
            document's latest write.
        """
        df = self._table.live().drop(NUMBER, VOLUME)
        return (
            df.withColumnRenamed(SEQUENCE, sequence) if sequence else df.drop(SEQUENCE)
        )

    def documents_near(self, keys: DataFrame) -> DataFrame:
        """Return the live documents from the pages that may contain a ``pk`` in ``keys``."""
        return self._table.near(keys).drop(SEQUENCE)

    def where(self, filter: Column | str | None) -> DataFrame:
        """Return the live documents matching a filter. ``CONTAIN_ANY`` uses the field's index."""
        context = self.scope(filter)
        return context.passing(context.pruned(context.documents)).drop(
            SEQUENCE, NUMBER, VOLUME
        )

    def refused(self) -> DataFrame:
        """Return all rows ever rejected, with ``_sequence``, ``_op``, ``_outcome``, ``_reason``."""
        return self._table.refused()

    # Writes

    def insert(
        self, rows: Rows, order_by: str | None = None, keep_earlier: bool = False
    ) -> WriteReport:
        """Insert documents, rejecting invalid rows and keys already stored or earlier in the batch.

        :param order_by: an integer column that defines the write order. Rows with the same key
            and sequence number are duplicates. Defaults to the input order.
        :param keep_earlier: let a late-arriving row replace a document written with a higher
            ``order_by``. The replaced document is retroactively rejected.
        """
        if keep_earlier and order_by is None:
            raise InvalidArgument("keep_earlier needs an order_by column")
        validated_df = writes.validate_documents(
            self._as_frame(rows), self.schema, order_by
        )
        existing_df = self._table.near(validated_df)
        replaces_existing = keep_earlier and self._table.has_rows()
        if replaces_existing:
            superseded_df = materialize(
                writes.find_superseded_documents(validated_df, existing_df)
            )
            replaces_existing = not superseded_df.isEmpty()
            replayed_df = superseded_df.withColumn(REASON, lit(""))
            validated_df = validated_df.select(replayed_df.columns).union(replayed_df)
            existing_df = existing_df.join(superseded_df, KEY, "left_anti")
        outcomes_df = writes.resolve_insert_outcomes(
            validated_df, existing_df.select(KEY)
        )
        return self._write_whole("insert", outcomes_df, replaces=replaces_existing)

    def upsert(
        self, rows: Rows, order_by: str | None = None, keep_newer: bool = False
    ) -> WriteReport:
        """Insert or fully replace documents, keeping the latest valid row for each key.

        :param keep_newer: do not overwrite a document written with a higher ``order_by``.
        """
        if keep_newer and order_by is None:
            raise InvalidArgument("keep_newer needs an order_by column")
        validated_df = writes.validate_documents(
            self._as_frame(rows), self.schema, order_by
        )
        existing_df = (
            self._table.near(validated_df).select(KEY, SEQUENCE) if keep_newer else None
        )
        outcomes_df = writes.resolve_upsert_outcomes(validated_df, existing_df)
        return self._write_whole("upsert", outcomes_df, replaces=self._table.has_rows())

    def update(
        self,
        rows: Rows,
        order_by: str | None = None,
        set_fields: Column | str | None = None,
    ) -> WriteReport:
        """Partially update existing documents. Fields can be set to null; others are unchanged.

        :param set_fields: an array column listing the fields each row sets. Defaults to all
            supplied fields. Names that are not both a schema field and a column are ignored.
        """
        if not isinstance(rows, DataFrame):
            rows = self._as_frame(rows)
            set_fields = SUPPLIED_FIELDS_COLUMN
        update_mask = (
            lit(self.schema.names) if set_fields is None else as_column(set_fields)
        )
        updates_df = rows.withColumns({OP: lit("update"), write_log.SETS: update_mask})
        return self.apply_log(updates_df, order_by, OP, write_log.SETS)

    def delete(self, keys: DataFrame | Iterable[str] | str) -> None:
        """Delete documents by ``pk``. Null, unknown and duplicate keys are not errors."""
        if not isinstance(keys, DataFrame):
            key_values = [keys] if isinstance(keys, str) else keys
            keys = local_frame(
                self.spark, [(key,) for key in key_values], f"{KEY} string"
            )
        with self.store.transaction():
            self._follow_up(
                None, keys.select(col(KEY).cast("string")).dropna().distinct()
            )

    def apply_log(
        self,
        rows: DataFrame,
        order_by: str | None = None,
        op: str = "op",
        set_fields: str = "set_fields",
    ) -> WriteReport:
        """Apply rows whose ``op`` is insert, upsert, update or delete, as if run sequentially."""
        validated_df = write_log.validate_writes(
            rows, self.schema, order_by, op, set_fields
        )
        existing_df = materialize(
            semi_join(self.documents_near(validated_df), validated_df.select(KEY))
        )
        outcomes_df = materialize(write_log.write_outcomes(validated_df, existing_df))
        states_df = write_log.compute_final_states(
            outcomes_df, existing_df, self.schema
        )
        with self.store.transaction():
            part = self.set_states(states_df, outcomes_df.where(col(OUTCOME) != OK))
            return self.report(write_log.count_outcomes(outcomes_df), part)

    def set_states(self, states_df: DataFrame, rejected_df: DataFrame) -> int:
        """Persist the result of ``write_log.compute_final_states`` and the rejected writes."""
        states_df = materialize(states_df)
        live_df = states_df.where(write_log.PRESENT).withColumn(
            TABLE_COLUMN, lit(DOCUMENTS)
        )
        output_df = live_df.unionByName(
            rejected_df.withColumn(TABLE_COLUMN, lit(REJECTED_TABLE)),
            allowMissingColumns=True,
        )
        with self.store.transaction():
            part = self._table.append(output_df)
            self._follow_up(part, states_df.select(KEY))
        return part

    def report(self, counts: dict[tuple[str, str], int], part: int) -> WriteReport:
        """Log the ``counts`` of a written part and record them in its commit metadata."""
        summary = {
            f"{op} {outcome}": count for (op, outcome), count in sorted(counts.items())
        }
        self.store.settings["last_write"] = summary
        log.info("wrote to %s: %s", self.path, summary)
        return WriteReport(counts, self._table, part)

    def optimize(self) -> None:
        """Compact the writes since the last call and build any declared vector indexes.

        Documents and indexes that received no writes are not rewritten.
        """
        built_indexes = self.indexes()
        pending_fields = (
            f
            for f in self.schema
            if f.is_vector and f.index_type and f.name not in built_indexes
        )
        with self.store.transaction():
            renumbered = self._table.merge()
            tasks = [
                index.compact
                for index in built_indexes.values()
                if renumbered or index.is_fragmented
            ]
            tasks += (
                index_class(f).in_collection(self.store, f).build
                for f in pending_fields
            )
            compacted_df = self._numbered()
            run_concurrently(self.spark, lambda task: task(compacted_df), tasks)
            self.store.purge()

    # Indexes

    def create_index(
        self,
        field: str,
        index_type: str | None = None,
        metric: str | None = None,
        **options,
    ) -> Index:
        """Build a field's index, replacing any existing one. Later writes keep it up to date.

        ``index_type`` and ``metric`` default to the field's definition and are saved to the
        schema. ``options`` are passed to the index class.
        """
        field_def = self.schema[field]
        field_def = replace(field_def, index_type=index_type or field_def.index_type)
        field_def = field_def.with_metric(metric) if metric else field_def
        index = index_class(field_def).in_collection(self.store, field_def, **options)
        with self.store.transaction():
            index.build(self._numbered())
            self._table.declare(self.schema.with_field(field_def))
        return index

    def drop_index(self, field: str) -> None:
        """Drop a field's index, built or only declared. Searches fall back to a full scan."""
        unindexed_field = replace(self.schema[field], index_type=None)
        with self.store.transaction():
            if field in self.indexes() or self.schema[field].index_type is None:
                self.index(field).drop()
            self._table.declare(self.schema.with_field(unindexed_field))

    def index(self, field: str) -> Index:
        return stored_index(self.store, field)

    def indexes(self) -> dict[str, Index]:
        """Return the built indexes, keyed by field name."""
        return {
            name: self.index(name) for name in self.store.settings.get("indexes", {})
        }

    # Schema evolution

    def add_column(
        self,
        name: str,
        data_type: str,
        nullable: bool = True,
        default: str | None = None,
    ) -> None:
        """Add a numeric column, backfilling existing documents with the ``default`` SQL expression."""
        self.add_columns(NewColumn(name, data_type, nullable, default))

    def add_columns(self, *columns: NewColumn) -> None:
        """Add several columns. Documents are rewritten once, and only if a column has a default."""
        schema = self.schema
        documents = self._table.live()
        for column in columns:
            schema = evolution.add_schema_column(schema, column)
            documents = evolution.backfill(documents, column)
        with self.store.transaction():
            self._table.declare(schema)
            if any(column.default for column in columns):
                self._table.rewrite(documents)
            self.journal.follow_addition(columns)

    def drop_column(self, name: str) -> None:
        """Drop a numeric column without rewriting any document."""
        schema = evolution.drop_schema_column(self.schema, name)
        with self.store.transaction():
            self._release(name, None)
            self._table.declare(schema)

    def rename_column(self, name: str, new_name: str) -> None:
        """Rename a numeric column without rewriting any document."""
        schema = evolution.rename_schema_column(self.schema, name, new_name)
        with self.store.transaction():
            self._release(name, new_name)
            self._table.declare(schema, formerly={new_name: name})

    # Search

    def search(
        self, field: Field | str, batch: QueryBatch, filter: Column | str | None = None
    ) -> DataFrame:
        """Run a batch of vector or BM25 (string field) queries; return ``(id, rank, pk, score)``.

        The field's index is used whenever its metric matches, regardless of filters; otherwise
        this falls back to exact search. Tag and term filters use their own indexes, and term
        filters require one. Filters never affect scores.
        """
        field = self.schema[field] if isinstance(field, str) else field
        context = self.scope(filter)
        index = context.indexes.get(field.name)
        if index is not None and index.ranks and index.field.metric == field.metric:
            if isinstance(index, VectorIndex) and index.quantization:
                return index.search_and_rescore(batch, context.documents, scope=context)
            return index.search(batch, scope=context)
        if field.data_type == "string":
            filters = SearchFilters(*context.as_condition(batch))
            return bm25_top_k(
                filters.applied(context.documents), field.name, filters.batch
            )
        filters = SearchFilters(batch, context)
        return knn_join(filters.documents(), field, filters.batch)

    def scope(self, filter: Column | str | None = None) -> SearchContext:
        """Return the context that an index needs to run a filtered search."""
        return SearchContext(self._table.live(), self.schema, self.indexes(), filter)

    def query(self, query: VectorQuery | MultiQuery) -> DataFrame:
        """Run one query; return ``(rank, pk, score)`` or ``(rank, pk, fused_score)``, best first."""
        return query.hits(self).drop("query_id").orderBy("rank").limit(query.top_k)

    def _initialized(self, schema: Schema, documents: DataFrame | None) -> Collection:
        with self.store.transaction():
            self._table.declare(schema)
            if documents is not None:
                cast_exprs = [
                    f"CAST(`{f.name}` AS {f.spark_type.simpleString()})" for f in schema
                ]
                typed_df = documents.selectExpr(
                    f"string({KEY})", *cast_exprs, "bigint(NULL)"
                )
                self._table.fill(
                    spread(typed_df.toDF(KEY, *schema.names, SEQUENCE), MEBIBYTE)
                )
                self._start_declared_indexes()
        return self

    def _numbered(self) -> DataFrame:
        return self._table.live().drop(SEQUENCE, VOLUME)

    def _as_frame(self, rows: Rows) -> DataFrame:
        return (
            rows
            if isinstance(rows, DataFrame)
            else from_records(self.spark, rows, self.schema)
        )

    def _write_whole(
        self, op: str, outcomes_df: DataFrame, replaces: bool
    ) -> WriteReport:
        """Write the winning and rejected rows and count all outcomes in a single Spark job."""
        observation = Observation()
        count_exprs = (
            expr(f"count_if({OUTCOME} = '{outcome}') AS {outcome}")
            for outcome in (OK, INVALID_ARGUMENT, ALREADY_EXISTS)
        )
        target_table_sql = f"CASE WHEN {IS_WINNER} THEN '{DOCUMENTS}' WHEN {OUTCOME} != '{OK}' THEN '{REJECTED_TABLE}' END"
        routed_df = outcomes_df.observe(observation, *count_exprs).withColumn(
            TABLE_COLUMN, expr(target_table_sql)
        )
        with self.store.transaction():
            part = self._table.append(routed_df.where(isnotnull(TABLE_COLUMN)))
            needs_tombstones = replaces and self._table.has_rows(part)
            self._follow_up(
                part,
                self._table.written(part).select(KEY) if needs_tombstones else None,
            )
            counts = {
                (op, outcome): count
                for outcome, count in observation.get.items()
                if count
            }
            return self.report(counts, part)

    def _follow_up(self, part: int | None, removed_keys: DataFrame | None) -> None:
        """Sync the indexes with a written part, then tombstone old versions of ``removed_keys``."""
        added_df = (
            self._table.written(part) if part and self._table.has_rows(part) else None
        )
        if added_df is not None or removed_keys is not None:
            indexes = self.indexes().values()
            run_concurrently(
                self.spark, lambda index: index.update(added_df, removed_keys), indexes
            )
        if removed_keys is not None:
            self.store.retire(removed_keys, before=part)
        self._start_declared_indexes()

    def _start_declared_indexes(self) -> None:
        for field in self.schema:
            if (
                field.index_type in _AUTOMATIC_INDEXES
                and field.name not in self.indexes()
            ):
                self.create_index(field.name)

    def _release(self, name: str, new_name: str | None) -> None:
        """Propagate a column rename or drop to the indexes. Raise if one is built on the column."""
        for index in self.indexes().values():
            if name in index.source_fields:
                raise FailedPrecondition(
                    f"column {name!r} is part of an index; drop that first"
                )
            index.follow_column(name, new_name)
