"""Storage for documents and rejected rows, with support for schema evolution.

Each field maps to an immutable physical column name, so dropping, renaming or adding a field
does not rewrite any data files.

Files are partitioned by volume, sorted by key and by document number, and written with small
Parquet pages, so point lookups on either column avoid a full scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StringType, StructField, StructType

from vicinal.operators.writes import OP, OUTCOME, REASON, SEQUENCE
from vicinal.plans.joins import prune_pages_by_keys
from vicinal.plans.numbering import NUMBER, VOLUME, with_document_numbers
from vicinal.plans.seeking import page_rows_for
from vicinal.plans.sizing import MEBIBYTE, ROW_GROUP_BYTES, num_cores
from vicinal.schema import KEY, Field, Schema
from vicinal.sources.store import TABLE_COLUMN, VersionedStore

DOCUMENTS = "documents"
REJECTED_TABLE = "refused"


class DocumentTable:
    """A table of ``(pk, *fields, _sequence, _number, _volume)`` rows, using logical field names."""

    def __init__(self, store: VersionedStore) -> None:
        self.store = store

    @property
    def is_declared(self) -> bool:
        return "fields" in self.store.settings

    @property
    def schema(self) -> Schema:
        return Schema(Field(**field) for field in self.store.settings["fields"])

    @property
    def stored_as(self) -> dict[str, str]:
        """The mapping from logical field names to physical column names."""
        return self.store.settings.get("stored_as", {})

    def declare(
        self, schema: Schema, formerly: Mapping[str, str] | None = None
    ) -> None:
        """Record a new schema. ``formerly`` maps each renamed field to its previous name."""
        physical_names, formerly = self.stored_as, formerly or {}
        # Use a new physical name so that re-adding a dropped field cannot expose its old values.
        prefix = f"_{self.store.next_number()}_" if self.is_declared else ""
        self.store.settings["fields"] = [asdict(field) for field in schema]
        self.store.settings["stored_as"] = {
            name: physical_names.get(formerly.get(name, name), prefix + name)
            for name in schema.names
        }

    def has_rows(self, part: int | None = None) -> bool:
        """Return whether any documents were written to the table, or to ``part`` if given."""
        parts = self.store.parts(DOCUMENTS)
        return bool(parts) if part is None else part in parts

    def live(self) -> DataFrame:
        return self.as_declared(self.store.live(DOCUMENTS, self._numbered_schema()))

    def near(self, keys: DataFrame) -> DataFrame:
        """Return live documents from pages that may contain ``keys``, without document numbers."""
        return prune_pages_by_keys(self.live(), keys).drop(NUMBER, VOLUME)

    def written(self, part: int) -> DataFrame:
        return self.as_declared(
            self.store.read(DOCUMENTS, self._numbered_schema(), part)
        )

    def refused(self, part: int | None = None) -> DataFrame:
        schema = (
            self.file_schema()
            .add(OP, "string")
            .add(OUTCOME, "string")
            .add(REASON, "string")
        )
        return self.as_declared(self.store.read(REJECTED_TABLE, schema, part))

    def append(self, rows: DataFrame) -> int:
        """Write documents and rejected rows as one new part, routed by the ``_table`` column."""
        # A valid row can only be rejected because of its key's state, so report that as the reason.
        reason_sql = f"if({REASON} = '' AND {TABLE_COLUMN} = '{REJECTED_TABLE}', '{KEY}: ' || {OUTCOME}, {REASON})"
        physical_rows = self.as_stored(
            rows, OP, OUTCOME, f"{reason_sql} AS {REASON}", TABLE_COLUMN
        )
        with self._numbering(physical_rows, TABLE_COLUMN) as numbered:
            layout = [VOLUME], self._page_rows()
            return self.store.append_split(
                [DOCUMENTS, REJECTED_TABLE], numbered, *layout
            )

    def fill(self, documents: DataFrame) -> None:
        """Overwrite the table with ``documents``, assigning new document numbers."""
        with self._numbering(self.as_stored(documents)) as numbered:
            self.store.replace(DOCUMENTS, numbered, [VOLUME], self._page_rows())

    def rewrite(self, documents: DataFrame) -> None:
        """Overwrite the :meth:`live` documents with updated values, preserving their numbers."""
        sorted_docs = self.as_stored(documents, NUMBER, VOLUME).sortWithinPartitions(
            VOLUME, NUMBER
        )
        self.store.replace(DOCUMENTS, sorted_docs, [VOLUME], self._page_rows())

    def merge(self) -> bool:
        """Compact live documents into one sorted, renumbered part; return False if not needed."""
        if not self.store.is_fragmented(DOCUMENTS):
            return False
        size_bytes = self.store.size(DOCUMENTS)
        num_files = max(
            size_bytes // ROW_GROUP_BYTES + 1,
            min(num_cores(self.store.spark), size_bytes // MEBIBYTE),
        )
        self.fill(self.live().repartitionByRange(num_files, KEY))
        return True

    def file_schema(self) -> StructType:
        """Return the physical schema: the key, the fields by physical name, and ``_sequence``."""
        fields = [
            StructField(self.stored_as[field.name], field.spark_type)
            for field in self.schema
        ]
        return StructType([StructField(KEY, StringType()), *fields]).add(
            SEQUENCE, "long"
        )

    def as_stored(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        field_exprs = (
            f"`{logical}` AS `{physical}`"
            for logical, physical in self.stored_as.items()
        )
        return rows.selectExpr(KEY, *field_exprs, SEQUENCE, *extra_exprs)

    def as_declared(self, rows: DataFrame) -> DataFrame:
        logical_names = {
            physical: logical for logical, physical in self.stored_as.items()
        }
        return rows.toDF(*(logical_names.get(name, name) for name in rows.columns))

    @contextmanager
    def _numbering(self, rows: DataFrame, *sort_columns: str) -> Iterator[DataFrame]:
        """Yield the rows with unused document numbers. Write them exactly once inside the block."""
        first_task = self.store.settings.get("numbered_tasks", 0)
        observation = Observation()
        # observe() also stops the optimizer from precomputing volumes for local relations.
        observed = rows.observe(observation, F.max(spark_partition_id()).alias("last"))
        yield with_document_numbers(observed, first_task, *sort_columns)
        self.store.settings["numbered_tasks"] = (
            first_task + (observation.get["last"] or 0) + 1
        )

    def _numbered_schema(self) -> StructType:
        return self.file_schema().add(NUMBER, "long").add(VOLUME, "long")

    def _page_rows(self) -> int:
        max_dims = max(
            (field.dims or 1 for field in self.schema if field.is_dense), default=1
        )
        return page_rows_for(max_dims)
