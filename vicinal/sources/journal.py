"""A collection's journal: the write history of each key, preserved across schema changes.

The journal shares the document table's physical column names, so dropping or renaming a field
needs no rewrite, and reusing a dropped field's name cannot expose its old values.

A column addition is ordered after the highest sequence number received so far. Journalled writes
up to that sequence number are backfilled with the value assigned to their key at that point.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when
from pyspark.sql.types import ArrayType, StringType, StructType

from vicinal.operators import evolution
from vicinal.operators.evolution import NewColumn
from vicinal.operators.write_log import SETS, FULL_DOCUMENT_OPS, map_field_names
from vicinal.operators.writes import OP, REASON, SEQUENCE
from vicinal.plans.joins import lookup_join
from vicinal.schema import KEY
from vicinal.sources.documents import DocumentTable

JOURNAL_TABLE = "journal"


class AddedColumn(NamedTuple):
    """A column added after sequence number ``after``, identified by its current name.

    :param reads: maps each field referenced by the default from its original to its current name.
    """

    after: int
    column: NewColumn
    reads: Mapping[str, str]

    def values(self, documents: DataFrame) -> DataFrame:
        """Evaluate the default on documents in the current schema, returning ``(pk, column)``."""
        inputs = documents.select(
            KEY,
            *(col(current).alias(original) for original, current in self.reads.items()),
        )
        return inputs.select(
            KEY, evolution.default_value(self.column).alias(self.column.name)
        )


class Journal:
    """A log of valid writes ``(pk, _sequence, _op, _sets, _reason, *fields)``, by logical name."""

    def __init__(self, table: DocumentTable) -> None:
        self._table, self._store = table, table.store

    def writes(self) -> DataFrame:
        table = self._table
        field_names = self._table.schema.names
        rows = table.as_declared(self._store.live(JOURNAL_TABLE, self._file_schema()))
        logical_names = map_field_names(
            SETS, {physical: logical for logical, physical in table.stored_as.items()}
        )
        set_fields = when(col(OP).isin(*FULL_DOCUMENT_OPS), lit(field_names)).otherwise(
            logical_names
        )
        return rows.withColumns({SETS: set_fields, REASON: lit("")})

    def append(self, writes: DataFrame, highest: int | None) -> None:
        """Append a batch. ``highest`` is its maximum sequence number, including rejected writes."""
        self._store.declare(JOURNAL_TABLE, self._file_schema(), purged=True)
        self._store.append(JOURNAL_TABLE, self._as_stored(writes))
        if highest is not None:
            state = self._store.settings.setdefault(
                JOURNAL_TABLE, {"highest": highest, "additions": []}
            )
            state["highest"] = max(state["highest"], highest)

    def follow_addition(self, columns: Sequence[NewColumn]) -> None:
        """Record and backfill columns just added to the documents, in the same transaction."""
        state = self._store.settings.get(JOURNAL_TABLE)
        documents = self._table.live()
        if state is None:
            return
        physical_names = self._table.stored_as
        for column in columns:
            referenced_fields = evolution.get_referenced_fields(
                column, documents, self._table.schema
            )
            record = {
                "after": state["highest"],
                "column": physical_names[column.name],
                "default": column.default,
                "reads": {name: physical_names[name] for name in referenced_fields},
            }
            state["additions"].append(record)
        if backfill_columns := [column.name for column in columns if column.default]:
            writes = backfill_values(
                self.writes(),
                documents.select(KEY, *backfill_columns),
                state["highest"],
            )
            self._store.replace(JOURNAL_TABLE, self._as_stored(writes))

    def additions(self) -> list[AddedColumn]:
        """Return added columns, oldest first, unless they or their default's inputs were dropped."""
        logical_names = {
            physical: logical for logical, physical in self._table.stored_as.items()
        }
        added_columns = []
        for record in self._store.settings.get(JOURNAL_TABLE, {}).get("additions", []):
            if logical_names.keys() >= {record["column"], *record["reads"].values()}:
                field = self._table.schema[logical_names[record["column"]]]
                column = NewColumn(
                    field.name, field.data_type, field.nullable, record["default"]
                )
                referenced_fields = {
                    name: logical_names[physical]
                    for name, physical in record["reads"].items()
                }
                added_columns.append(
                    AddedColumn(record["after"], column, referenced_fields)
                )
        return added_columns

    def settle(self) -> None:
        """Truncate the journal. Future writes apply after past ones, regardless of sequence."""
        with self._store.transaction():
            self._store.forget(JOURNAL_TABLE)
            self._store.settings.pop(JOURNAL_TABLE, None)

    def _file_schema(self) -> StructType:
        return (
            self._table.file_schema()
            .add(OP, "string")
            .add(SETS, ArrayType(StringType()))
        )

    def _as_stored(self, writes: DataFrame) -> DataFrame:
        mapped_writes = writes.withColumn(
            SETS, map_field_names(SETS, self._table.stored_as)
        )
        return self._table.as_stored(mapped_writes, OP, SETS).sortWithinPartitions(KEY)


def backfill_values(
    writes: DataFrame, values: DataFrame, max_sequence: int
) -> DataFrame:
    """Backfill writes up to and including ``max_sequence`` from ``values (pk, *fields)``."""
    field_names = [name for name in values.columns if name != KEY]
    lookup = values.select(KEY, struct(*field_names).alias("_given"))
    joined = lookup_join(writes, lookup, KEY, SEQUENCE, "left")
    should_backfill = isnotnull("_given") & (col(SEQUENCE) <= max_sequence)
    resolved = when(should_backfill, col("_given")).otherwise(struct(*field_names))
    return joined.withColumns({name: resolved[name] for name in field_names}).drop(
        "_given"
    )
