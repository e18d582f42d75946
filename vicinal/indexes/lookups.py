"""Evaluate search filters against the source that requires the least I/O.

A field is read from the searched rows if they include it. Tags and terms are resolved from the
value sets of their own indexes. Only the remaining fields are fetched from the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from typing import TYPE_CHECKING

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

from vicinal.errors import FailedPrecondition, InvalidArgument
from vicinal.functions.filters import (
    apply_filter,
    find_contain_any_clauses,
    filter_to_column,
    filter_to_sql,
)
from vicinal.kernels.masks import overlaps
from vicinal.operators import value_sets
from vicinal.operators.batch import QueryBatch
from vicinal.operators.conditions import Condition
from vicinal.operators.request_filters import parse_filter_fields, apply_request_filters
from vicinal.plans.joins import broadcast_if_small
from vicinal.plans.numbering import NUMBER
from vicinal.plans.scratch import materialize
from vicinal.plans.sizing import fits_broadcast
from vicinal.schema import Field, Schema

if TYPE_CHECKING:
    from vicinal.indexes.base import Index


@dataclass(frozen=True, eq=False)
class SearchContext:
    """Collection state available to a search. Empty for a standalone index.

    :param documents: the live documents with their ``_number``.
    :param filter: a filter shared by all queries.
    """

    documents: DataFrame | None = None
    schema: Schema = Schema([])
    indexes: Mapping[str, Index] = field(default_factory=dict)
    filter: Column | str | None = None

    def passing(self, rows: DataFrame) -> DataFrame:
        """Apply the shared filter to numbered rows.

        If the rows lack a referenced field, the filter is evaluated on the documents instead and
        applied as a bitmap.
        """
        if self.filter is None:
            return rows
        if self.documents is None or rows is self.documents or self._resolves_on(rows):
            flagged, predicate = self._with_tag_marks(rows)
            return apply_filter(flagged, predicate).select(
                *(f"`{name}`" for name in rows.columns)
            )
        return (
            value_sets.with_membership_flag(rows, self._bitmaps, "_passes")
            .where("_passes")
            .drop("_passes")
        )

    def pruned(self, rows: DataFrame) -> DataFrame:
        """Prune pages that lack a tag the filter requires. Rows must be stored in number order."""
        if not self._plain_fields():
            return rows
        for name, values in find_contain_any_clauses(self.filter):
            if index := self._tag_index(name, values):
                rows = value_sets.near_members(rows, _lookup_value_sets(index, values))
        return rows

    def spelled_out(
        self, batch: QueryBatch, included_fields: Iterable[str]
    ) -> tuple[QueryBatch, SearchContext]:
        """Convert the shared filter to per-query conditions so its selectivity can be estimated.

        Applies only if the filter consists of simple clauses on included or indexed fields.
        """
        filter_fields = self._plain_fields()
        indexed_fields = (
            name for name, index in self.indexes.items() if index.kind == "invert"
        )
        if not filter_fields or not {f.name for f in filter_fields} <= {
            *included_fields,
            *indexed_fields,
        }:
            return batch, self
        batch_with_filter = batch.but(
            frame=batch.frame.withColumn("_filter", lit(self.filter))
        )
        return apply_request_filters(
            batch_with_filter, "_filter", Schema(filter_fields)
        ), replace(self, filter=None)

    def as_condition(self, batch: QueryBatch) -> tuple[QueryBatch, SearchContext]:
        """Convert the filter to a per-query condition, for searches that need all documents."""
        if self.filter is None:
            return batch, self
        # Called only for validation: raises if the filter is invalid.
        apply_filter(self.documents, self.filter)
        shared_condition = Condition(
            NUMBER, filter_to_column(self.filter), array(lit(True)), overlaps
        )
        return batch.but(where=[*batch.where, shared_condition]), replace(
            self, filter=None
        )

    def index_for(self, condition: Condition) -> Index | None:
        """Return the index that can evaluate a condition. Term conditions need a full-text index."""
        index = self.indexes.get(condition.field)
        kind = index and index.kind
        if condition.on_terms and kind != "fts" and self.documents is not None:
            raise FailedPrecondition(
                f"field {condition.field!r} has no full-text index"
            )
        is_usable = (
            kind == ("fts" if condition.on_terms else "invert")
            and condition.values is not None
        )
        return index if is_usable else None

    @cached_property
    def _bitmaps(self) -> DataFrame:
        return materialize(value_sets.build_bitmaps(self.passing(self.documents)))

    def _plain_fields(self) -> list[Field]:
        """Return the fields the filter references, if it is a conjunction of simple clauses."""
        return (
            parse_filter_fields(self.filter, self.schema)
            if isinstance(self.filter, str)
            else []
        )

    def _tag_index(self, name: str, values: str) -> Index | None:
        index = self.indexes.get(name)
        return index if index and index.field.is_array and values.strip() else None

    def _resolves_on(self, rows: DataFrame) -> bool:
        predicate = self.filter
        if isinstance(predicate, str):
            predicate = filter_to_sql(
                predicate, lambda *clause: self._tag_index(*clause) and "true"
            )
        try:
            rows.where(predicate)
        except AnalysisException:
            return False
        return True

    def _with_tag_marks(self, rows: DataFrame) -> tuple[DataFrame, Column | str]:
        """Return the rows and filter, with each indexed ``CONTAIN_ANY`` rewritten as a bitmap flag.

        If the rows have the field and the bitmaps are too large to broadcast, the field is read
        directly to avoid a shuffle.
        """
        bitmaps_by_flag: dict[str, DataFrame] = {}

        def rewrite_clause(name: str, values: str) -> str | None:
            if (index := self._tag_index(name, values)) is None:
                return None
            bitmaps = materialize(
                value_sets.union_sets(_lookup_value_sets(index, values))
            )
            if name in rows.columns and not fits_broadcast(bitmaps):
                return None
            flag_col = f"_holds_{len(bitmaps_by_flag)}"
            bitmaps_by_flag[flag_col] = bitmaps
            return flag_col

        predicate = (
            filter_to_sql(self.filter, rewrite_clause)
            if isinstance(self.filter, str)
            else self.filter
        )
        for flag_col, bitmaps in bitmaps_by_flag.items():
            rows = value_sets.with_membership_flag(rows, bitmaps, flag_col)
        return rows, predicate


class SearchFilters:
    """A batch's per-query conditions and its context's shared filter. Falsy if there are neither.

    :ivar batch: the batch, with conditions rewritten for the rows that :meth:`applied` returns.
    :ivar sets: document sets of the queried values for each index-backed condition, by name.
    """

    def __init__(self, batch: QueryBatch, scope: SearchContext) -> None:
        self.scope = scope
        self.sets = {}
        self._lookups = []
        conditions = []
        for name, condition in batch.named_conditions():
            if index := scope.index_for(condition):
                query_values = batch.frame.select(explode(condition.values))
                values_col, self.sets[name] = f"_{name}", materialize(
                    index.sets(query_values)
                )
                self._lookups.append(
                    value_sets.build_value_lookup(self.sets[name], values_col)
                )
                condition = condition._replace(
                    field=NUMBER, stored=col(values_col), on_terms=False
                )
            conditions.append(condition)
        self.batch = batch.but(where=conditions)
        self._fetched: dict[tuple[str, ...], DataFrame] = {}

    def __bool__(self) -> bool:
        return bool(self.batch.filtered_fields()) or self.scope.filter is not None

    def applied(self, rows: DataFrame) -> DataFrame:
        """Apply the shared filter and add the columns that the batch's conditions compare."""
        rows = self.scope.passing(rows)
        if missing_fields := sorted(self.batch.filtered_fields() - set(rows.columns)):
            rows = rows.join(self._fetch(*missing_fields), NUMBER)
        for lookup_fn in self._lookups:
            rows = lookup_fn(rows)
        return rows

    def pruned(self, rows: DataFrame) -> DataFrame:
        """Prune pages that no query can match. Rows must be stored in number order."""
        required_names = [
            name
            for name, condition in self.batch.named_conditions()
            if condition.needs_a_value
        ]
        required_sets = (
            self.sets[name] for name in required_names if name in self.sets
        )
        return reduce(value_sets.near_members, required_sets, self.scope.pruned(rows))

    def documents(self) -> DataFrame:
        """Return the documents after :meth:`pruned` and :meth:`applied`."""
        return self.applied(self.pruned(self.scope.documents))

    def profiles(self, sets: DataFrame) -> DataFrame:
        """Return ``_number`` and filter values of matching documents, page-pruned by ``sets``."""
        documents = self._documents(sorted(self.batch.filtered_fields()))
        pruned_docs = self.pruned(value_sets.near_members(documents, sets))
        return self.applied(pruned_docs).select(NUMBER, *self.batch.stored_columns())

    def _fetch(self, *fields: str) -> DataFrame:
        if fields not in self._fetched:
            values = materialize(self._documents(list(fields)).select(NUMBER, *fields))
            self._fetched[fields] = broadcast_if_small(values)
        return self._fetched[fields]

    def _documents(self, required_fields: list[str]) -> DataFrame:
        if self.scope.documents is None:
            raise InvalidArgument(
                f"the index does not hold {required_fields} to filter on"
            )
        return self.scope.documents


def _lookup_value_sets(index: Index, values: str) -> DataFrame:
    return apply_filter(index.sets(), f"value IN ({values})")
