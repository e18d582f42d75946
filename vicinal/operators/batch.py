"""A DataFrame of queries, together with its column mapping and search settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, map_entries

from vicinal.functions.checks import searchable
from vicinal.functions.vectors import ColumnOrName
from vicinal.kernels.masks import MaskFn
from vicinal.operators.conditions import Condition, as_column, contains_any
from vicinal.schema import Field

DEFAULT_TOP_K = 10


@dataclass(frozen=True, eq=False)
class QueryBatch:
    """A batch of queries, one per row of ``frame``. This is the input to every search.

    :param id: the column that uniquely identifies a query; it is included in the results.
    :param k: the number of results per query, as a constant or a column.
    :param query: the query vector or text; defaults to the column named after the searched field.
    :param where: filter conditions that compare per-query values with document fields.
    :param within: a column on both sides; a query only matches documents with the same non-null
        value.
    """

    frame: DataFrame
    id: str
    k: int | Column = DEFAULT_TOP_K
    query: ColumnOrName | None = None
    where: Sequence[Condition] = ()
    within: str | None = None

    def but(self, **changes) -> QueryBatch:
        """Return a copy of this batch with the given fields replaced."""
        return replace(self, **changes)

    def without_groups(self) -> QueryBatch:
        """Rewrite ``within`` as a filter condition, for searches that do their own grouping."""
        if self.within is None:
            return self
        same_group = contains_any(self.within, array(self.within))
        return self.but(within=None, where=[*self.where, same_group])

    def query_for(self, field_name: str) -> Column:
        return as_column(field_name if self.query is None else self.query)

    def largest_k(self) -> int:
        max_k = (
            self.frame.agg(F.max(self.k)).first()[0]
            if isinstance(self.k, Column)
            else self.k
        )
        return max(1, max_k or 0)

    def refused(self, field: Field) -> DataFrame:
        """Return ``(id, reason)`` for the queries that a search on ``field`` rejects as invalid."""
        reason = f"""CASE WHEN NOT {searchable(field, "vector")} THEN 'bad_vector'
            WHEN zeroifnull(k) < 1 THEN 'bad_top_k' END AS reason"""
        queries = self.frame.select(self.id, lit(self.k), self.query_for(field.name))
        validated = queries.toDF("query_id", "k", "vector").selectExpr(
            "query_id", reason
        )
        return self.named(validated.where("reason IS NOT NULL"))

    def vectors(self, field: Field) -> DataFrame:
        """Return the valid queries as ``(query_id, k, vector)`` plus their filter values."""
        queries = self.rows(self.query_for(field.name).alias("vector"))
        valid = queries.where(searchable(field, "vector"))
        return (
            valid.withColumn("vector", map_entries("vector"))
            if field.is_sparse
            else valid
        )

    def rows(self, *columns: Column) -> DataFrame:
        """Return ``(query_id, k, *columns)`` plus the filter values, for queries with ``k > 0``."""
        filter_cols = [
            condition.wanted.alias(name) for name, condition in self.named_conditions()
        ]
        group_cols = [array(self.within).alias("groups")] if self.within else []
        query_id = col(self.id).alias("query_id")
        k = lit(self.k).cast("int").alias("k")
        return self.frame.select(
            query_id, k, *columns, *filter_cols, *group_cols
        ).where("k > 0")

    def stored_columns(self) -> list[Column]:
        """Return the document-side columns needed to evaluate the filters."""
        filter_cols = [
            condition.stored.alias(name) for name, condition in self.named_conditions()
        ]
        return filter_cols + ([col(self.within).alias("group")] if self.within else [])

    def filtered_fields(self) -> set[str]:
        """Return the names of the document fields that the filters reference."""
        return {condition.field for condition in self.where} | ({self.within} - {None})

    def masks(self) -> dict[str, MaskFn]:
        return {name: condition.mask for name, condition in self.named_conditions()}

    def cut(self, results: DataFrame) -> DataFrame:
        """Truncate results ranked up to :meth:`largest_k` to each query's own ``k``."""
        if not isinstance(self.k, Column):
            return results
        limits = self.frame.select(self.id, self.k.alias("_k"))
        return results.join(limits, self.id).where("rank <= _k").drop("_k")

    def named(self, results: DataFrame) -> DataFrame:
        """Rename ``query_id`` to the caller's id column."""
        return results.withColumnRenamed("query_id", self.id)

    def named_conditions(self) -> list[tuple[str, Condition]]:
        """Pair each condition with its column alias, shared by the query and document sides."""
        return [
            (f"filter_{index}", condition) for index, condition in enumerate(self.where)
        ]
