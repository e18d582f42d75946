"""Inverted indexes, which map values to the numbers of the documents containing them."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list, explode, expr, inline, struct
from pyspark.sql.types import StructType

from vicinal.indexes.base import PAGE_ROWS, Index
from vicinal.indexes.lookups import SearchFilters, SearchContext
from vicinal.kernels.block_max import WeightFn
from vicinal.operators import value_sets
from vicinal.operators.batch import QueryBatch
from vicinal.operators.postings import (
    explode_query_values,
    build_list_postings,
    get_query_value_lists,
)
from vicinal.operators.ranked_lists import ShardedPostingLists
from vicinal.plans.concurrency import together
from vicinal.plans.joins import (
    broadcast_if_small,
    prune_pages_by_keys,
    filter_by_values,
    semi_join,
)
from vicinal.plans.numbering import (
    NUMBER,
    NUMBER_SQL,
    POSITION_SQL,
    SHARD_SQL,
    assign_stable_numbers,
)
from vicinal.plans.sizing import spread
from vicinal.schema import KEY, SCALAR_TYPES, Field


@dataclass
class PostingsIndex(Index):
    """Base class for indexes that store ``(value, shard, ...)`` rows.

    Rows are sorted by value, so a lookup reads only the pages containing the requested values.

    The ``keys`` table maps document numbers to primary keys. Postings of a deleted or replaced
    document remain until compaction, but its number is never reused by a live document.
    """

    def build(self, documents: DataFrame) -> None:
        if NUMBER not in documents.columns:
            documents = assign_stable_numbers(
                spread(documents.select(KEY, self.field.name))
            )
        super().build(documents)

    @abstractmethod
    def postings(self, values: DataFrame | None = None) -> DataFrame:
        """Return live ``(value, pk, ...)`` rows, optionally filtered to single-column ``values``."""

    def _keys(self) -> DataFrame:
        return self.store.live(self._table("keys"))

    def _keys_of(self, removed: DataFrame) -> DataFrame:
        return semi_join(
            prune_pages_by_keys(self._keys(), removed), removed.select(KEY)
        )

    def _append_keys(self, rows: DataFrame) -> DataFrame:
        """Append ``(pk, _number, ...)`` rows and return them read back from storage."""
        table = self._table("keys")
        part = self.store.append(
            table, rows.sortWithinPartitions(NUMBER), page_rows=PAGE_ROWS
        )
        return self.store.read(table, part=part)

    def _read(self, table_name: str, values: DataFrame | None) -> DataFrame:
        rows = self.store.read(self._table(table_name))
        return rows if values is None else filter_by_values(rows, "value", values)

    def _append(self, table_name: str, rows: DataFrame) -> DataFrame:
        """Append rows sorted by value and read them back. A frequent value spans several files."""
        sorted_rows = rows.repartitionByRange("value", "shard").sortWithinPartitions(
            "value", "shard"
        )
        part = self.store.append(
            self._table(table_name), sorted_rows, page_rows=PAGE_ROWS
        )
        return self.store.read(self._table(table_name), part=part)


@dataclass
class InvertedIndex(PostingsIndex):
    """Bitmap index from each value of an array or scalar field to the documents containing it."""

    kind = "invert"

    @staticmethod
    def accepts(field: Field) -> bool:
        return field.is_array or field.data_type in SCALAR_TYPES

    def update(self, added: DataFrame | None, removed: DataFrame | None = None) -> None:
        if added is not None:
            values = self.field.name if self.field.is_array else array(self.field.name)
            sets = value_sets.sets_from_postings(build_list_postings(added, values))
            together(
                self.store.spark,
                lambda: self._append("sets", sets),
                lambda: self._append_keys(added.select(KEY, NUMBER)),
            )

    def sets(self, values: DataFrame | None = None) -> DataFrame:
        """Return each value's document set, optionally filtered to single-column ``values``."""
        return self._read("sets", values)

    def postings(self, values: DataFrame | None = None) -> DataFrame:
        keys_with_values = value_sets.build_value_lookup(self.sets(values), "held")(
            self._keys()
        )
        return keys_with_values.select(explode("held").alias("value"), KEY)

    def lookup(self, batch: QueryBatch) -> DataFrame:
        """Return ``(id, pk, shared_count)`` for documents containing any of a query's values."""
        query_values = get_query_value_lists(
            batch.frame, batch.id, batch.query_for(self.field.name)
        )
        counts = value_sets.count_shared_values(
            self._keys(), self.sets(explode_query_values(query_values)), query_values
        )
        return batch.named(counts.drop(NUMBER))


@dataclass
class RankingIndex(PostingsIndex):
    """Base class for indexes that rank documents by inner product with a query.

    Weighted posting lists are stored in the ``lists`` table as ``(value, shard, entries, ...)``.
    """

    ranks = True

    def search(
        self, batch: QueryBatch, scope: SearchContext = SearchContext()
    ) -> DataFrame:
        """Return the exact top-k ``(id, rank, pk, score)``, highest score first.

        Only documents that share a value with the query are ranked. Filter fields for the searched
        shards are read from the collection's documents.
        """
        lists, queries = self._prepared(batch, scope)
        return batch.named(lists.top_k(queries, self._keys(), batch.largest_k()))

    def scored_share(
        self, batch: QueryBatch, scope: SearchContext = SearchContext()
    ) -> float | None:
        """Return the fraction of postings in the queried lists that a search scores."""
        lists, queries = self._prepared(batch, scope)
        return lists.scored_share(queries)

    def postings(self, values: DataFrame | None = None) -> DataFrame:
        entries = self._read("lists", values).select(
            "value", "shard", inline("entries")
        )
        payload_cols = entries.drop("value", "shard", "position").columns
        keys = broadcast_if_small(self._keys().select(KEY, NUMBER))
        return (
            entries.selectExpr("*", NUMBER_SQL)
            .join(keys, NUMBER)
            .select("value", KEY, *payload_cols)
        )

    @abstractmethod
    def _queries(self, batch: QueryBatch) -> DataFrame:
        """Return ``(query_id, k, vector)`` and filter values; vectors list ``(key, value)`` pairs."""

    @abstractmethod
    def _weighed(self, lists: DataFrame) -> tuple[DataFrame, WeightFn]:
        """Return the lists with ``highest`` and ``lowest`` weights, and an entry weight function."""

    def _prepared(
        self, batch: QueryBatch, scope: SearchContext
    ) -> tuple[ShardedPostingLists, DataFrame]:
        filters = SearchFilters(batch.without_groups(), scope)
        queries = self._queries(filters.batch)
        lists = self._read("lists", queries.select(explode("vector.key")))
        removed = self.store.read(
            self._table("removed"), StructType().add(NUMBER, "long")
        )
        masks = filters.batch.masks()
        get_eligible_docs = filters.profiles if filters else None
        return (
            ShardedPostingLists(
                *self._weighed(lists), removed, masks, get_eligible_docs
            ),
            queries,
        )

    def _append_lists(self, postings: DataFrame, *agg_exprs: str) -> DataFrame:
        """Append ``(value, _number, *payload)`` rows as posting lists, with per-list aggregates."""
        payload_cols = postings.drop("value", NUMBER).columns
        entry = struct(expr(f"{POSITION_SQL} AS position"), *payload_cols)
        grouped = postings.groupBy("value", expr(f"{SHARD_SQL} AS shard"))
        lists = grouped.agg(collect_list(entry).alias("entries"), *map(expr, agg_exprs))
        return self._append("lists", lists)

    def _append_removed(self, removed: DataFrame) -> None:
        self.store.append(
            self._table("removed"), removed.select(NUMBER).hint("rebalance")
        )
