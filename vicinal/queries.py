"""Single-query specifications for ``Collection.query``, built from Python values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from vicinal.errors import FailedPrecondition, InvalidArgument
from vicinal.indexes import TextIndex
from vicinal.operators.batch import DEFAULT_TOP_K, QueryBatch
from vicinal.operators.conditions import has_all_terms, has_any_term
from vicinal.operators.fusion import (
    DEFAULT_CANDIDATES,
    SearchArm,
    Fusion,
    RankFusion,
    fuse,
)
from vicinal.schema import INTEGER_RANGES, Field

if TYPE_CHECKING:
    from vicinal.collection import Collection

Vector = Sequence[float] | Mapping[int, float]


@dataclass(frozen=True, eq=False)
class VectorQuery:
    """A search for a vector's ``top_k`` nearest neighbours among documents matching all filters.

    :param filter: a Column or a string such as ``year >= 2020 AND tags CONTAIN_ANY ('a', 'b')``.
    :param fts: terms joined by ``AND``; the text field must contain all of them.
    :param fts_match: free text; the text field must contain at least one of its terms.
    :param text_field: required only if multiple fields have a full-text index.
    """

    field: str
    vector: Vector
    top_k: int = DEFAULT_TOP_K
    filter: Column | str | None = None
    fts: str | None = None
    fts_match: str | None = None
    text_field: str | None = None

    def hits(self, collection: Collection) -> DataFrame:
        field = collection.schema[self.field]
        batch = single_query_batch(collection.spark, field, self.vector, self.top_k)
        conditions = []
        for text, build_condition in (self.fts, has_all_terms), (
            self.fts_match,
            has_any_term,
        ):
            if text is not None:
                index = self._text_index(collection)
                conditions.append(
                    build_condition(index.field.name, lit(text), index.pattern)
                )
        return collection.search(field, batch.but(where=conditions), self.filter)

    def _text_index(self, collection: Collection) -> TextIndex:
        matches = [
            index
            for name, index in collection.indexes().items()
            if isinstance(index, TextIndex) and self.text_field in (None, name)
        ]
        if len(matches) != 1:
            raise FailedPrecondition(
                f"a text search needs one full-text index, not {len(matches)}"
            )
        return matches[0]


@dataclass(frozen=True, eq=False)
class SubQuery:
    """One arm of a hybrid search, using a dense vector or a sparse ``{index: weight}`` vector."""

    field: str
    vector: Vector
    candidates: int = DEFAULT_CANDIDATES


@dataclass(frozen=True, eq=False)
class MultiQuery:
    """Two or more sub-queries that share a ``filter`` and are fused into ``top_k`` results."""

    sub_queries: Sequence[SubQuery]
    top_k: int = DEFAULT_TOP_K
    fusion: Fusion = RankFusion()
    filter: Column | str | None = None

    def hits(self, collection: Collection) -> DataFrame:
        arms = []
        for query in self.sub_queries:
            field = collection.schema[query.field]
            batch = single_query_batch(
                collection.spark, field, query.vector, query.candidates
            )
            arms.append(SearchArm(collection.search(field, batch, self.filter), field))
        return fuse(arms, "query_id", self.fusion, self.top_k).drop("positions")


def single_query_batch(
    spark: SparkSession, field: Field, value: Vector | str, k: int
) -> QueryBatch:
    """Wrap one vector or text query in a batch. Unlike in batch search, an invalid query raises."""
    if k < 1:
        raise InvalidArgument("a query must ask for at least one result")
    table = pa.table({"query_id": [0], "query": _query_column(field, value)})
    return QueryBatch(spark.createDataFrame(table), "query_id", k, "query")


def _query_column(field: Field, value: Vector | str) -> pa.Array:
    if isinstance(value, str) and field.data_type == "string":
        return pa.array([value])
    if isinstance(value, Mapping) and field.is_sparse:
        min_idx, max_idx = INTEGER_RANGES["uint32"]
        if all(
            min_idx <= idx <= max_idx and math.isfinite(weight)
            for idx, weight in value.items()
        ):
            return pa.array([list(value.items())], pa.map_(pa.int64(), pa.float64()))
    if not isinstance(value, (str, Mapping)) and field.is_dense:
        if len(value) == field.dims and all(map(math.isfinite, value)):
            return pa.array([list(map(float, value))])
    raise InvalidArgument(
        f"the query does not fit the {field.data_type} field {field.name!r}"
    )
