"""Inverted index for sparse vector fields."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from vicinal.indexes.inverted import RankingIndex
from vicinal.kernels.block_max import WeightFn
from vicinal.operators.batch import QueryBatch
from vicinal.operators.knn import get_searchable_points
from vicinal.plans.concurrency import together
from vicinal.plans.numbering import NUMBER
from vicinal.schema import KEY, Field


@dataclass
class SparseIndex(RankingIndex):
    """Stores ``(position, weight)`` postings and min/max weights for each dimension and shard.

    The original vectors are not stored; scores are computed from the posting lists alone.
    """

    kind = "sparse"

    @staticmethod
    def accepts(field: Field) -> bool:
        return field.is_sparse

    def update(self, added: DataFrame | None, removed: DataFrame | None = None) -> None:
        if removed is not None:
            self._append_removed(self._keys_of(removed))
        if added is not None:
            entries = get_searchable_points(added, self.field, NUMBER).select(
                NUMBER, inline("vector")
            )
            weight_bounds = "max(weight) AS highest", "min(weight) AS lowest"
            together(
                self.store.spark,
                lambda: self._append_lists(
                    entries.toDF(NUMBER, "value", "weight"), *weight_bounds
                ),
                lambda: self._append_keys(added.select(KEY, NUMBER)),
            )

    def _queries(self, batch: QueryBatch) -> DataFrame:
        return batch.vectors(self.field)

    def _weighed(self, lists: DataFrame) -> tuple[DataFrame, WeightFn]:
        return lists, lambda weight: weight
