"""The default index for dense vector fields."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from vicinal.errors import InvalidArgument
from vicinal.indexes.ivf import IvfIndex
from vicinal.operators.graph import build_layered_graph
from vicinal.schema import Field
from vicinal.sources.store import VersionedStore


@dataclass
class HnswIndex(IvfIndex):
    """An IVF index with calibrated recall, used when a schema declares ``hnsw``.

    In a collection it stores 8-bit codes and rescores candidates against the documents. This
    reads less than a flat scan even when no cells are pruned. It also stores the original vectors
    for batches where scanning them is cheaper. With an explicit ``quantization``, only that
    encoding is stored.

    On Spark, every hop of a graph traversal would be a join, while a matrix product over a few
    cells reaches the same recall in one step. The graph is therefore only built for export.

    :param m: number of neighbours each node of the exported graph selects per layer.
    :param ef_construction: minimum number of candidates those neighbours are selected from.
    """

    kind = "hnsw"

    m: int = 16
    ef_construction: int = 200

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.m < 2 or self.ef_construction < 1:
            raise InvalidArgument(
                "a graph needs m of at least 2 and a positive exploration factor"
            )

    @classmethod
    def in_collection(cls, store: VersionedStore, field: Field, **options) -> Self:
        defaults = (
            {}
            if "quantization" in options
            else {"quantization": "int8", "keep_vectors": True}
        )
        return super().in_collection(store, field, **{**defaults, **options})

    def links(self, documents: DataFrame) -> DataFrame:
        """Build the graph of ``documents`` as ``(layer, pk, neighbour_pk, score)`` edges."""
        return build_layered_graph(documents, self.field, self.m, self.ef_construction)
