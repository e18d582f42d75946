"""Indexes: auxiliary tables that let searches avoid a full collection scan."""

from __future__ import annotations

from pyspark.sql import SparkSession

from vicinal.errors import InvalidArgument, NotFound
from vicinal.indexes.base import Index
from vicinal.indexes.flat import FlatIndex, VectorIndex
from vicinal.indexes.hnsw import HnswIndex
from vicinal.indexes.inverted import InvertedIndex
from vicinal.indexes.ivf import IvfIndex
from vicinal.indexes.sparse import SparseIndex
from vicinal.indexes.text import TextIndex
from vicinal.schema import Field
from vicinal.sources.store import VersionedStore

__all__ = [
    "FlatIndex",
    "HnswIndex",
    "Index",
    "InvertedIndex",
    "IvfIndex",
    "SparseIndex",
    "TextIndex",
    "VectorIndex",
    "index_class",
    "open_index",
    "stored_index",
]

_INDEX_CLASSES_BY_KIND = {
    index_cls.kind: index_cls
    for index_cls in (
        FlatIndex,
        IvfIndex,
        HnswIndex,
        InvertedIndex,
        SparseIndex,
        TextIndex,
    )
}


def index_class(field: Field) -> type[Index]:
    """Return the class for a field's index type.

    On a sparse field, every vector index type resolves to :class:`SparseIndex` (posting lists).
    """
    if field.index_type not in _INDEX_CLASSES_BY_KIND:
        raise InvalidArgument(
            f"index type {field.index_type!r} is not one of {sorted(_INDEX_CLASSES_BY_KIND)}"
        )
    index_cls = _INDEX_CLASSES_BY_KIND[field.index_type]
    return (
        SparseIndex
        if field.is_sparse and issubclass(index_cls, VectorIndex)
        else index_cls
    )


def stored_index(store: VersionedStore, field_name: str) -> Index:
    """Load a field's index from the store's metadata."""
    metadata = store.settings.get("indexes", {}).get(field_name)
    if metadata is None:
        raise NotFound(f"field {field_name!r} has no index")
    return _INDEX_CLASSES_BY_KIND[metadata["kind"]](
        store, Field(**metadata["field"]), **metadata["options"]
    )


def open_index(spark: SparkSession, path: str, field_name: str) -> Index:
    """Open an existing index, either standalone or part of a collection."""
    return stored_index(VersionedStore.open(spark, path), field_name)
