"""Vector, sparse and full-text search over Spark DataFrames and stored collections."""

import sys

from pyspark import cloudpickle

from vicinal.collection import Collection, WriteReport
from vicinal.operators.approximate_join import (
    JoinEffort,
    approximate_knn_join,
    neighbour_links,
)
from vicinal.operators.batch import QueryBatch
from vicinal.operators.evolution import NewColumn
from vicinal.operators.fusion import RankFusion, WeightedFusion
from vicinal.operators.hybrid import hybrid_search
from vicinal.operators.knn import bounded_knn_join, knn_join, knn_self_join
from vicinal.operators.text import bm25_top_k
from vicinal.queries import MultiQuery, SubQuery, VectorQuery
from vicinal.schema import (
    Field,
    Schema,
    array_field,
    scalar_field,
    sparse_field,
    text_field,
    vector_field,
)
from vicinal.session import build_session

__all__ = [
    "Collection",
    "Field",
    "JoinEffort",
    "MultiQuery",
    "NewColumn",
    "QueryBatch",
    "RankFusion",
    "Schema",
    "SubQuery",
    "VectorQuery",
    "WeightedFusion",
    "WriteReport",
    "approximate_knn_join",
    "array_field",
    "bm25_top_k",
    "bounded_knn_join",
    "build_session",
    "hybrid_search",
    "knn_join",
    "neighbour_links",
    "scalar_field",
    "sparse_field",
    "text_field",
    "vector_field",
]

# Pickle the functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
