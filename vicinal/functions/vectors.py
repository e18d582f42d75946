"""Distances between vector columns, evaluated in the JVM in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan,
    greatest,
    lit,
    map_values,
    map_zip_with,
    pi,
    sqrt,
    try_divide,
    zeroifnull,
    zip_with,
)

from vicinal.kernels.measures import SCORE_DECIMALS
from vicinal.schema import DOT, Field

ColumnOrName = Column | str


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    return _array_sum(zip_with(left, right, lambda x, y: x.cast("double") * y))


def squared_length(vector: ColumnOrName) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def cosine_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the cosine similarity in [-1, 1], or 0 if either vector is all zeros."""
    norm_product = sqrt(squared_length(left)) * sqrt(squared_length(right))
    return zeroifnull(try_divide(dot(left, right), norm_product))


def cosine_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the cosine distance in [0, 2], or 1 if either vector is all zeros."""
    return 1.0 - cosine_similarity(left, right)


def l2_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Euclidean distance (not squared)."""
    return sqrt(
        squared_length(zip_with(left, right, lambda x, y: x.cast("double") - y))
    )


def ip_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return one minus the inner product, which is 0 for equal unit vectors and can be negative."""
    return 1.0 - dot(left, right)


def mips_l2_distance(
    query: ColumnOrName, stored: ColumnOrName, max_squared_norm: Column | float
) -> Column:
    """Return a Euclidean distance that preserves inner product ranking (Bachrach et al., 2014).

    ``max_squared_norm`` is the largest squared norm among the stored vectors.
    """
    squared_distance = (
        squared_length(query) + max_squared_norm - 2.0 * dot(query, stored)
    )
    return sqrt(greatest(squared_distance, lit(0.0)))


def sparse_dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the inner product over shared indices, or 0 if there are none."""
    products = map_zip_with(
        left, right, lambda _, x, y: zeroifnull(x.cast("double") * y)
    )
    return _array_sum(map_values(products))


def round_score(score: Column) -> Column:
    """Round a score before ranking so that floating-point summation order cannot break ties."""
    return F.round(score, SCORE_DECIMALS)


def score_to_similarity(field: Field, score: Column) -> Column:
    """Normalize a search score for ``field`` to [0, 1], where higher is better."""
    if field.is_sparse or field.metric == DOT:
        return 0.5 + atan(score) / pi()
    if field.metric == "ip":
        return 0.5 + atan(1.0 - score) / pi()
    if field.metric == "cosine":
        return 1.0 - score / 2.0
    return 1.0 / (1.0 + score)
