"""Batch-level filter pushdown, evaluated in the JVM before any row reaches Python.

Both functions take documents and size-checked queries that share the filter columns named by
``filters``. Neither affects search results: each query's own mask is still applied afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType

from vicinal.kernels import masks
from vicinal.kernels.arrays import lengths
from vicinal.plans.joins import supports_in_list, in_list_sql
from vicinal.plans.sizing import PUSHED_VALUES

Filters = Mapping[str, masks.MaskFn]

# A binary search over more bounds than this would make the generated code too long.
_MAX_BOUNDS = 128


def push_down_filters(
    documents: DataFrame, queries: pa.Table, filters: Filters
) -> DataFrame:
    """Drop documents that are below every query's lower bound or contain no requested value.

    Predicates on plain columns are pushed down to the scan. A filter is skipped if any query
    leaves it unconstrained.
    """
    for name, mask in filters.items():
        query_values = queries[name]
        if mask is masks.reaches:
            min_bound = pc.min(query_values, skip_nulls=False).as_py()
            if isinstance(min_bound, (int, float)):
                documents = documents.where(col(name) >= min_bound)
        elif mask is masks.overlaps or (
            mask is masks.overlaps_each and lengths(query_values).all()
        ):
            values = _collect_distinct_values(
                query_values, PUSHED_VALUES.of(documents.sparkSession)
            )
            if values is not None:
                exists_sql = f"exists({name}, held -> {in_list_sql('held', values)})"
                predicate = (
                    exists_sql
                    if _is_array_column(documents, name)
                    else in_list_sql(name, values)
                )
                documents = documents.where(predicate)
    return documents


def bucketize_filter_values(
    documents: DataFrame, queries: pa.Table, filters: Filters
) -> DataFrame:
    """Bucket the filter values that no query distinguishes, so that rows can be grouped.

    Numbers are rounded down to the nearest query bound, and unrequested values are removed.
    """
    for name, mask in filters.items():
        query_values, bucket_sql = queries[name], name
        if mask is masks.reaches:
            if bounds := _collect_distinct_values(query_values, _MAX_BOUNDS):
                bucket_sql = (
                    f"bigint({_floor_bound_sql(name, ['NULL', *sorted(bounds)])})"
                )
        elif mask in (masks.overlaps, masks.overlaps_each):
            values = _collect_distinct_values(
                query_values, PUSHED_VALUES.of(documents.sparkSession)
            )
            if values is not None and _is_array_column(documents, name):
                filtered_sql = f"filter({name}, held -> {in_list_sql('held', values)})"
                bucket_sql = f"sort_array(array_distinct({filtered_sql}))"
            elif values is not None:
                bucket_sql = f"if({in_list_sql(name, values)}, {name}, NULL)"
        documents = documents.withColumn(name, expr(bucket_sql))
    return documents


def _collect_distinct_values(column: pa.ChunkedArray, max_values: int) -> list | None:
    """Return the flattened column's distinct values, or None if they do not fit a SQL IN list."""
    while pa.types.is_list(column.type):
        column = pc.list_flatten(column)
    values = pc.unique(column).drop_null().to_pylist()
    return values if len(values) <= max_values and supports_in_list(values) else None


def _is_array_column(documents: DataFrame, name: str) -> bool:
    return isinstance(documents.schema[name].dataType, ArrayType)


def _floor_bound_sql(name: str, bounds: list) -> str:
    """Build a SQL binary search that rounds a column down to one of the ascending ``bounds``.

    The first entry is the fallback for values below all the others.
    """
    if len(bounds) == 1:
        return str(bounds[0])
    lower = bounds[: len(bounds) // 2]
    upper = bounds[len(bounds) // 2 :]
    upper_sql, lower_sql = (_floor_bound_sql(name, half) for half in (upper, lower))
    return f"if({name} >= {upper[0]}, {upper_sql}, {lower_sql})"
