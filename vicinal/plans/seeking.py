"""Page pruning for Parquet files that are sorted by a column.

For a long ``IN`` list, only its minimum and maximum are checked against Parquet statistics.
A binary search tree of comparisons is instead evaluated in full for each row group and page.
All filters here return a superset of the requested rows, so they affect I/O but never results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType, StringType

from vicinal.plans.numbering import NUMBER, TASK_SIZE, VOLUME, VOLUME_SIZE
from vicinal.plans.sizing import SEEK_BYTES, collect_if_small, estimated_bytes

Range = tuple[int, int] | tuple[str, str]

# Tables are written with at least this many rows per page, so smaller gaps cannot be skipped.
MIN_PAGE_ROWS = 32

_PAGE_COORDINATES, _MOST_PAGE_ROWS = 4096, 1024
# Above _CHEAP_RANGES, the range limit grows only with the square root of the table size.
_CHEAP_RANGES, _MOST_RANGES = 512, 4096
_MAX_INLINED_RANGES = 32
_MIN_SKIPPED_FRACTION = 0.25
_SPAN_BYTES = 64


def page_rows_for(dims: int) -> int:
    """Return the rows per Parquet page for a table used to look up ``dims``-dimensional vectors."""
    return min(max(_PAGE_COORDINATES // dims, MIN_PAGE_ROWS), _MOST_PAGE_ROWS)


def seek_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Skip volumes and pages outside the ``(low, high)`` document number ``spans``.

    Each span must lie within a single shard.
    """
    if _max_ranges(df) < 2:
        return df
    by_page = spans.groupBy(expr(f"low div {MIN_PAGE_ROWS} AS page"))
    pages_df = by_page.agg(F.min("low").alias("low"), F.max("high").alias("high")).drop(
        "page"
    )
    page_spans = collect_if_small(pages_df, _SPAN_BYTES)
    if page_spans is None:
        return df
    return _filter_by_spans(
        df, *(col.to_numpy() for col in page_spans.sort_by("low").columns)
    )


def seek_numbers(df: DataFrame, numbers: np.ndarray) -> DataFrame:
    """Skip volumes and pages that contain none of the given document numbers."""
    sorted_numbers = np.unique(numbers)
    return _filter_by_spans(df, sorted_numbers, sorted_numbers)


def seek_values(
    df: DataFrame, column: str, values: Sequence[int] | Sequence[str]
) -> DataFrame:
    """Skip pages in which ``column`` contains none of ``values``."""
    max_ranges = _max_ranges(df)
    data_type = df.schema[column].dataType
    if max_ranges < 2:
        return df
    if isinstance(data_type, IntegralType) and all(
        type(value) is int for value in values
    ):
        sorted_values = np.sort(np.array(values, object))
        if values and len(values) > (1 - _MIN_SKIPPED_FRACTION) * (
            sorted_values[-1] - sorted_values[0]
        ):
            max_ranges = 1
        return _filter_by_ranges(
            df, column, _merge_ranges(sorted_values, sorted_values, max_ranges, 1)
        )
    is_string = isinstance(data_type, StringType) and all(
        isinstance(value, str) for value in values
    )
    if is_string and len(values) <= max_ranges:
        return _filter_by_ranges(
            df, column, [(value, value) for value in sorted(values)]
        )
    return df


def sql_literal(value: int | str) -> str:
    if isinstance(value, int):
        return str(value)
    return f"'{value}'" if value.isalnum() else f"string(X'{value.encode().hex()}')"


def _filter_by_spans(df: DataFrame, lows: np.ndarray, highs: np.ndarray) -> DataFrame:
    """Filter by document number spans, using fewer ranges if few pages can be skipped anyway."""
    gaps = (lows[1:] - highs[:-1]).clip(0)
    gaps = gaps[lows[1:] // TASK_SIZE == highs[:-1] // TASK_SIZE]
    is_selective = (gaps - MIN_PAGE_ROWS).clip(
        0
    ).sum() >= _MIN_SKIPPED_FRACTION * gaps.sum()
    max_ranges = (
        _max_ranges(df) if is_selective else min(_max_ranges(df), _MAX_INLINED_RANGES)
    )
    ranges = _merge_ranges(lows, highs, max(1, max_ranges), MIN_PAGE_ROWS)
    if VOLUME in df.columns and ranges:
        df = df.where(
            f"{VOLUME} IN ({', '.join(map(str, np.unique(lows // VOLUME_SIZE)))})"
        )
    return _filter_by_ranges(df, NUMBER, ranges)


def _max_ranges(df: DataFrame) -> int:
    """Return a range limit scaled to the table size, as each range takes milliseconds to plan."""
    num_chunks = estimated_bytes(df) // SEEK_BYTES.of(df.sparkSession)
    return min(num_chunks, math.isqrt(_CHEAP_RANGES * num_chunks), _MOST_RANGES)


def _merge_ranges(
    lows: np.ndarray, highs: np.ndarray, max_ranges: int, min_gap: int
) -> list[Range]:
    """Merge sorted spans into at most ``max_ranges`` ranges, splitting at the largest gaps."""
    if not len(lows):
        return []
    highs = np.maximum.accumulate(highs)
    gaps = lows[1:] - highs[:-1]
    largest_gap_indices = np.argsort(-gaps, kind="stable")[: max_ranges - 1]
    splits = np.sort(largest_gap_indices[gaps[largest_gap_indices] > min_gap])
    return list(zip(lows[[0, *(splits + 1)]].tolist(), highs[[*splits, -1]].tolist()))


def _filter_by_ranges(df: DataFrame, column: str, ranges: list[Range]) -> DataFrame:
    if not ranges:
        return df.limit(0)
    col_sql = f"`{column}`"
    bounds_sql = f"{col_sql} >= {sql_literal(ranges[0][0])} AND {col_sql} <= {sql_literal(ranges[-1][1])}"
    condition = bounds_sql + _search_tree_sql(col_sql, ranges)
    if len(ranges) > _MAX_INLINED_RANGES:
        # A lambda excludes the filter from whole-stage codegen, which could not split its code.
        condition += f" AND exists(array({col_sql}), present -> present IS NOT NULL)"
    return df.where(condition)


def _search_tree_sql(col_sql: str, ranges: list[Range]) -> str:
    """Build a binary search predicate for ``ranges``, to append to their outer bounds check."""
    if len(ranges) == 1:
        return ""
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    lower_sql = (
        f"{col_sql} <= {sql_literal(lower[-1][1])}{_search_tree_sql(col_sql, lower)}"
    )
    upper_sql = (
        f"{col_sql} >= {sql_literal(upper[0][0])}{_search_tree_sql(col_sql, upper)}"
    )
    return f" AND ({lower_sql} OR {upper_sql})"
