"""Order-dependent operations that avoid processing an entire table or key in a single task."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    when,
)

from vicinal.plans.scratch import materialize
from vicinal.plans.sizing import ROW_NUMBER_BITS, shuffle_parallelism

_MAX_SLICES = 16_384


def number_rows(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add a zero-based global row number, ordered by the unique column ``order_col``."""
    sorted_df = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_sql = f"int(shiftright(`{output_col}`, {ROW_NUMBER_BITS}))"
    sizes = dict(indexed_df.groupBy(expr(partition_sql)).count().collect())
    offsets = accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=0
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_sql}]"
    )
    local_index_sql = f"`{output_col}` & {(1 << ROW_NUMBER_BITS) - 1}"
    return indexed_df.withColumn(
        output_col, expr(f"{offset_sql} + ({local_index_sql})")
    )


def with_quantile_slices(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add a slice index that buckets rows by ``order_col`` into ordered, similar-sized slices."""
    num_slices = min(_MAX_SLICES, 4 * shuffle_parallelism(df.sparkSession))
    return slice_by_boundaries(
        df,
        order_col,
        compute_quantile_boundaries(df, order_col, num_slices),
        output_col,
    )


def compute_quantile_boundaries(
    df: DataFrame, order_col: str, num_slices: int
) -> list[float]:
    """Return one or more sorted ``order_col`` boundaries that split rows into even-sized slices."""
    quantiles = df.approxQuantile(
        order_col, [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
    )
    return sorted(set(quantiles) or {0.0})


def slice_by_boundaries(
    df: DataFrame, order_col: str, boundaries: list[float], output_col: str
) -> DataFrame:
    """Add a slice index: the number of ``boundaries`` at or below the row's ``order_col``."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=order_col,
        outputCol=output_col,
    )
    return bucketizer.transform(df).withColumn(output_col, col(output_col).cast("int"))


def with_previous_value(
    events: DataFrame,
    key: str,
    order_col: str,
    value_col: str,
    initial_df: DataFrame,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value_col`` that precedes each event with the same ``key``.

    ``initial_df`` holds ``(key, value_col)`` as of before the first event. Events with the same
    key and ``order_col`` are deduplicated.

    The history is split into slices so that a hot key is distributed across all tasks. One small
    window carries each slice's last value forward to later slices, and a second window runs
    within each slice.
    """
    sliced_df = with_quantile_slices(events, order_col, "_slice")
    last_value = max_by(
        value_col, when(col(value_col).isNotNull(), col(order_col))
    ).alias(value_col)
    slice_ends_df = sliced_df.groupBy(key, "_slice").agg(last_value)
    slice_ends_df = slice_ends_df.unionByName(initial_df.withColumn("_slice", lit(-1)))

    def lag_non_null(order_by: str, *keys: str):
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(value_col, ignorenulls=True).over(window)

    slice_starts_df = slice_ends_df.select(
        key, "_slice", lag_non_null("_slice", key).alias("_opening")
    )
    return (
        sliced_df.dropDuplicates([key, "_slice", order_col])
        .join(slice_starts_df, [key, "_slice"], "left")
        .withColumn(
            output_col, coalesce(lag_non_null(order_col, key, "_slice"), "_opening")
        )
        .drop("_slice", "_opening")
    )
