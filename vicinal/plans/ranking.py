"""Top-k selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    k: int | Column,
) -> DataFrame:
    """Return the top ``k`` rows per key, with a new one-based ``rank`` column.

    With a constant ``k``, Spark discards the other rows before the shuffle, so skewed keys are
    safe. Use a per-row ``k`` only on inputs that have already been reduced.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", row_number).where(col("rank") <= k)
