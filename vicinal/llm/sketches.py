"""Mergeable quantile sketches stored as plain tables, based on DDSketch (Masson et al., 2019).

A sketch counts non-negative values in buckets of geometrically growing width, with one row
``(keys..., bucket, count)`` per bucket. Sketches merge by adding counts, so they can be stored and
combined across sources or days, and their quantiles do not depend on how rows were partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    lit,
    log,
    sort_array,
    struct,
    when,
)

RELATIVE_ERROR = 0.005
MIN_POSITIVE_VALUE = 1e-6

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_QUANTILE_STATE_TYPE = "struct<bucket: long, missing: double>"
_ZERO_BUCKET = math.floor(math.log(MIN_POSITIVE_VALUE, _GAMMA))


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of ``value_col`` per key.

    Nulls are skipped, and values below ``MIN_POSITIVE_VALUE`` count as 0.
    """
    bucket = when(col(value_col) >= MIN_POSITIVE_VALUE, ceil(log(_GAMMA, value_col)))
    non_null = df.where(col(value_col).isNotNull())
    return non_null.groupBy(
        *keys, bucket.otherwise(_ZERO_BUCKET).alias("bucket")
    ).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's ``count`` and named quantiles, accurate to within ``RELATIVE_ERROR``."""
    quantile_cols = (
        quantile(col("buckets"), p).alias(name) for name, p in probabilities.items()
    )
    return collect_sketches(sketches, keys).select(*keys, "count", *quantile_cols)


def collect_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each sketch into one row ``(keys..., count, buckets)``."""
    # The number of buckets is bounded by the value range, regardless of the row count.
    buckets = sort_array(collect_list(struct("bucket", "count"))).alias("buckets")
    return sketches.groupBy(*keys).agg(F.sum("count").alias("count"), buckets)


def quantile(buckets: Column, probability: float) -> Column:
    """Estimate a quantile from a ``buckets`` array produced by :func:`collect_sketches`."""

    def advance(acc: Column, entry: Column) -> Column:
        next_state = struct(entry["bucket"], acc["missing"] - entry["count"]).cast(
            _QUANTILE_STATE_TYPE
        )
        return when(acc["missing"] > 0, next_state).otherwise(acc)

    total_count = aggregate(buckets, lit(0.0), lambda acc, entry: acc + entry["count"])
    initial_state = struct(lit(0), probability * total_count).cast(_QUANTILE_STATE_TYPE)
    return aggregate(
        buckets, initial_state, advance, lambda acc: _bucket_value(acc["bucket"])
    )


def truncate_buckets(buckets: Column, limit: Column) -> Column:
    """Drop the entries of a collected ``buckets`` array whose value exceeds ``limit``."""
    return F.filter(buckets, lambda entry: _bucket_value(entry["bucket"]) <= limit)


def _bucket_value(bucket: Column) -> Column:
    estimate = 2 * F.pow(lit(_GAMMA), bucket) / (1 + _GAMMA)
    return when(bucket > _ZERO_BUCKET, estimate).otherwise(0.0)
