"""Count the documents matching each query's filters without materializing query-document pairs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from vicinal.kernels.masks import MaskFn
from vicinal.kernels.selection import match_counts
from vicinal.operators.batch import QueryBatch
from vicinal.operators.pushdown import push_down_filters, bucketize_filter_values
from vicinal.plans.blocks import broadcast_blocks, shuffle_blocks
from vicinal.plans.scratch import materialize
from vicinal.plans.sizing import collect_if_small
from vicinal.schema import KEY

_FILTER_BYTES = 256


def count_matches(documents: DataFrame, batch: QueryBatch) -> DataFrame:
    """Return ``(id, match_count)`` for each query, omitting queries that match no documents."""
    filter_values = documents.select(lit(0).alias("label"), *batch.stored_columns())
    counts = count_matches_by_label(filter_values, batch.but(k=1).rows(), batch.masks())
    return batch.named(counts.drop("label"))


def count_matches_by_label(
    filter_values: DataFrame, queries: DataFrame, masks: Mapping[str, MaskFn]
) -> DataFrame:
    """Return ``(query_id, label, match_count)`` for rows with a zero-based ``label`` and filter columns.

    Rows that the filters cannot distinguish are pre-aggregated, so each group is evaluated once.
    """
    count_fn = partial(match_counts, masks=masks)
    schema = StructType([queries.schema["query_id"]]).add("label", "integer")
    schema = schema.add("matches", "long").toNullable()
    local_queries = collect_if_small(queries, _FILTER_BYTES)
    if local_queries is None:
        keyed = materialize(
            _count_distinct_profiles(filter_values).withColumn(
                KEY, monotonically_increasing_id()
            )
        )
        counts = shuffle_blocks(
            keyed, materialize(queries), count_fn, schema, _FILTER_BYTES
        )
    else:
        bucketed = bucketize_filter_values(
            push_down_filters(filter_values, local_queries, masks), local_queries, masks
        )
        counts = broadcast_blocks(
            _count_distinct_profiles(bucketed), local_queries, count_fn, schema
        )
    return counts.rows.groupBy("query_id", "label").agg(
        F.sum("matches").alias("match_count")
    )


def _count_distinct_profiles(filter_values: DataFrame) -> DataFrame:
    return filter_values.groupBy(filter_values.columns).agg(count("*").alias("weight"))
