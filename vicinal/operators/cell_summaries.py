"""Estimate filter selectivity for each cell of a clustered index without scanning the cells.

Scalar fields are estimated from stored histograms. Tags and terms are estimated from their
document frequency, and rare ones also from the cells that contain their documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    min_by,
    posexplode,
    product,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from vicinal.kernels import masks
from vicinal.kernels.arrays import whole
from vicinal.kernels.summaries import (
    build_histograms,
    product_by_query,
    rows_among,
    rows_reaching,
)
from vicinal.operators.conditions import Condition
from vicinal.operators.postings import with_stored_columns
from vicinal.operators.value_sets import set_sizes, explode_members
from vicinal.plans.joins import broadcast_if_small, lookup_join
from vicinal.plans.scratch import materialize

# Returns, per query and cell, the estimated fraction of the cell's rows that pass the filter.
SelectivityEstimator = Callable[[pa.Table, pa.Table], np.ndarray]

_MOST_SUMMARIES = 256
_EXACT_TYPES = (IntegralType, StringType, BooleanType)
_SUMMARIZED_TYPES = (*_EXACT_TYPES, FloatType, DoubleType)


class SelectivityContext(NamedTuple):
    """Queries and cells, with the columns needed by the per-condition estimators in ``shares``."""

    queries: DataFrame
    cells: DataFrame
    shares: tuple[SelectivityEstimator, ...] = ()


def build_cell_summaries(entries: DataFrame) -> DataFrame | None:
    """Return ``(cell, rows, fields)`` with a histogram per scalar field in ``entries.fields``.

    Returns None if there are no scalar fields. Entries stored by cell need no shuffle, but a cell
    may then produce multiple rows.
    """
    stored_fields = (
        entries.schema["fields"].dataType if "fields" in entries.columns else []
    )
    scalars = [
        field
        for field in stored_fields
        if isinstance(field.dataType, _SUMMARIZED_TYPES)
    ]
    if not scalars:
        return None
    names = [field.name for field in scalars]
    histogram_schema = StructType(
        [StructField(field.name, _histogram_type(field)) for field in scalars]
    )
    schema = (
        StructType()
        .add("cell", "integer")
        .add("rows", "long")
        .add("fields", histogram_schema)
    )
    arrow_schema = to_arrow_schema(schema)

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, cell_indices, counts = np.unique(
                batch["_cell"], return_inverse=True, return_counts=True
            )
            histograms = [
                build_histograms(cell_indices, len(cells), batch[name])
                for name in names
            ]
            columns = [cells, counts, pa.StructArray.from_arrays(histograms, names)]
            yield pa.record_batch(columns, arrow_schema.names).cast(arrow_schema)

    flattened = entries.select(
        col("cell").alias("_cell"), *(f"fields.`{name}`" for name in names)
    )
    return flattened.mapInArrow(summarize_batches, schema)


def add_histogram_estimator(
    context: SelectivityContext,
    name: str,
    condition: Condition,
    summaries: DataFrame,
    field: str,
) -> SelectivityContext:
    """Add an estimator based on the histograms of ``field``, if they support the condition."""
    histogram_schema = summaries.schema["fields"].dataType
    if field not in histogram_schema.names or not condition.sign:
        return context
    mask = condition.mask
    bins = col("fields")[field]
    # Skip membership tests on floats: histograms exclude NaN, but NaN matches itself in a list.
    if mask is not masks.reaches and not isinstance(
        _bin_type(histogram_schema[field]), _EXACT_TYPES
    ):
        return context
    if condition.sign < 0:
        bins = transform(bins, _negate_bin)

    def estimate_selectivity(queries: pa.Table, cells: pa.Table) -> np.ndarray:
        filter_values = whole(queries[name])
        summary = whole(cells[name])
        counts = summary.field("rows").to_numpy()
        cell_bins = summary.field("bins")
        if mask is masks.overlaps_each:
            return product_by_query(
                filter_values,
                np.minimum(1, rows_among(filter_values.flatten(), cell_bins) / counts),
            )
        estimate_rows = rows_reaching if mask is masks.reaches else rows_among
        return np.minimum(1, estimate_rows(filter_values, cell_bins) / counts)

    merged = _merge_cell_summaries(summaries.select("cell", "rows", bins.alias("bins")))
    cells = context.cells.join(merged.toDF("cell", name), "cell")
    return SelectivityContext(
        context.queries, cells, (*context.shares, estimate_selectivity)
    )


def add_value_set_estimator(
    context: SelectivityContext,
    name: str,
    condition: Condition,
    value_sets: DataFrame,
    num_documents: int,
    cell_assignments: DataFrame,
    rare_threshold: int,
) -> SelectivityContext:
    """Add an estimator based on the sizes of ``value_sets`` relative to ``num_documents``.

    If a query has a clause matching at most ``rare_threshold`` documents, its estimate is nonzero
    only in the cells holding those documents, according to ``cell_assignments (_number, cell)``.
    """
    clause_array = col(name) if condition.mask is masks.overlaps_each else array(name)
    clauses = context.queries.select(
        "query_id", posexplode(clause_array).alias("clause", "values")
    )
    values = clauses.select(
        "query_id", "clause", explode_outer("values").alias("value")
    )
    value_counts = lookup_join(
        values, materialize(set_sizes(value_sets)), "value", "query_id", "left"
    )
    by_clause = value_counts.groupBy("query_id", "clause").agg(
        zeroifnull(F.sum("members")).alias("size"), collect_set("value").alias("values")
    )
    by_query = materialize(
        by_clause.groupBy("query_id").agg(
            product(least(lit(1.0), col("size") / max(1, num_documents))).alias(
                "share"
            ),
            F.min("size").alias("size"),
            min_by("values", "size").alias("rarest"),
        )
    )
    is_rare = col("size") <= rare_threshold
    rare_values = by_query.where(is_rare).select(
        "query_id", explode("rarest").alias("value")
    )
    matches = with_stored_columns(
        explode_members(value_sets.join(broadcast_if_small(rare_values), "value")),
        cell_assignments,
        "cell",
    )
    matching_cells = matches.groupBy("query_id").agg(collect_set("cell").alias("cells"))
    estimate = struct("share", when(is_rare, array("cells")).alias("located")).alias(
        name
    )
    estimates = by_query.join(matching_cells, "query_id", "left").select(
        "query_id", estimate
    )
    estimate_col = f"{name}_estimate"

    def estimate_selectivity(queries: pa.Table, cells: pa.Table) -> np.ndarray:
        query_estimates = whole(queries[estimate_col])
        may_match = masks.overlaps_each(
            query_estimates.field("located"), whole(cells["cell"])
        )
        return (
            may_match
            * query_estimates.field("share")
            .to_numpy()
            .clip(np.finfo(np.float32).tiny)[:, None]
        )

    queries = context.queries.join(
        estimates.toDF("query_id", estimate_col), "query_id", "left"
    )
    default_estimate = expr(
        "struct(1D AS share, CAST(NULL AS array<array<int>>) AS located)"
    )
    queries = queries.withColumn(estimate_col, coalesce(estimate_col, default_estimate))
    return SelectivityContext(
        queries, context.cells, (*context.shares, estimate_selectivity)
    )


def _merge_cell_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries into ``(rows, bins)`` per cell; cells with too many get one min/max bin."""
    oversized_cells = (
        summaries.groupBy("cell").count().where(col("count") > _MOST_SUMMARIES)
    )
    flagged = summaries.join(oversized_cells, "cell", "left")
    member_count = "aggregate(bins.members, 0L, (total, each) -> total + each)"
    by_cell = flagged.groupBy("cell").agg(
        F.sum("rows").alias("rows"),
        expr("flatten(collect_list(bins) FILTER (WHERE count IS NULL)) AS bins"),
        expr(
            f"""struct(min(array_min(bins.low)) AS low, max(array_max(bins.high)) AS high,
            sum({member_count}) FILTER (WHERE count IS NOT NULL) AS members, 1L AS values) AS range"""
        ),
    )
    bins = "if(range.members > 0, array(range), bins) AS bins"
    return by_cell.selectExpr("cell", f"struct(rows, {bins})")


def _histogram_type(field: StructField) -> ArrayType:
    bounds = StructType().add("low", field.dataType).add("high", field.dataType)
    return ArrayType(bounds.add("members", "long").add("values", "long"))


def _bin_type(histogram: StructField) -> DataType:
    return histogram.dataType.elementType["low"].dataType


def _negate_bin(each: Column) -> Column:
    return each.withField("low", -each["high"]).withField("high", -each["low"])
