"""Route queries to their nearest cells by joining against a distributed cell table.

Queries are ``(query_id, vector, least, enough, ...)``, where ``least`` is the minimum number of
cells to probe and ``enough`` is the minimum number of candidate rows. Cells are
``(cell, centre, members, ...)`` and do not have to fit on a single machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnotnull,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from vicinal.kernels.arrays import to_matrix
from vicinal.kernels.clustering import cell_probe_costs
from vicinal.kernels.selection import QUERY_BLOCK_SIZE
from vicinal.operators.cell_summaries import SelectivityContext, SelectivityEstimator
from vicinal.plans.blocks import broadcast_blocks, shuffle_blocks
from vicinal.plans.scratch import materialize
from vicinal.plans.sizing import collect_if_small
from vicinal.schema import KEY

_PROBE_SCHEMA = "least long, enough double, cell int, cost double, rows long"
_CELLS_PER_BLOCK = 1024
# Selectivity estimates can be off, so a filtered query targets this multiple of the rows it needs.
_SAFETY_FACTOR = 2
_LEAST_WIDENING, _MOST_WIDENING = 4, 32


def select_candidate_cells(
    context: SelectivityContext, metric: str, dims: int
) -> DataFrame:
    """Return each query's nearest cells as ``(query_id, cell, cost, rows)``.

    ``rows`` is the estimated match count. Cells that cannot match the query's filters are pruned.
    """
    queries = context.queries
    cells = context.cells
    row_bytes = 8 * dims + 256
    select_cells = partial(_nearest_cells, metric=metric, estimates=context.shares)
    schema = StructType(
        [queries.schema["query_id"], *StructType.fromDDL(_PROBE_SCHEMA)]
    ).toNullable()
    local_queries = collect_if_small(queries, row_bytes)
    if local_queries is None:
        keyed_cells = materialize(cells.withColumn(KEY, col("cell")))
        probes = shuffle_blocks(
            keyed_cells, materialize(queries), select_cells, schema, row_bytes
        )
    else:
        probes = broadcast_blocks(cells, local_queries, select_cells, schema)
    return _limit_to_needed_cells(probes.rows)


def route(context: SelectivityContext, metric: str, dims: int) -> DataFrame:
    """Add ``groups`` to each query: the cells from :func:`select_candidate_cells`, nearest first."""
    cell_lists = (
        select_candidate_cells(context, metric, dims)
        .groupBy("query_id")
        .agg(_collect_cells_by_distance())
    )
    return context.queries.join(cell_lists, "query_id").drop("least", "enough")


def route_filtered_queries(
    context: SelectivityContext,
    metric: str,
    dims: int,
    count_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``groups`` to each query: the nearest matching cells that together hold enough matches.

    Cells are chosen from selectivity estimates, then ``count_fn`` returns the actual match counts
    as ``(query_id, cell, rows)`` for the ``groups`` of the queries it is given. A query with too few
    matches is retried with a row target scaled by its shortfall, until it has enough or no other
    cell can match. A highly selective filter therefore falls back to an exact search. Queries
    without any match are dropped.
    """
    pending = materialize(
        context.queries.withColumn("sought", _SAFETY_FACTOR * col("enough"))
    )
    context = context._replace(cells=materialize(context.cells))
    completed = []
    while not (completed and pending.isEmpty()):
        attempt_context = context._replace(
            queries=pending.withColumn("enough", col("sought"))
        )
        probes = materialize(select_candidate_cells(attempt_context, metric, dims))
        cell_lists = probes.groupBy("query_id").agg(
            _collect_cells_by_distance(), F.sum("rows").alias("expected")
        )
        routed = materialize(pending.join(cell_lists, "query_id"))
        matching_cells = (
            probes.drop("rows", "enough")
            .join(count_fn(routed), ["query_id", "cell"])
            .join(pending.select("query_id", "enough"), "query_id")
        )
        matches = _limit_to_needed_cells(matching_cells).groupBy("query_id")
        matches = matches.agg(_collect_cells_by_distance(), F.sum("rows").alias("seen"))
        results = materialize(routed.drop("groups").join(matches, "query_id", "left"))
        is_done = expr("zeroifnull(seen) >= enough OR expected < sought")
        completed.append(results.where(is_done & isnotnull("groups")))
        shortfall_ratio = f"{_SAFETY_FACTOR} * enough / coalesce(seen, 1e-9)"
        growth_factor = (
            f"least(greatest({shortfall_ratio}, {_LEAST_WIDENING}), {_MOST_WIDENING})"
        )
        retries = results.where(~is_done).withColumn(
            "sought", expr(f"expected * {growth_factor}")
        )
        pending = retries.select(pending.columns)
    return reduce(DataFrame.union, completed)


def _limit_to_needed_cells(probes: DataFrame) -> DataFrame:
    nearest_first = Window.partitionBy("query_id").orderBy("cost", "cell")
    rank = row_number().over(nearest_first)
    cumulative_rows = F.sum("rows").over(nearest_first)
    is_needed = (rank <= col("least")) | (cumulative_rows - col("rows") < col("enough"))
    return probes.withColumn("needed", is_needed).where("needed").drop("needed")


def _collect_cells_by_distance() -> Column:
    return sort_array(collect_list(struct("cost", "cell")))["cell"].alias("groups")


def _nearest_cells(
    queries: pa.Table,
    blocks: Iterable[pa.Table],
    metric: str,
    estimates: Sequence[SelectivityEstimator],
) -> Iterator[pa.Table]:
    """Yield the cells each query needs from each block, considering that block on its own.

    Once a block meets a query's minimums, the cost of the last cell needed there is an upper
    bound that prunes cells in later blocks.
    """
    cost_bounds = np.full(len(queries), np.inf)
    cell_batches = (
        batch
        for block in blocks
        for batch in block.to_batches(_CELLS_PER_BLOCK)
        if len(batch)
    )
    for cells in map(pa.table, cell_batches):
        centres = to_matrix(cells["centre"])
        for start in range(0, len(queries), QUERY_BLOCK_SIZE):
            query_block = queries.slice(start, QUERY_BLOCK_SIZE)
            block_bounds = cost_bounds[start : start + QUERY_BLOCK_SIZE]
            min_cells, min_rows = (
                query_block[name].to_numpy()[:, None] for name in ("least", "enough")
            )
            costs = cell_probe_costs(to_matrix(query_block["vector"]), centres, metric)
            row_counts = np.broadcast_to(cells["members"].to_numpy(), costs.shape)
            row_counts = reduce(
                np.multiply,
                (estimator(query_block, cells) for estimator in estimates),
                row_counts,
            )
            order = np.argsort(costs, axis=1)
            costs = np.take_along_axis(costs, order, 1)
            row_counts = np.ceil(np.take_along_axis(row_counts, order, 1)).astype(
                np.int64
            )
            satisfied = ((row_counts > 0).cumsum(axis=1) >= min_cells) & (
                row_counts.cumsum(axis=1) >= min_rows
            )
            np.minimum(
                block_bounds,
                np.where(satisfied, costs, np.inf).min(axis=1),
                out=block_bounds,
            )
            query_idx, rank_idx = np.nonzero(
                (row_counts > 0) & (costs <= block_bounds[:, None])
            )
            probes = query_block.select(["query_id", "least", "enough"]).take(query_idx)
            probes = probes.append_column(
                "cell", cells["cell"].take(order[query_idx, rank_idx])
            )
            probes = probes.append_column("cost", pa.array(costs[query_idx, rank_idx]))
            yield probes.append_column(
                "rows", pa.array(row_counts[query_idx, rank_idx])
            )
