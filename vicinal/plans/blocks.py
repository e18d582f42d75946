"""Block nested-loop joins of queries and documents that never materialize individual pairs.

A *reducer* takes a block of queries and a stream of document blocks and yields partial results,
such as the top matches per query. Each query-document pair is processed in exactly one call.

If the queries have an array column ``groups``, each query is compared only with documents whose
``group`` is in that array, for example its publisher or the index cells it probes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from vicinal.plans.joins import supports_in_list, in_list_sql, lookup
from vicinal.plans.scratch import empty_frame, materialize
from vicinal.plans.sizing import (
    MEBIBYTE,
    PUSHED_VALUES,
    ROW_GROUP_BYTES,
    TILE_COPIES,
    TILE_DOCUMENTS,
    TILE_QUERIES,
    num_cores,
    estimated_bytes,
    spread,
)

Reducer = Callable[[pa.Table, Iterable[pa.Table]], Iterator[pa.Table]]

_TILE_COLUMNS = ("_grid", "_row", "_column")
_TILE_SIDE_BYTES = 64 * MEBIBYTE
_TILES_PER_TASK = 64
_MIN_TILE_QUERIES = 512
# Grids below the first fill ratio are packed into shared tiles, which target the second ratio.
_TINY_GRID_FILL_RATIO = 1 / 64
_SHARED_TILE_FILL_RATIO = 1 / 4
# With at least this many queries, scoring a document costs much more than reading it.
_LARGE_BATCH_THRESHOLD = 1024
# Maximum average replication factor for the tile shuffle of a large join.
_COPIES_PER_ROW = 3
# Reading this many rows from a packed block costs about as much as shuffling one.
_READS_PER_COPY = 64
_MIN_SLICES = 4
# Reducer memory per group listed by a query, and per requested result.
_GROUP_BYTES = 16
_RESULT_BYTES = 32


class ReducerOutput(NamedTuple):
    """The reducers' output rows and the approximate maximum number of reducer calls per query.

    :param by_group: whether ``calls_per_query`` applies to each of a query's groups separately.
    """

    rows: DataFrame
    calls_per_query: int
    by_group: bool = False


class _GridLayout(NamedTuple):
    """Grid shapes, estimated tile and replicated row counts, and the maximum column count."""

    shapes: DataFrame
    tiles: int
    copies: int
    widest: int


def broadcast_blocks(
    documents: DataFrame, queries: pa.Table, reducer: Reducer, schema: StructType
) -> ReducerOutput:
    """Broadcast size-checked ``queries`` and run the reducer on each document partition."""
    spark = documents.sparkSession
    if queries.num_rows == 0:
        return ReducerOutput(empty_frame(spark, schema), 0)
    if "groups" in queries.column_names:
        groups = pc.unique(pc.list_flatten(queries["groups"])).drop_null().to_pylist()
        if len(groups) <= PUSHED_VALUES.of(spark) and supports_in_list(groups):
            documents = documents.where(in_list_sql("group", groups))
    broadcast_queries = spark.sparkContext.broadcast(queries)
    arrow_schema = to_arrow_schema(schema)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in reducer(broadcast_queries.value, map(pa.table, batches)):
            yield from result.cast(arrow_schema).to_batches()

    if queries.num_rows >= _LARGE_BATCH_THRESHOLD:
        documents = spread(documents, MEBIBYTE)
    num_tasks = estimated_bytes(documents) // ROW_GROUP_BYTES + 1
    return ReducerOutput(documents.mapInArrow(reduce_partition, schema), num_tasks)


def shuffle_blocks(
    documents: DataFrame,
    queries: DataFrame,
    reducer: Reducer,
    schema: StructType,
    row_bytes: int,
    groups_per_tile: int = 1,
) -> ReducerOutput:
    """Shuffle both inputs into tiles of bounded size and run the reducer on each tile.

    Both inputs are read several times. A group with many documents or queries is split into a
    grid of tiles, so neither side is ever fully loaded into memory, regardless of skew. Tiny
    groups share a tile. If queries tend to request adjacent group IDs, ``groups_per_tile`` of
    those can share a grid and a single copy of the query.

    Each row is replicated to every tile it belongs to, so replication grows with the size of the
    other side. If that would be too costly, each row is instead shuffled once into a materialized
    block, and tasks read the blocks they need.
    """
    spark = documents.sparkSession
    width = min(max(1, _TILE_SIDE_BYTES // row_bytes), TILE_DOCUMENTS.of(spark))
    height = min(width, TILE_QUERIES.of(spark) * groups_per_tile)
    has_groups = "groups" in queries.columns
    grid_dfs = _assign_grids(documents, queries, groups_per_tile)
    shapes, num_tiles, num_copies, max_columns = _compute_grid_layout(
        *grid_dfs, height, width
    )
    if num_copies > TILE_COPIES.of(spark):
        n_docs, (n_queries, query_bytes) = documents.count(), _estimate_query_load(
            queries, row_bytes
        )
        block_height = max(1, min(height, _TILE_SIDE_BYTES // query_bytes))
        num_reads = math.ceil(n_queries / block_height) * n_docs
        if (
            num_copies > _COPIES_PER_ROW * (n_queries + n_docs)
            and num_reads <= _READS_PER_COPY * num_copies
        ):
            documents = _pack_arrow_blocks(documents, "pk", n_docs, width)
            queries = _pack_arrow_blocks(queries, "query_id", n_queries, block_height)
            return _stream_blocks(
                documents, queries, math.ceil(n_queries / block_height), reducer, schema
            )
    documents, queries = grid_dfs
    add_shape = lookup(shapes, "_grid") if has_groups else _constant_shape_adder(shapes)

    def group_by_tile(
        df: DataFrame, id_col: str, hash_axis: str, copy_axis: str
    ) -> GroupedData:
        """Hash each row to one block on ``hash_axis`` and replicate it along ``copy_axis``."""
        return (
            add_shape(df, id_col)
            .withColumn(hash_axis, expr(f"pmod(xxhash64({id_col}), {hash_axis}s)"))
            .withColumn(copy_axis, expr(f"explode(sequence(0L, {copy_axis}s - 1))"))
            .withColumn("_grid", expr("if(_shared IS NULL, _grid, NULL)"))
            .withColumn("_row", coalesce("_shared", "_row"))
            .drop("_rows", "_columns", "_shared")
            .repartition(task_count(spark, num_tiles), *_TILE_COLUMNS)
            .groupBy(*_TILE_COLUMNS)
        )

    arrow_schema = to_arrow_schema(schema)

    def reduce_tile(query_block: pa.Table, doc_block: pa.Table) -> pa.Table:
        results = (
            reducer(query_block, [doc_block])
            if query_block.num_rows and doc_block.num_rows
            else ()
        )
        tables = [result.cast(arrow_schema) for result in results]
        return pa.concat_tables(tables) if tables else arrow_schema.empty_table()

    query_tiles = group_by_tile(queries, "query_id", "_row", "_column")
    document_tiles = group_by_tile(documents, "pk", "_column", "_row")
    results_df = query_tiles.cogroup(document_tiles).applyInArrow(reduce_tile, schema)
    return ReducerOutput(results_df, max_columns, has_groups)


def task_count(spark: SparkSession, num_tiles: int) -> int:
    """Return the task count for small, compute-heavy tiles that Spark would otherwise coalesce."""
    return max(
        2, min(2 * num_tiles, 4 * num_cores(spark)), num_tiles // _TILES_PER_TASK
    )


def choose_groups_per_tile(spark: SparkSession, num_rows: int, num_groups: int) -> int:
    """Return how many document groups to combine per tile to amortize the per-tile overhead."""
    tile_rows = min(TILE_DOCUMENTS.of(spark) / 2, num_rows / num_cores(spark))
    return max(1, round(tile_rows * num_groups / max(1, num_rows)))


def _estimate_query_load(queries: DataFrame, row_bytes: int) -> tuple[int, int]:
    """Return the query count and the estimated reducer memory per query, in bytes."""
    groups_sql = (
        "zeroifnull(array_size(groups))" if "groups" in queries.columns else "0"
    )
    k_sql = "k" if "k" in queries.columns else "0"
    bytes_sql = f"zeroifnull(ceil(avg({_GROUP_BYTES}L * {groups_sql} + {_RESULT_BYTES}L * {k_sql})))"
    return tuple(queries.selectExpr("count(*)", f"{row_bytes} + {bytes_sql}").first())


def _pack_arrow_blocks(
    df: DataFrame, id_col: str, num_rows: int, block_rows: int
) -> DataFrame:
    """Materialize rows as Arrow blocks ``(number, block, groups)``, about one per partition.

    Rows are clustered by their first group, so many block pairs share no group and can be skipped.
    """
    num_blocks = math.ceil(num_rows / block_rows)
    id_hash = xxhash64(id_col)
    group_col = "groups" if id_col == "query_id" else "group"
    has_groups = group_col in df.columns
    schema = StructType().add("block", "binary")
    if has_groups:
        first_group = get(group_col, 0) if group_col == "groups" else col(group_col)
        schema.add("groups", ArrayType(df.select(first_group).schema[0].dataType))
        partitioned_df = df.repartitionByRange(num_blocks, first_group, id_hash)
    else:
        partitioned_df = df.repartition(num_blocks, id_hash)

    def serialize_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        columns = {"block": pa.array([sink.getvalue().to_pybytes()])}
        if has_groups:
            groups = pc.unique(
                pc.list_flatten(table[group_col])
                if group_col == "groups"
                else table[group_col]
            )
            columns["groups"] = pa.ListArray.from_arrays([0, len(groups)], groups)
        return pa.record_batch(columns)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            if sum(map(len, buffer)) >= 2 * block_rows:
                yield serialize_block(buffer)
                buffer = []
            buffer.append(batch)
        if buffer:
            yield serialize_block(buffer)

    blocks_df = partitioned_df.mapInArrow(pack_partition, schema)
    return materialize(blocks_df.withColumn("number", monotonically_increasing_id()))


def _stream_blocks(
    documents: DataFrame,
    queries: DataFrame,
    num_blocks: int,
    reducer: Reducer,
    schema: StructType,
) -> ReducerOutput:
    """Stream a slice of the documents against one of the ``num_blocks`` query blocks per task.

    The slice count is independent of the document count, which bounds partial results per query.
    """
    num_slices = max(
        _MIN_SLICES, math.ceil(4 * num_cores(queries.sparkSession) / num_blocks)
    )
    # This join needs no shuffle: it streams the left side and buffers one right-side partition.
    doc_blocks_df = (
        documents.coalesce(num_slices).hint("shuffle_replicate_nl").alias("stored")
    )
    pairs_df = doc_blocks_df.crossJoin(queries.alias("asked"))
    if "groups" in queries.columns:
        pairs_df = pairs_df.where("arrays_overlap(stored.groups, asked.groups)")
    arrow_schema = to_arrow_schema(schema)

    def deserialize(block: pa.BinaryScalar) -> pa.Table:
        return pa.ipc.open_stream(block.as_py()).read_all()

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for _, block_pairs in groupby(rows, key=lambda row: row[0].as_py()):
            _, query_block, first_doc_block = next(block_pairs)
            doc_blocks = chain([first_doc_block], (block for *_, block in block_pairs))
            for result in reducer(
                deserialize(query_block), map(deserialize, doc_blocks)
            ):
                yield from result.cast(arrow_schema).to_batches()

    input_df = pairs_df.selectExpr(
        "asked.number", "asked.block AS queries", "stored.block AS documents"
    )
    return ReducerOutput(input_df.mapInArrow(reduce_partition, schema), num_slices)


def _assign_grids(
    documents: DataFrame, queries: DataFrame, groups_per_tile: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``_grid`` to both inputs, exploding each query into one row per grid it searches."""
    if "groups" not in queries.columns:
        return documents.withColumn("_grid", lit(0)), queries.withColumn(
            "_grid", lit(0)
        )
    grid_sql = "group"
    query_grids_sql = "groups"
    grid_groups_sql = "array(_grid)"
    if groups_per_tile > 1:
        grid_sql = f"group div {groups_per_tile}"
        query_grids_sql = f"array_distinct(transform(groups, group -> {grid_sql}))"
        grid_groups_sql = f"filter(groups, group -> {grid_sql} = _grid)"
    exploded_df = queries.withColumn("_grid", expr(f"explode({query_grids_sql})"))
    exploded_df = exploded_df.withColumn("groups", expr(grid_groups_sql))
    return documents.withColumn("_grid", expr(grid_sql)), exploded_df


def _compute_grid_layout(
    documents: DataFrame, queries: DataFrame, height: int, width: int
) -> _GridLayout:
    """Compute the tile layout of every grid that contains both queries and documents.

    Each grid has ``_rows`` query blocks and ``_columns`` document blocks. Tiny grids also get
    the ID of a shared tile in ``_shared``.
    """
    union_df = queries.selectExpr("_grid", "true AS asks").union(
        documents.selectExpr("_grid", "false AS asks")
    )
    count_exprs = "count_if(asks) AS asked", "count_if(NOT asks) AS stored"
    grids_df = materialize(
        union_df.groupBy("_grid")
        .agg(*map(expr, count_exprs))
        .where("_grid IS NOT NULL AND asked > 0 AND stored > 0")
        .withColumn("_columns", expr(f"ceil(stored / {width})"))
        .withColumn("fill", expr(f"greatest(asked / {height}, stored / {width})"))
    )
    is_tiny = f"fill < {_TINY_GRID_FILL_RATIO}"
    dedicated_tiles, shared_tiles, num_copies, max_columns = grids_df.selectExpr(
        f"zeroifnull(sum(ceil(asked / {height}) * _columns) FILTER (WHERE NOT {is_tiny}))",
        f"zeroifnull(ceil(sum(fill) FILTER (WHERE {is_tiny}) / {_SHARED_TILE_FILL_RATIO}))",
        f"zeroifnull(sum(asked * _columns + stored * ceil(asked / {height})))",
        "zeroifnull(max(_columns))",
    ).first()
    # If there are too few tiles to balance across cores, reduce their height, down to a minimum.
    target_splits = (
        3 * num_cores(grids_df.sparkSession) // max(1, dedicated_tiles + shared_tiles)
    )
    num_splits = max(1, min(target_splits, height // _MIN_TILE_QUERIES))
    shapes = grids_df.selectExpr(
        "_grid",
        f"ceil(asked / {height // num_splits}) AS _rows",
        "_columns",
        f"if({is_tiny} AND _rows = 1, pmod(xxhash64(_grid), {max(1, shared_tiles)}), NULL) AS _shared",
    )
    return _GridLayout(
        shapes, dedicated_tiles * num_splits + shared_tiles, num_copies, max_columns
    )


def _constant_shape_adder(shapes: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that adds the only grid's shape as literal columns, avoiding a join."""
    num_rows, num_columns = shapes.select("_rows", "_columns").first() or (1, 1)
    literals = f"{num_rows}L AS _rows", f"{num_columns}L AS _columns", "NULL AS _shared"
    return lambda df, _: df.selectExpr("*", *literals)
