"""Set operations on posting lists of document numbers.

A *sets* DataFrame has one row ``(value, shard, members, positions, bitmap)`` per value and shard.
As in Roaring bitmaps (Chambi et al., 2016), small sets are stored as position arrays and large ones
as bitmaps, so the most frequent value costs one bit per document and no row exceeds 4 KiB.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    bitmap_construct_agg,
    bitmap_or_agg,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    min_by,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from vicinal.kernels.value_sets import SetTable, intersect_sets
from vicinal.plans.joins import broadcast_if_small, lookup, lookup_join
from vicinal.plans.numbering import (
    NUMBER,
    NUMBER_SQL,
    POSITION_SQL,
    SHARD_SIZE,
    SHARD_SQL,
)
from vicinal.plans.scratch import materialize
from vicinal.plans.seeking import seek_spans
from vicinal.plans.sizing import collect_if_small

# Sets with at least this many members in a shard are stored as bitmaps.
MIN_BITMAP_MEMBERS = 256

_SET_BYTES = 128


def sets_from_postings(postings: DataFrame) -> DataFrame:
    """Build sets from distinct ``(value, _number)`` postings."""
    by_shard = postings.groupBy("value", expr(f"{SHARD_SQL} AS shard"))
    return sets_from_lists(
        by_shard.agg(expr(f"collect_list({POSITION_SQL}) AS positions"))
    )


def sets_from_lists(position_lists: DataFrame) -> DataFrame:
    """Build sets from ``(value, shard, positions)`` rows."""
    is_small = size("positions") < MIN_BITMAP_MEMBERS
    array_sets = position_lists.where(is_small).selectExpr(
        "value",
        "shard",
        "size(positions) AS members",
        "positions",
        "binary(NULL) AS bitmap",
    )
    bitmap_sets = (
        position_lists.where(~is_small)
        .select("value", "shard", explode("positions").alias("position"))
        .groupBy("value", "shard")
        .agg(count("*").cast("int"), lit(None), bitmap_construct_agg("position"))
    )
    return array_sets.union(bitmap_sets)


def set_sizes(sets: DataFrame) -> DataFrame:
    """Return ``(value, members)``: the cardinality of each set across all shards."""
    return sets.groupBy("value").agg(F.sum("members").alias("members"))


def explode_members(sets: DataFrame) -> DataFrame:
    """Explode each set into one row per member, replacing the set columns with ``_number``."""
    single_set = array(struct("positions", "bitmap"))
    other_columns = sets.drop("shard", "members", "positions", "bitmap").columns
    return sets.withColumn("position", _explode_intersection(single_set)).selectExpr(
        *other_columns, NUMBER_SQL
    )


def near_members(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Prune rows stored in ``_number`` order by skipping pages that contain no set member.

    A set without ``positions`` keeps its entire ``shard``.
    """
    shard_start_sql = f"shard * {SHARD_SIZE}"
    spans = sets.select(
        "shard", explode_outer("positions").alias("position")
    ).selectExpr(
        f"{shard_start_sql} + coalesce(position, 0) AS low",
        f"{shard_start_sql} + coalesce(position, {SHARD_SIZE - 1}) AS high",
    )
    return seek_spans(rows, spans)


def union_sets(sets: DataFrame) -> DataFrame:
    """Return the union of all sets as ``(shard, bitmap)``."""
    positions_by_shard = sets.select(
        "shard", explode("positions").alias("position")
    ).groupBy("shard")
    bitmap_sets = sets.select("shard", "bitmap").dropna()
    bitmaps = bitmap_sets.union(
        positions_by_shard.agg(bitmap_construct_agg("position"))
    )
    return bitmaps.groupBy("shard").agg(bitmap_or_agg("bitmap").alias("bitmap"))


def build_bitmaps(rows: DataFrame) -> DataFrame:
    """Aggregate ``_number`` into ``(shard, bitmap)``; each task shuffles one bit per row."""
    bitmap = bitmap_construct_agg(expr(POSITION_SQL)).alias("bitmap")
    return rows.groupBy(expr(f"{SHARD_SQL} AS shard")).agg(bitmap)


def with_membership_flag(
    rows: DataFrame, bitmaps: DataFrame, output_column: str
) -> DataFrame:
    """Add a column indicating whether each row's ``_number`` is set in ``bitmaps (shard, bitmap)``."""
    # Convert to 64-bit words: a join copies a binary value for each row but reads arrays in place.
    hex_words_sql = "regexp_extract_all(hex(bitmap), '.{16}', 0)"
    words_sql = f"transform({hex_words_sql}, word -> bigint(conv(word, 16, -10)))"
    shard_words = bitmaps.selectExpr("shard AS _shard", f"{words_sql} AS _words")
    joined = rows.join(
        broadcast_if_small(shard_words), expr(f"{SHARD_SQL} = _shard"), "left"
    )
    # Words are big-endian, so XOR with 56 to reverse the byte order of the bit index.
    bit_sql = f"bit_get(_words[int({POSITION_SQL} div 64)], int({NUMBER} % 64) ^ 56)"
    return joined.withColumn(output_column, expr(f"{bit_sql} <=> 1")).drop(
        "_shard", "_words"
    )


def build_value_lookup(
    sets: DataFrame, output_column: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds the list of values whose sets contain each row's ``_number``.

    The size of ``sets`` is checked eagerly. If small, it is broadcast to avoid shuffling the rows;
    otherwise both sides are cogrouped by shard.
    """
    output_type = ArrayType(sets.schema["value"].dataType)
    collected_sets = collect_if_small(sets, _SET_BYTES)

    def cogroup_by_shard(rows: DataFrame) -> DataFrame:
        schema = StructType([*rows.schema]).add(output_column, output_type).toNullable()
        arrow_schema = to_arrow_schema(schema)

        def append_values(shard_rows: pa.Table, shard_sets: pa.Table) -> pa.Table:
            values = SetTable(shard_sets).held(shard_rows[NUMBER].to_numpy())
            return (
                shard_rows.drop_columns("_shard")
                .append_column(output_column, values)
                .cast(arrow_schema)
            )

        rows_by_shard = rows.withColumn("_shard", expr(SHARD_SQL)).groupBy("_shard")
        return rows_by_shard.cogroup(sets.groupBy("shard")).applyInArrow(
            append_values, schema
        )

    if collected_sets is None:
        return cogroup_by_shard
    broadcast_sets = sets.sparkSession.sparkContext.broadcast(collected_sets)

    @arrow_udf(output_type)
    def lookup_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = SetTable(broadcast_sets.value)
        return (table.held(doc_numbers.to_numpy()) for doc_numbers in batches)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    lookup_udf = lookup_values.asNondeterministic()
    return lambda rows: rows.withColumn(output_column, lookup_udf(NUMBER))


def count_shared_values(
    rows: DataFrame, sets: DataFrame, query_values: DataFrame
) -> DataFrame:
    """Join rows to the queries in ``query_values (query_id, values)`` that share a value with them.

    Each pair's ``shared_count`` is computed from a single joined row, which avoids an aggregation.
    """
    rows_with_values = build_value_lookup(sets, "_held")(near_members(rows, sets))
    exploded_values = query_values.select("*", explode("values").alias("value"))
    joined = lookup_join(
        rows_with_values.withColumn("value", explode("_held")),
        exploded_values,
        "value",
        NUMBER,
    )
    with_shared_values = joined.withColumn(
        "_shared", array_intersect("_held", "values")
    )
    deduplicated = with_shared_values.where("value = _shared[0]")
    return deduplicated.select(
        "query_id", *rows.columns, size("_shared").alias("shared_count")
    )


def collect_sets_by_rarest_value(sets: DataFrame, query_values: DataFrame) -> DataFrame:
    """Join each query in ``query_values (query_id, values)`` to the sets for its values.

    Only shards containing the query's rarest value are included. Queries with a value that appears
    in no document are dropped.
    """
    exploded_values = query_values.selectExpr(
        "query_id", "size(values) AS required", "explode(values) AS value"
    )
    with_sizes = lookup_join(
        exploded_values, materialize(set_sizes(sets)), "value", "query_id"
    )
    query_plans = with_sizes.groupBy("query_id", "required").agg(
        min_by("value", "members").alias("value"), collect_list("value").alias("values")
    )
    satisfiable_queries = materialize(query_plans.where("size(values) = required"))
    candidate_shards = lookup(satisfiable_queries, "value")(
        sets.select("value", "shard"), "shard"
    )
    set_keys = candidate_shards.select(
        "query_id", "required", "shard", explode("values").alias("value")
    )
    return sets.join(broadcast_if_small(materialize(set_keys)), ["value", "shard"])


def match_all_values(sets: DataFrame, query_values: DataFrame) -> DataFrame:
    """Return ``(query_id, _number)`` for documents containing all of a query's distinct ``values``.

    Within each shard, sets are intersected from smallest to largest.
    """
    sorted_sets = sort_array(collect_list(struct("members", "positions", "bitmap")))
    by_shard = collect_sets_by_rarest_value(sets, query_values).groupBy(
        "query_id", "required", "shard"
    )
    complete_shards = by_shard.agg(sorted_sets.alias("sets")).where(
        "size(sets) = required"
    )
    matches = complete_shards.withColumn("position", _explode_intersection(col("sets")))
    return matches.selectExpr("query_id", NUMBER_SQL)


def _explode_intersection(sets: Column) -> Column:
    @arrow_udf("array<smallint>")
    def intersect(set_groups: pa.Array) -> pa.Array:
        return intersect_sets(set_groups)

    return explode(intersect(sets))
