"""Top-k inner product search over posting lists that are sharded by document.

Only the lists for the queried values are read, and each shard is ranked by one task, so no full
list is collected and nothing is shuffled by document. A few seed shards are ranked first. Each
query's ``k``-th score there becomes its pruning threshold for the rest: shards whose upper bound
is below it are skipped, as are such blocks within the remaining shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    rank,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from vicinal.kernels.block_max import WeightFn, rank_shard
from vicinal.kernels.masks import MaskFn
from vicinal.kernels.measures import SCORE_STEP
from vicinal.operators.postings import with_stored_columns
from vicinal.operators.value_sets import MIN_BITMAP_MEMBERS
from vicinal.plans.blocks import task_count
from vicinal.plans.joins import broadcast_if_small, lookup, lookup_join
from vicinal.plans.numbering import NUMBER_SQL, POSITION_SQL, SHARD_SQL
from vicinal.plans.ranking import top_per_key
from vicinal.plans.scratch import materialize
from vicinal.plans.sizing import TILE_QUERIES, fits_broadcast
from vicinal.schema import KEY

_RANKED_SCHEMA = """k int, shard long, positions array<long>, scores array<double>,
    postings long, scored long"""


@dataclass(frozen=True)
class ShardedPostingLists:
    """The posting lists that a batch needs, and the filters on which documents it may return.

    :param lists: ``(value, shard, entries, highest, lowest)``. Each entry holds a ``position`` and
        the inputs from which ``weigh`` computes its weight. The last two columns bound the weights.
    :param removed: the ``_number`` of documents that still have postings but are no longer live.
    :param eligible: for filtered searches, a function that returns the live documents near the
        given ``(shard, positions)`` that pass the shared filter, with their ``_number`` and the
        columns that ``masks`` compare.
    """

    lists: DataFrame
    weigh: WeightFn
    removed: DataFrame
    masks: Mapping[str, MaskFn]
    eligible: Callable[[DataFrame], DataFrame] | None = None

    def top_k(self, queries: DataFrame, keys: DataFrame, largest_k: int) -> DataFrame:
        """Return ``(query_id, rank, pk, score)``, reading ``keys (pk, _number)`` for top hits only."""
        hits = self.rank_shards(queries).selectExpr(
            "query_id",
            "k",
            "shard",
            "inline(arrays_zip(positions, scores)) AS (position, score)",
        )
        score_rank = rank().over(Window.partitionBy("query_id").orderBy(desc("score")))
        candidates = hits.withColumn("place", score_rank).where(
            f"place <= {largest_k} AND place <= k"
        )
        with_keys = with_stored_columns(
            candidates.selectExpr("query_id", "k", "score", NUMBER_SQL), keys, KEY
        )
        top_hits = top_per_key(with_keys, ["query_id"], [desc("score"), KEY], col("k"))
        return top_hits.select("query_id", "rank", KEY, "score")

    def scored_share(self, queries: DataFrame) -> float | None:
        """Return the fraction of the queries' postings that are scored during ranking."""
        sizes = self.lists.select("value", "shard", size("entries").alias("postings"))
        total_df = lookup_join(
            sizes, _explode_query_terms(queries), "value", "shard"
        ).agg(F.sum("postings"))
        scored_df = self.rank_shards(queries).agg(zeroifnull(F.sum("scored")))
        return scored_df.first()[0] / total if (total := total_df.first()[0]) else None

    def rank_shards(self, queries: DataFrame) -> DataFrame:
        """Return the top hits of each unpruned shard for queries ``(query_id, k, vector, ...)``."""
        queries = materialize(queries)
        num_bands = queries.count() // TILE_QUERIES.of(queries.sparkSession) + 1
        queries = queries.withColumn("band", pmod(xxhash64("query_id"), num_bands))
        term_matches = lookup_join(
            self.lists.drop("entries"), _explode_query_terms(queries), "value", "shard"
        )
        upper_bound = expr("sum(greatest(0, asked * highest, asked * lowest)) AS bound")
        shard_bounds = materialize(
            term_matches.groupBy("query_id", "shard").agg(upper_bound)
        )
        shards = shard_bounds.select("shard").distinct()
        num_shards = shards.count()
        seed_shards = shards.orderBy("shard").limit(math.ceil(math.sqrt(num_shards)))
        is_seed_shard = col("shard") <= (
            seed_shards.agg(F.max("shard")).first()[0] or 0
        )

        def rank_subset(shard_filter: Column, query_df: DataFrame) -> DataFrame:
            query_shards = lookup_join(
                shard_bounds.where(shard_filter), query_df, "query_id", "shard"
            )
            candidates = query_shards.where(
                f"bound * (1 + 1e-9) + {SCORE_STEP} >= floor"
            ).drop("bound")
            subset = replace(self, lists=self.lists.where(shard_filter))
            return subset._rank_tiles(candidates, num_shards * num_bands)

        seed_hits = rank_subset(
            is_seed_shard, queries.withColumn("floor", lit(-math.inf))
        )
        if num_shards <= 2:
            return seed_hits
        seed_hits = materialize(seed_hits)
        scores = seed_hits.select("query_id", "k", explode("scores").alias("floor"))
        kth_scores = top_per_key(scores, ["query_id"], [desc("floor")], col("k")).where(
            "rank = k"
        )
        with_thresholds = queries.join(
            kth_scores.select("query_id", "floor"), "query_id", "left"
        )
        query_df = materialize(with_thresholds.fillna({"floor": -math.inf}))
        return seed_hits.union(rank_subset(~is_seed_shard, query_df))

    def _rank_tiles(self, query_shards: DataFrame, num_tiles: int) -> DataFrame:
        """Cogroup queries with their posting lists by ``(shard, band)`` and rank each group."""
        tile_cols = ["shard", "band"]
        weight_fn = self.weigh
        masks = self.masks
        query_terms = query_shards.select(
            *tile_cols, explode("vector.key").alias("value")
        )
        tile_terms = materialize(query_terms.distinct())
        tiles = tile_terms.select(tile_cols).distinct()
        lists = self.lists.select("value", "shard", "entries")
        if fits_broadcast(tile_terms):
            tiles = broadcast(tiles)
            lists = lists.join(broadcast(tile_terms), ["value", "shard"])
        else:
            # Two coarser joins with small tables avoid a second shuffle of the posting lists.
            tiles = broadcast_if_small(materialize(tiles))
            join_bands = lookup(
                materialize(tile_terms.drop("shard").distinct()), "value"
            )
            lists = join_bands(lists, "shard").join(tiles, tile_cols, "left_semi")
        # Plain arrays take a quarter of the bytes of an array of structs in a shuffle.
        detail_cols = lists.select(inline("entries")).drop("position").columns
        detail_arrays = struct(
            *(col("entries")[name].alias(name) for name in detail_cols)
        )
        lists = lists.withColumns(
            {"positions": col("entries.position"), "details": detail_arrays}
        )
        doc_filters = self._admission(lists).join(tiles, "shard")
        shard_data = lists.drop("entries").unionByName(
            doc_filters, allowMissingColumns=True
        )

        ranked_schema = StructType.fromDDL(_RANKED_SCHEMA)
        schema = StructType(
            [query_shards.schema["query_id"], *ranked_schema]
        ).toNullable()
        arrow_schema = to_arrow_schema(schema)

        def rank_tile(queries: pa.Table, tile_data: pa.Table) -> pa.Table:
            if not (len(queries) and len(tile_data)):
                return arrow_schema.empty_table()
            return rank_shard(queries, tile_data, weight_fn, masks).cast(arrow_schema)

        num_partitions = task_count(query_shards.sparkSession, num_tiles)
        # Both sides derive from query_shards, so rename one side's grouping keys to disambiguate.
        shard_data = shard_data.withColumnsRenamed({"shard": "_shard", "band": "_band"})
        by_tile = shard_data.repartition(num_partitions, "_shard", "_band").groupBy(
            "_shard", "_band"
        )
        cogrouped = (
            query_shards.repartition(num_partitions, *tile_cols)
            .groupBy(*tile_cols)
            .cogroup(by_tile)
        )
        return cogrouped.applyInArrow(rank_tile, schema)

    def _admission(self, lists: DataFrame) -> DataFrame:
        """Return one row per shard, listing its ``removed`` or its ``eligible`` documents."""
        if self.eligible is None:
            documents = self.removed
            agg_sql = f"collect_list({POSITION_SQL}) AS removed"
        else:
            struct_fields = ", ".join([f"{POSITION_SQL} AS position", *self.masks])
            sparse_positions = when(
                size("positions") < MIN_BITMAP_MEMBERS, col("positions")
            )
            documents = self.eligible(
                lists.select("shard", sparse_positions.alias("positions"))
            )
            agg_sql = f"collect_list(struct({struct_fields})) AS eligible"
        return documents.groupBy(expr(f"{SHARD_SQL} AS shard")).agg(expr(agg_sql))


def _explode_query_terms(queries: DataFrame) -> DataFrame:
    entries = queries.select("query_id", inline("vector"))
    return entries.selectExpr("query_id", "double(value) AS asked", "key AS value")
