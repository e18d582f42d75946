"""Build an HNSW-style layered proximity graph (Malkov and Yashunin, 2018) as an edge table."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from vicinal.functions.checks import searchable
from vicinal.operators.approximate_join import JoinEffort, neighbour_links
from vicinal.operators.batch import QueryBatch
from vicinal.operators.knn import rescore
from vicinal.plans.concurrency import run_concurrently
from vicinal.plans.joins import prepare_semi_join_keys
from vicinal.plans.ordering import with_previous_value
from vicinal.plans.ranking import top_per_key
from vicinal.plans.scratch import materialize
from vicinal.plans.sizing import MEBIBYTE, spread
from vicinal.schema import KEY, Field

_NODES_PER_TASK = 32_768


def build_layered_graph(
    documents: DataFrame, field: Field, m: int, ef_construction: int
) -> DataFrame:
    """Build one graph over all documents for external serving.

    Layer 0 contains every document, and each higher layer samples one in ``m`` nodes from the
    layer below. On each of its layers, a node selects the ``m`` nearest of at least
    ``ef_construction`` candidates. Links are added in both directions, then pruned to each node's
    nearest ``2 * m`` on layer 0 and ``m`` on higher layers. Every node has an incoming link on
    layer 0, including outliers and heavily duplicated vectors.

    Returns ``(layer, pk, neighbour_pk, score)``.
    """
    uniform_sql = f"(pmod(xxhash64('level', {KEY}), {2**52}) + 1) / {2**52}"
    level = expr(f"int(-log({m}, {uniform_sql}))")
    # Materialize each layer first, because building its links reads it many times.
    valid_docs = documents.where(searchable(field)).select(KEY, field.name)
    nodes = materialize(spread(valid_docs, MEBIBYTE))
    level_counts = dict(nodes.groupBy(level).count().collect())
    max_level = max(level_counts, default=0)

    def get_layer_nodes(layer: int) -> DataFrame:
        if not layer:
            return nodes
        num_nodes = sum(
            count for node_level, count in level_counts.items() if node_level >= layer
        )
        num_partitions = math.ceil(num_nodes / _NODES_PER_TASK)
        return materialize(nodes.where(level >= layer).repartition(num_partitions, KEY))

    def build_layer(layer: int) -> DataFrame:
        effort = JoinEffort(least_rows=ef_construction)
        knn_links = materialize(
            neighbour_links(get_layer_nodes(layer), field, m, effort)
        )
        symmetric_sql = f"stack(2, {KEY}, neighbour_pk, neighbour_pk, {KEY}) AS ({KEY}, neighbour_pk)"
        links = _deduplicate_and_prune_links(
            knn_links.selectExpr(symmetric_sql, "score"), m if layer else 2 * m
        )
        if not layer:
            links = _connect_unreachable_nodes(
                materialize(links), knn_links, nodes, field, 2 * m
            )
        return links.select(lit(layer).alias("layer"), KEY, "neighbour_pk", "score")

    return reduce(
        DataFrame.union,
        run_concurrently(documents.sparkSession, build_layer, range(max_level + 1)),
    )


def _deduplicate_and_prune_links(links: DataFrame, max_degree: int) -> DataFrame:
    """Deduplicate links and keep each node's ``max_degree`` nearest neighbours, with ``rank``.

    Each link may appear at most twice in the input. The first top-k pass limits the links of hub
    nodes, and later steps reuse its partitioning by node.
    """
    order_by = ["score", "neighbour_pk"]
    candidates = top_per_key(links, [KEY], order_by, 2 * max_degree)
    deduplicated = candidates.groupBy(KEY, "neighbour_pk").agg(
        F.min("score").alias("score")
    )
    return top_per_key(deduplicated, [KEY], order_by, max_degree)


def _connect_unreachable_nodes(
    links: DataFrame,
    knn_links: DataFrame,
    nodes: DataFrame,
    field: Field,
    max_degree: int,
) -> DataFrame:
    """Link nodes without a guaranteed incoming link into chains from their nearest neighbour.

    A node starts at most one chain and belongs to at most one, so only its last two links can be
    evicted.
    """
    reachable = links.where(col("rank") <= max_degree - 2).select(
        col("neighbour_pk").alias(KEY)
    )
    unreachable = knn_links.where("rank = 1").join(
        reachable.distinct(), KEY, "left_anti"
    )
    chains = materialize(
        unreachable.select(KEY, "neighbour_pk", xxhash64(KEY).alias("place"))
    )
    heads = chains.select("neighbour_pk", col("neighbour_pk").alias(KEY)).distinct()
    chain_links = with_previous_value(
        chains, "neighbour_pk", "place", KEY, heads, "_source"
    )
    source_batch = QueryBatch(nodes.withColumnRenamed(KEY, "_source"), "_source", k=2)
    new_links = rescore(chain_links, nodes, field, source_batch).selectExpr(
        f"_source AS {KEY}", f"{KEY} AS neighbour_pk", "score", "0 AS rank"
    )
    # Re-rank links only for the nodes that gain one.
    new_links = materialize(new_links)
    changed_keys = prepare_semi_join_keys(new_links.select(KEY))
    by_link = (
        links.join(changed_keys, KEY, "left_semi")
        .unionByName(new_links)
        .groupBy(KEY, "neighbour_pk")
    )
    merged = by_link.agg(F.min("score").alias("score"), F.min("rank").alias("turn"))
    reranked = top_per_key(merged, [KEY], ["turn"], max_degree).drop("turn")
    return links.join(changed_keys, KEY, "left_anti").unionByName(reranked)
