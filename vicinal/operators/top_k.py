"""The top-k similarity join used by all dense, sparse, text and indexed searches.

It joins queries ``(query_id, k, vector, ...)`` with documents ``(pk, vector, ...)``. Each task
keeps only the top ``k`` documents per query, so the subsequent shuffle scales with the number
of results rather than the number of pairs compared.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from vicinal.kernels.arrays import to_matrix
from vicinal.kernels.codecs import Decoder
from vicinal.kernels.masks import MaskFn
from vicinal.kernels.measures import DistanceFn, make_dense_distance_fn, sparse_measure
from vicinal.kernels.selection import select_top_k
from vicinal.operators.pushdown import push_down_filters
from vicinal.plans.blocks import (
    Reducer,
    ReducerOutput,
    broadcast_blocks,
    shuffle_blocks,
)
from vicinal.plans.joins import build_salt_count_lookup
from vicinal.plans.ranking import top_per_key
from vicinal.plans.scratch import materialize
from vicinal.plans.sizing import MERGED_HITS, MERGED_LISTS, collect_if_small
from vicinal.schema import DOT, KEY, Field

SPARSE_ROW_BYTES = 1024
_MERGE_FAN_IN = 256
_DUPLICATES_PER_SALT = 1024


@dataclass(frozen=True)
class Scoring:
    """Configuration for scoring a block of queries against a block of documents.

    :param row_bytes: typical size of a query or document row, used to size batches and tiles.
    :param highest_first: whether the score is the negated cost, as for an inner product.
    :param groups_per_tile: number of consecutively numbered groups to shuffle together.
    """

    measure: DistanceFn
    row_bytes: int
    masks: Mapping[str, MaskFn]
    highest_first: bool = False
    groups_per_tile: int = 1

    @classmethod
    def of(
        cls, field: Field, masks: Mapping[str, MaskFn], decoder: Decoder = to_matrix
    ) -> Scoring:
        """Build the scoring configuration for a vector field's metric."""
        if field.is_sparse:
            return cls(sparse_measure, SPARSE_ROW_BYTES, masks, highest_first=True)
        metric = field.with_metric(field.metric).metric
        return cls(
            make_dense_distance_fn(metric, decoder),
            4 * field.dims + 128,
            masks,
            metric == DOT,
        )

    def score_sql(self, cost_sql: str) -> str:
        return (
            f"0 - {cost_sql} AS score" if self.highest_first else f"{cost_sql} AS score"
        )

    def reducer(self) -> Reducer:
        distance_fn, masks = self.measure, self.masks
        return lambda queries, blocks: select_top_k(queries, blocks, distance_fn, masks)


def top_k_join(documents: DataFrame, queries: DataFrame, scoring: Scoring) -> DataFrame:
    """Return each query's top ``k`` as ``(query_id, rank, pk, score)``, breaking ties by key.

    Small query batches are broadcast, so the documents are scanned once and never shuffled.
    Larger batches fall back to :func:`top_k_hit_lists`.
    """
    collected_queries = collect_if_small(queries, scoring.row_bytes)
    if collected_queries is None:
        return explode_hits(top_k_hit_lists(documents, queries, scoring), col("hits"))
    documents = push_down_filters(documents, collected_queries, scoring.masks)
    partial_hits = broadcast_blocks(
        documents,
        collected_queries,
        scoring.reducer(),
        _hit_list_schema(documents, queries),
    )
    return _merge(partial_hits, scoring)


def top_k_hit_lists(
    documents: DataFrame, queries: DataFrame, scoring: Scoring
) -> DataFrame:
    """Return ``(query_id, hits)`` for any batch size; hits have ``pk`` and ``score``, best first."""
    return search_distinct_queries(
        queries,
        lambda distinct_queries: tiled_hit_lists(documents, distinct_queries, scoring),
    )


def search_distinct_queries(
    queries: DataFrame, search_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate queries, run ``search_fn`` and join the results back to every duplicate.

    ``search_fn`` must return one row per ``query_id``. It receives one representative
    (``leader``) per group of identical queries, with the group size in ``copies``. Very frequent
    queries are salted into several groups so that no group is too large for one task.
    """
    dedup_columns = [name for name in queries.columns if name != "query_id"]
    fingerprint = xxhash64(*dedup_columns)
    with_salt_counts = build_salt_count_lookup(
        queries, fingerprint, _DUPLICATES_PER_SALT
    )
    window = Window.partitionBy(
        fingerprint, expr("pmod(xxhash64(query_id), _salts)"), *dedup_columns
    )
    window_columns = {
        "leader": F.min("query_id").over(window),
        "copies": count("*").over(window),
    }
    with_leaders = materialize(
        with_salt_counts(queries).withColumns(window_columns).drop("_salts")
    )
    results = search_fn(with_leaders.where("query_id = leader").drop("leader"))
    # Force a sort-merge join: Spark cannot estimate the result size and might broadcast it.
    results = results.withColumnRenamed("query_id", "leader").hint("merge")
    return (
        with_leaders.select("query_id", "leader").join(results, "leader").drop("leader")
    )


def tiled_hit_lists(
    documents: DataFrame, queries: DataFrame, scoring: Scoring
) -> DataFrame:
    """Return ``(query_id, hits)`` by shuffling both inputs into tiles of bounded size.

    Both inputs are read multiple times.
    """
    schema = _hit_list_schema(documents, queries)
    tiling_args = (scoring.row_bytes, scoring.groups_per_tile)
    partial_hits = shuffle_blocks(
        documents, queries, scoring.reducer(), schema, *tiling_args
    )
    num_groups_sql = "size(groups)" if partial_hits.by_group else "1"
    max_hits_per_call = (
        queries.selectExpr(f"max(bigint(k) * {num_groups_sql})").first()[0] or 0
    )
    if max_hits_per_call * partial_hits.calls_per_query <= MERGED_HITS.of(
        queries.sparkSession
    ):
        # Fast path: each query's partial hits fit in a single row, so merge them as an array.
        merged_sql = "slice(sort_array(flatten(collect_list(hits))), 1, max(k))"
        hits = f"transform({merged_sql}, hit -> struct(hit.pk, {scoring.score_sql('hit.cost')}))"
        return partial_hits.rows.groupBy("query_id").agg(expr(hits).alias("hits"))
    hits = sort_array(collect_list(struct("rank", KEY, "score")))
    return _merge(partial_hits, scoring).groupBy("query_id").agg(hits.alias("hits"))


def explode_hits(hit_lists: DataFrame, hits: Column) -> DataFrame:
    """Explode hit lists into one ``(query_id, rank, pk, score)`` row per hit."""
    exploded = hit_lists.select("query_id", posexplode(hits).alias("position", "hit"))
    return exploded.selectExpr(
        "query_id", "position + 1 AS rank", "hit.pk", "hit.score"
    )


def _hit_list_schema(documents: DataFrame, queries: DataFrame) -> StructType:
    hit_type = (
        StructType().add("cost", "double").add(KEY, documents.schema[KEY].dataType)
    )
    return (
        StructType()
        .add("query_id", queries.schema["query_id"].dataType)
        .add("k", "integer")
        .add("hits", ArrayType(hit_type))
        .toNullable()
    )


def _merge(partial_hits: ReducerOutput, scoring: Scoring) -> DataFrame:
    """Merge per-task hit lists, in two stages if a query has too many for a single task."""
    hits = partial_hits.rows.selectExpr("query_id", "k", "inline(hits)")
    order_by, k = ["cost", KEY], col("k")
    if partial_hits.calls_per_query > MERGED_LISTS.of(hits.sparkSession):
        hits = top_per_key(
            hits, ["query_id", pmod(xxhash64(KEY), _MERGE_FAN_IN)], order_by, k
        )
    top_hits = top_per_key(hits, ["query_id"], order_by, k)
    return top_hits.selectExpr("query_id", "rank", KEY, scoring.score_sql("cost"))
