"""Streaming searches against stored documents, and saved searches against streamed documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc
from pyspark.sql.streaming import StreamingQuery

from vicinal.collection import Collection
from vicinal.operators.batch import QueryBatch
from vicinal.operators.knn import knn_join
from vicinal.plans.ranking import top_per_key
from vicinal.plans.scratch import empty_frame, materialize
from vicinal.schema import KEY
from vicinal.sources.store import VersionedStore
from vicinal.streaming.sink import start_transactional_sink

SEARCH_RESULTS_TABLE = "answers"
SAVED_SEARCH_RESULTS_TABLE = "standing_results"


def stream_search_results(
    searches: DataFrame,
    id_col: str,
    search_fn: Callable[[DataFrame], DataFrame],
    store: VersionedStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run ``search_fn`` on each micro-batch and append the results to ``answers`` in ``store``.

    Searches are deduplicated on ``id_col``, so each runs once, however late it arrives. That rules
    out a watermark, so the state grows by one ID per search; use the RocksDB state store.
    """
    store.declare(
        SEARCH_RESULTS_TABLE,
        search_fn(empty_frame(store.spark, searches.schema)).schema,
    )

    def append_results(batch_df: DataFrame) -> None:
        store.append(SEARCH_RESULTS_TABLE, search_fn(batch_df))

    return start_transactional_sink(
        searches.dropDuplicates([id_col]),
        store,
        SEARCH_RESULTS_TABLE,
        append_results,
        trigger_interval,
    )


def stream_saved_search_results(
    stream: DataFrame,
    collection: Collection,
    order_by: str,
    field_name: str,
    saved_queries: QueryBatch,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream and maintain the exact results of ``saved_queries`` in ``standing_results``.

    Most queries are updated incrementally by ranking the new documents against their current
    results. If one of those results is overwritten, the query is rerun on the full collection,
    since a previously displaced document may re-enter the top k.
    """
    store = collection.store
    vector_field = collection.schema[field_name]
    empty_queries = saved_queries.but(frame=saved_queries.frame.limit(0))
    store.declare(
        SAVED_SEARCH_RESULTS_TABLE,
        knn_join(collection.documents(), vector_field, empty_queries).schema,
    )
    score_order = desc("score") if vector_field.is_sparse else asc("score")

    def refresh_results(batch_df: DataFrame) -> None:
        upserted_df = collection.upsert(batch_df, order_by, keep_newer=True).written()
        current_results_df = store.read(SAVED_SEARCH_RESULTS_TABLE)
        stale_df = current_results_df.join(upserted_df, KEY, "left_semi")
        if vector_field.metric == "mips_l2":
            # Every score depends on the maximum vector norm, so any write invalidates all queries.
            stale_df = saved_queries.frame
        stale_query_ids_df = materialize(stale_df.select(saved_queries.id).distinct())

        def run_queries(documents_df: DataFrame, join_type: str) -> DataFrame:
            queries = saved_queries.but(
                frame=saved_queries.frame.join(
                    stale_query_ids_df, saved_queries.id, join_type
                )
            )
            return knn_join(documents_df, vector_field, queries)

        candidates_df = (
            current_results_df.join(stale_query_ids_df, saved_queries.id, "left_anti")
            .union(run_queries(upserted_df, "left_anti"))
            .union(run_queries(collection.documents(), "left_semi"))
        )
        top_k_df = top_per_key(
            candidates_df,
            [saved_queries.id],
            [score_order, KEY],
            saved_queries.largest_k(),
        )
        store.replace(SAVED_SEARCH_RESULTS_TABLE, saved_queries.cut(top_k_df))

    return start_transactional_sink(
        stream, store, SAVED_SEARCH_RESULTS_TABLE, refresh_results, trigger_interval
    )
