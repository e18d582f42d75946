"""Multi-field search jobs using reciprocal rank fusion (RRF) or weighted score fusion."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from vicinal.collection import Collection
from vicinal.jobs.tables import (
    ARTICLE,
    CONTENT_VEC,
    SPARSE_VEC,
    TITLE_VEC,
    read_table,
    search_requests,
)
from vicinal.operators import hybrid
from vicinal.operators.batch import DEFAULT_TOP_K, QueryBatch
from vicinal.operators.conditions import at_least
from vicinal.operators.fusion import DEFAULT_CANDIDATES, SearchArm, WeightedFusion, fuse
from vicinal.operators.knn import knn_join
from vicinal.operators.text import bm25_top_k
from vicinal.plans.concurrency import run_concurrently
from vicinal.plans.scratch import resolve_output_dir
from vicinal.schema import DOT

VECTOR_FIELDS = (TITLE_VEC, CONTENT_VEC, SPARSE_VEC)
TITLE_OVER_CONTENT = WeightedFusion((0.7, 0.3))


def hybrid_rrf_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse title and content searches with RRF, including each hit's rank in each search.

    :return: ``(request_id, rank, pk, fused_score, title_rank, content_rank)``.
    """
    requests = search_requests(spark, data_dir)
    arms = hybrid.search_arms(
        _make_exact_search(spark, data_dir), [TITLE_VEC, CONTENT_VEC], requests
    )
    rank_columns = {
        "title_rank": expr("try_element_at(positions, 0)"),
        "content_rank": expr("try_element_at(positions, 1)"),
    }
    return fuse(arms, "request_id").withColumns(rank_columns).drop("positions")


def hybrid_weighted_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse title and content searches by cosine similarity, with weights 0.7 and 0.3.

    :return: ``(request_id, rank, pk, fused_score)``.
    """
    search_fn = _make_exact_search(spark, data_dir)
    requests = search_requests(spark, data_dir)
    return hybrid.hybrid_search(
        search_fn, [TITLE_VEC, CONTENT_VEC], requests, TITLE_OVER_CONTENT
    )


def hybrid_weighted_mixed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse an L2 title search and an inner product content search by weighted, normalized score.

    :return: ``(request_id, rank, pk, fused_score)``.
    """
    search_fn = _make_exact_search(spark, data_dir)
    requests = search_requests(spark, data_dir)
    fields = [TITLE_VEC.with_metric("l2"), CONTENT_VEC.with_metric(DOT)]
    return hybrid.hybrid_search(search_fn, fields, requests, TITLE_OVER_CONTENT)


def hybrid_rrf_three_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse two dense searches and a sparse search with RRF, filtering each by ``min_year``.

    :return: ``(request_id, rank, pk, fused_score)``.
    """
    requests = search_requests(
        spark, data_dir, where=[at_least("pub_year", "min_year")]
    )
    return hybrid.hybrid_search(
        _make_exact_search(spark, data_dir), VECTOR_FIELDS, requests
    )


def hybrid_rrf_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse a vector search and a BM25 search with RRF. Either may return no hits.

    :return: ``(request_id, rank, pk, fused_score)``.
    """
    articles = read_table(spark, data_dir, "articles")
    requests = search_requests(spark, data_dir, k=DEFAULT_CANDIDATES)
    vector_hits = knn_join(articles, CONTENT_VEC, requests)
    bm25_hits = bm25_top_k(articles, "body", requests.but(query="match_text"))
    return fuse([SearchArm(vector_hits), SearchArm(bm25_hits)], "request_id").drop(
        "positions"
    )


def hybrid_filtered_index_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build dense, sparse and full-text indexes once, then fuse searches filtered by ``min_year``.

    Each search uses its stored index and may return no hits. ``body`` is not read at query time.

    :return: ``(request_id, rank, pk, fused_score)``.
    """
    schema = ARTICLE.select("pub_year", "body", "content_vec", "sparse_vec")
    articles = read_table(spark, data_dir, "articles")
    collection = Collection.create(
        spark, resolve_output_dir(spark, out_dir), schema, articles
    )
    for field, index_type in (
        ("content_vec", "flat"),
        ("sparse_vec", "sparse"),
        ("body", "fts"),
    ):
        collection.create_index(field, index_type)
    year_filter = at_least("pub_year", "min_year")
    reopened = collection.reopen()
    requests = search_requests(
        spark, data_dir, k=DEFAULT_CANDIDATES, where=[year_filter]
    )
    query_columns = {
        "content_vec": "content_vec",
        "sparse_vec": "sparse_vec",
        "body": "match_text",
    }

    def search_field(field: str) -> SearchArm:
        return SearchArm(
            reopened.search(field, requests.but(query=query_columns[field]))
        )

    return fuse(
        run_concurrently(spark, search_field, query_columns), "request_id"
    ).drop("positions")


def multi_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each user-defined hybrid request and report the reason for any rejection.

    :return: ``(multi_id, arm_count, fusion, outcome)``.
    """
    return read_table(spark, data_dir, "multi_requests").select(
        "multi_id",
        expr("zeroifnull(array_size(arms)) AS arm_count"),
        expr("if(weights IS NULL, 'rrf', 'weighted') AS fusion"),
        hybrid.validate_request(VECTOR_FIELDS).alias("outcome"),
    )


def multi_request_rrf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the RRF requests, each with its own search arms, filter and ``top_k``.

    :return: ``(multi_id, rank, pk, fused_score)``.
    """
    return _serve_multi_requests(spark, data_dir, "weights IS NULL")


def multi_request_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weighted fusion requests, which specify a weight for each dense or sparse arm.

    :return: ``(multi_id, rank, pk, fused_score)``.
    """
    return _serve_multi_requests(spark, data_dir, "weights IS NOT NULL")


def _serve_multi_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    requests = QueryBatch(
        read_table(spark, data_dir, "multi_requests").where(kind),
        "multi_id",
        k=coalesce("top_k", lit(DEFAULT_TOP_K)),
        where=[at_least("pub_year", "min_year")],
    )
    return hybrid.serve_requests(
        _make_exact_search(spark, data_dir), VECTOR_FIELDS, requests
    )


def _make_exact_search(spark: SparkSession, data_dir: str) -> hybrid.Search:
    return partial(knn_join, read_table(spark, data_dir, "articles"))
