"""Indexing and search jobs for tag arrays and sparse vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vicinal.collection import Collection
from vicinal.indexes import InvertedIndex, SparseIndex
from vicinal.jobs.tables import ARTICLE, SPARSE_VEC, read_table, search_requests
from vicinal.operators.knn import knn_join
from vicinal.operators.postings import with_document_counts
from vicinal.operators.validation import conforming
from vicinal.plans.joins import semi_join
from vicinal.plans.scratch import resolve_output_dir
from vicinal.schema import KEY, Schema, array_field


def concept_index_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the inverted index on concepts and return its postings with document frequencies.

    :return: ``(concept, pk, doc_count)``.
    """
    postings = _build_concept_index(spark, data_dir, out_dir).postings()
    return with_document_counts(postings).selectExpr(
        "value AS concept", KEY, "doc_count"
    )


def concept_index_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up articles matching any of a request's concepts in the index, with match counts.

    :return: ``(request_id, pk, shared_count)``.
    """
    return _build_concept_index(spark, data_dir, out_dir).lookup(
        search_requests(spark, data_dir)
    )


def concept_index_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed and return the concept index postings that were ``added`` or ``removed``.

    :return: ``(concept, pk, change)``.
    """
    schema = Schema([array_field("concepts", "string", indexed=True, nullable=True)])
    articles = read_table(spark, data_dir, "articles")
    collection = Collection.create(
        spark, resolve_output_dir(spark, out_dir), schema, articles
    )
    old_postings = collection.index("concepts").postings().withColumn("step", lit(-1))
    feed = conforming(read_table(spark, data_dir, "article_feed"), ARTICLE)
    upserted = collection.upsert(feed, "feed_id").written()
    new_postings = (
        collection.reopen().index("concepts").postings().withColumn("step", lit(1))
    )
    return (
        semi_join(old_postings.union(new_postings), upserted.select(KEY))
        .groupBy(col("value").alias("concept"), KEY)
        .agg(F.sum("step").alias("net"))
        .where("net != 0")
        .selectExpr("concept", KEY, "if(net > 0, 'added', 'removed') AS change")
    )


def sparse_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 articles per request by sparse inner product, using one full scan."""
    articles = read_table(spark, data_dir, "articles")
    return knn_join(articles, SPARSE_VEC, search_requests(spark, data_dir))


def sparse_index_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the inverted index on sparse dimensions and return its weighted postings.

    :return: ``(sparse_index, pk, weight, doc_count)``.
    """
    postings = with_document_counts(
        _build_sparse_index(spark, data_dir, out_dir).postings()
    )
    return postings.selectExpr("value AS sparse_index", KEY, "weight", "doc_count")


def ann_sparse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the top 10 articles per request from the sparse index, with no loss of recall."""
    return _build_sparse_index(spark, data_dir, out_dir).search(
        search_requests(spark, data_dir)
    )


def _build_concept_index(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> InvertedIndex:
    articles = read_table(spark, data_dir, "articles")
    return InvertedIndex.create(
        articles, ARTICLE["concepts"], resolve_output_dir(spark, out_dir)
    )


def _build_sparse_index(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> SparseIndex:
    articles = read_table(spark, data_dir, "articles")
    return SparseIndex.create(articles, SPARSE_VEC, resolve_output_dir(spark, out_dir))
