"""Streaming jobs. Each processes the available input and returns its persisted result.

Rerunning a job with the same ``out_dir`` resumes it and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vicinal.collection import Collection
from vicinal.jobs.clustering import compute_category_centroids
from vicinal.jobs.maintenance import LOGGED, open_or_create_article_collection
from vicinal.jobs.tables import (
    ARTICLE,
    CONTENT_VEC,
    read_table,
    search_requests,
    stream_table,
)
from vicinal.jobs.text_search import INDEXED_BODY
from vicinal.operators.batch import QueryBatch
from vicinal.operators.knn import knn_join
from vicinal.plans.joins import semi_join
from vicinal.plans.scratch import resolve_output_dir
from vicinal.schema import KEY
from vicinal.sources.store import VersionedStore
from vicinal.streaming import ingest, search


def stream_upsert_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid document per key, handling late and duplicate rows.

    :return: ``(pk, feed_id, title, pub_year, content_vec)``.
    """
    collection = Collection.open_or_create(
        spark, resolve_output_dir(spark, out_dir), ARTICLE
    )
    documents = _ingest_feed(collection, data_dir).documents(sequence="feed_id")
    return documents.select(KEY, "feed_id", "title", "pub_year", "content_vec")


def stream_text_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a full-text index of the latest body per key and return its postings.

    :return: ``(term, pk, tf)``.
    """
    collection = Collection.open_or_create(
        spark, resolve_output_dir(spark, out_dir), INDEXED_BODY
    )
    postings = _ingest_feed(collection, data_dir).index("body").postings()
    return postings.selectExpr("value AS term", KEY, "tf")


def stream_ivf_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add incoming vectors to an IVF index with fixed centroids and return their cell assignments.

    :return: ``(pk, feed_id, cell)``.
    """
    collection = open_or_create_article_collection(
        spark, data_dir, out_dir, ARTICLE.select("content_vec")
    )
    if not collection.indexes():
        centroids = compute_category_centroids(read_table(spark, data_dir, "articles"))
        collection.create_index("content_vec", "ivf", centres=centroids, probes=2)
    updated = _ingest_feed(collection, data_dir)
    index = updated.index("content_vec")
    assignments = index.stored_centres().named(index.entries().select(KEY, "cell"))
    return (
        updated.documents(sequence="feed_id")
        .select(KEY, "feed_id")
        .join(assignments, KEY)
    )


def stream_write_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply mixed, out-of-order write operations and return the final state of each logged key.

    :return: ``(pk, is_present, title, pub_year, content_vec)``.
    """
    collection = open_or_create_article_collection(spark, data_dir, out_dir, LOGGED)
    writes = stream_table(spark, data_dir, "write_log")
    ingest.stream_writes(writes, collection, "seq").awaitTermination()
    keys = read_table(spark, data_dir, "write_log").where(f"{KEY} != ''").select(KEY)
    present = semi_join(collection.reopen().documents(), keys).selectExpr(
        "*", "true AS found"
    )
    states = keys.distinct().join(present, KEY, "left")
    return states.selectExpr(KEY, "found IS NOT NULL AS is_present", *LOGGED.names)


def stream_ingest_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of valid and invalid documents to help detect a faulty producer.

    :return: ``(hour_start, success_count, error_count)``.
    """
    store = VersionedStore.open_or_create(spark, resolve_output_dir(spark, out_dir))
    feed = stream_table(spark, data_dir, "article_feed")
    ingest.stream_hourly_counts(
        feed, ARTICLE, "feed_id", "sent_at", store
    ).awaitTermination()
    return store.read(ingest.HOURLY_COUNTS_TABLE)


def stream_search_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process each live search once, returning its publisher's 3 nearest public articles.

    :return: ``(search_id, rank, pk, score)``.
    """
    store = VersionedStore.open_or_create(spark, resolve_output_dir(spark, out_dir))
    public_articles = read_table(spark, data_dir, "articles").where("is_public")

    def search_batch(searches: DataFrame) -> DataFrame:
        batch = QueryBatch(searches, "search_id", k=3, within="publisher_id")
        return knn_join(public_articles, CONTENT_VEC, batch)

    searches = stream_table(spark, data_dir, "search_log").drop(
        "asked_at", "arrived_at"
    )
    search.stream_search_results(
        searches, "search_id", search_batch, store
    ).awaitTermination()
    return store.read(search.SEARCH_RESULTS_TABLE)


def stream_standing_topk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the 10 nearest documents for each saved search as documents are upserted."""
    schema = ARTICLE.select("content_vec")
    path = resolve_output_dir(spark, out_dir)
    collection = Collection.open_or_create(spark, path, schema)
    feed = stream_table(spark, data_dir, "article_feed")
    saved_searches = search_requests(spark, data_dir)
    query = search.stream_saved_search_results(
        feed, collection, "feed_id", "content_vec", saved_searches
    )
    query.awaitTermination()
    return collection.store.read(search.SAVED_SEARCH_RESULTS_TABLE)


def _ingest_feed(collection: Collection, data_dir: str) -> Collection:
    feed = stream_table(collection.spark, data_dir, "article_feed")
    projected_feed = feed.select("feed_id", KEY, *collection.schema.names)
    ingest.stream_upserts(projected_feed, collection, "feed_id").awaitTermination()
    return collection.reopen()
