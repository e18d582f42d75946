"""Cosine similarity search jobs with per-request article filters."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_micros, when, zeroifnull

from vicinal.collection import Collection
from vicinal.errors import INVALID_ARGUMENT, OK
from vicinal.functions.checks import searchable
from vicinal.jobs.tables import (
    ARTICLE,
    CONTENT_VEC,
    read_search_log,
    read_table,
    search_requests,
)
from vicinal.operators.batch import QueryBatch
from vicinal.operators.conditions import (
    at_least,
    equals,
    has_all_terms,
    has_any_term,
    contains_any,
)
from vicinal.operators.counting import count_matches
from vicinal.operators.history import (
    MIN_TIMESTAMP,
    SINCE,
    knn_as_of,
    with_validity_intervals,
)
from vicinal.operators.knn import knn_join, with_stored_fields
from vicinal.operators.request_filters import apply_request_filters, is_valid_filter
from vicinal.plans.scratch import resolve_output_dir
from vicinal.plans.sizing import spread
from vicinal.schema import KEY

# Fields that a request's filter expression may reference.
FILTERABLE = ARTICLE.select("category", "pub_year", "view_count", "concepts")


def knn_filter_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest articles in the request's category. A null category matches nothing."""
    requests = search_requests(spark, data_dir, within="category")
    return knn_join(read_table(spark, data_dir, "articles"), CONTENT_VEC, requests)


def knn_filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest articles published in or after the request's ``min_year``, if set."""
    requests = search_requests(
        spark, data_dir, where=[at_least("pub_year", "min_year")]
    )
    return knn_join(read_table(spark, data_dir, "articles"), CONTENT_VEC, requests)


def knn_filter_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest articles filtered by category and minimum year, both optional.

    :return: ``(request_id, rank, pk, score, category, pub_year)``.
    """
    articles = read_table(spark, data_dir, "articles")
    conditions = [equals("category", "category"), at_least("pub_year", "min_year")]
    hits = knn_join(
        articles, CONTENT_VEC, search_requests(spark, data_dir, where=conditions)
    )
    return with_stored_fields(hits, articles, "category", "pub_year")


def knn_contain_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest articles that appear in any of the request's sections."""
    requests = search_requests(
        spark, data_dir, where=[contains_any("section_ids", "section_ids")]
    )
    return knn_join(read_table(spark, data_dir, "articles"), CONTENT_VEC, requests)


def knn_filter_expression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the 10 nearest articles that match the request's filter expression.

    Requests with an invalid filter are written to ``refused`` and do not fail the batch.
    """
    requests = _build_filtered_batch(
        spark, data_dir, resolve_output_dir(spark, out_dir)
    )
    return knn_join(read_table(spark, data_dir, "articles"), CONTENT_VEC, requests)


def indexed_filter_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return 10 approximate nearest articles matching the request's filter, using stored indexes.

    The vector index is built without knowledge of the filters: it keeps per-cell statistics for
    every small field and scans only the nearest cells that can match. Tag filters use the inverted
    index on ``concepts``. Requests with an invalid filter are written to ``refused``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    schema = ARTICLE.with_field(replace(ARTICLE["concepts"], index_type="invert"))
    articles = read_table(spark, data_dir, "articles").where(searchable(CONTENT_VEC))
    collection = Collection.create(spark, f"{output_dir}/articles", schema, articles)
    collection.create_index("content_vec")
    return collection.reopen().search(
        "content_vec", _build_filtered_batch(spark, data_dir, output_dir)
    )


def filter_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's filter expression and count the articles it matches.

    :return: ``(request_id, outcome, match_count)``.
    """
    requests = search_requests(spark, data_dir)
    filtered_requests = apply_request_filters(requests, "filter_expr", FILTERABLE)
    match_counts = count_matches(
        read_table(spark, data_dir, "articles"), filtered_requests
    )
    is_valid = is_valid_filter("filter_expr", FILTERABLE)
    return requests.frame.join(match_counts, "request_id", "left").select(
        "request_id",
        when(is_valid, OK).otherwise(INVALID_ARGUMENT).alias("outcome"),
        when(is_valid, zeroifnull("match_count")).alias("match_count"),
    )


def knn_within_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest articles from the same publisher for each logged search.

    :return: ``(search_id, rank, pk, score)``.
    """
    searches = read_search_log(spark, data_dir, within="publisher_id")
    return knn_join(read_table(spark, data_dir, "articles"), CONTENT_VEC, searches)


def search_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged search against its publisher's documents as of the search timestamp.

    Feed upserts take effect at ``sent_at``, and write log deletes at ``issued_at``.

    :return: ``(search_id, rank, pk, feed_id, score)``; ``feed_id`` is null for original articles.
    """
    columns = KEY, "publisher_id", "content_vec"
    initial_versions = read_table(spark, data_dir, "articles").select(
        *columns,
        lit(None).cast("long").alias("feed_id"),
        lit(MIN_TIMESTAMP).alias(SINCE),
    )
    feed = read_table(spark, data_dir, "article_feed").where(f"{KEY} != ''")
    versions = initial_versions.union(
        feed.select(*columns, "feed_id", unix_micros("sent_at"))
    )
    deletes = read_table(spark, data_dir, "write_log").where("op = 'delete'")
    version_history = with_validity_intervals(
        versions.where(searchable(CONTENT_VEC)),
        deletes.select(KEY, unix_micros("issued_at").alias(SINCE)),
        version="feed_id",
    )
    searches = read_search_log(spark, data_dir, within="publisher_id")
    return knn_as_of(
        version_history, CONTENT_VEC, searches, moment="asked_at", version="feed_id"
    )


def knn_text_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest articles whose body contains all of the request's ``AND`` terms."""
    articles = read_table(spark, data_dir, "articles").select(
        "pk", "content_vec", "body"
    )
    requests = search_requests(
        spark, data_dir, where=[has_all_terms("body", "fts_expr")]
    )
    return knn_join(spread(articles), CONTENT_VEC, requests)


def knn_text_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest articles that satisfy ``min_year`` and contain any query term."""
    articles = read_table(spark, data_dir, "articles")
    articles = articles.select("pk", "content_vec", "body", "pub_year")
    conditions = [has_any_term("body", "match_text"), at_least("pub_year", "min_year")]
    requests = search_requests(spark, data_dir, where=conditions)
    return knn_join(spread(articles), CONTENT_VEC, requests)


def _build_filtered_batch(
    spark: SparkSession, data_dir: str, folder: str
) -> QueryBatch:
    """Apply each request's filter expression, writing invalid requests to ``refused``."""
    requests = search_requests(spark, data_dir)
    invalid_requests = requests.frame.where(~is_valid_filter("filter_expr", FILTERABLE))
    rejected_df = invalid_requests.select(
        "request_id", "filter_expr", lit(INVALID_ARGUMENT).alias("reason")
    )
    rejected_df.write.parquet(f"{folder}/refused")
    return apply_request_filters(requests, "filter_expr", FILTERABLE)
