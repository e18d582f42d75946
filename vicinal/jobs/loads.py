"""Jobs that load a raw feed into new collections and search them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, map_entries, percentile_approx, sort_array, when

from vicinal.collection import Collection
from vicinal.jobs.tables import (
    ARTICLE,
    CONTENT_VEC,
    SPARSE_VEC,
    read_table,
    search_requests,
)
from vicinal.loading import get_batch_counts, load_and_search, resume_insert
from vicinal.operators.conditions import has_all_terms, has_any_term, contains_any
from vicinal.operators.hybrid import hybrid_search
from vicinal.operators.validation import (
    validate_rows,
    explode_validation_errors,
    rejection_reason,
)
from vicinal.plans.concurrency import run_concurrently
from vicinal.plans.scratch import resolve_output_dir, stored
from vicinal.schema import KEY, Schema, array_field, scalar_field, text_field


def load_index_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the basic end-to-end pipeline: create, load, index, optimize, reopen and search."""
    schema = Schema([ARTICLE["title"], scalar_field("pub_year", "int32"), CONTENT_VEC])
    feed = read_table(spark, data_dir, "article_feed")
    requests = search_requests(spark, data_dir)
    path = resolve_output_dir(spark, out_dir)
    return load_and_search(
        feed, requests, path, schema, "content_vec", order_by="feed_id"
    )


def bulk_load_collection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the feed into a collection with every field type, then reopen and read it back.

    :return: all fields, with the sparse vector split into ``sparse_indices`` and
        ``sparse_weights``.
    """
    collection = _load_collection(spark, data_dir, out_dir, ARTICLE)
    entries = sort_array(map_entries("sparse_vec"))
    sparse_cols = {"sparse_indices": entries["key"], "sparse_weights": entries["value"]}
    return collection.reopen().documents().withColumns(sparse_cols).drop("sparse_vec")


def bulk_load_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load half of the feed, resume after reopening, and count successes and errors per batch.

    :return: ``(batch_id, success_count, error_count)``.
    """
    feed = read_table(spark, data_dir, "article_feed")
    path = resolve_output_dir(spark, out_dir)
    median_feed_id = feed.agg(percentile_approx("feed_id", 0.5)).first()[0]
    collection = Collection.open_or_create(spark, path, ARTICLE)
    resume_insert(collection, feed, "feed_id", "batch_id", until=median_feed_id)
    reopened = Collection.open(spark, path)
    resume_insert(reopened, feed, "feed_id", "batch_id")
    return get_batch_counts(reopened)


def hybrid_load_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and index dense and sparse vectors, then run a hybrid search with rank fusion.

    :return: ``(request_id, rank, pk, fused_score)``.
    """
    schema = ARTICLE.select("content_vec", "sparse_vec", "title")
    collection = _load_collection(spark, data_dir, out_dir, schema)
    collection.create_index("content_vec", "flat")
    collection.create_index("sparse_vec")
    requests = search_requests(spark, data_dir)
    return hybrid_search(
        collection.reopen().search, [CONTENT_VEC, SPARSE_VEC], requests
    )


def tagged_load_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load documents with indexed tags and search those matching any of a request's tags."""
    schema = Schema([CONTENT_VEC, array_field("concepts", "string", indexed=True)])
    collection = _load_collection(spark, data_dir, out_dir, schema).reopen()
    requests = search_requests(
        spark, data_dir, where=[contains_any("concepts", "concepts")]
    )
    return collection.search("content_vec", requests)


def fulltext_load_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and index text and vectors, then run a vector search with a full-text filter.

    In ``all`` mode the body must contain every term of the request's ``AND`` expression. In
    ``any`` mode it must contain at least one term of the request's free text.

    :return: ``(mode, request_id, rank, pk, score)``.
    """
    schema = Schema([CONTENT_VEC, text_field("body", nullable=True)])
    collection = _load_collection(spark, data_dir, out_dir, schema)
    collection.optimize()
    filters = {
        "all": has_all_terms("body", "fts_expr"),
        "any": has_any_term("body", "match_text"),
    }

    def search(mode: str) -> DataFrame:
        requests = search_requests(spark, data_dir, where=[filters[mode]])
        hits = collection.reopen().search("content_vec", requests)
        return hits.select(lit(mode).alias("mode"), "*")

    return DataFrame.union(*run_concurrently(spark, search, filters))


def validate_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feed partitioned by validation status and return one row per validation error.

    :return: ``(feed_id, field_name, pk, problem)``.
    """
    validated = validate_rows(read_table(spark, data_dir, "article_feed"), ARTICLE)
    status = when(rejection_reason(validated) == "", "conforming").otherwise("faulty")
    labeled = validated.dropDuplicates(["feed_id"]).withColumn("verdict", status)
    written = stored(
        labeled, resolve_output_dir(spark, out_dir), partition_by=["verdict"]
    )
    errors = explode_validation_errors(
        written.where("verdict = 'faulty'"), "feed_id", KEY
    )
    return errors.select("feed_id", "field_name", KEY, "problem")


def _load_collection(
    spark: SparkSession, data_dir: str, out_dir: str | None, schema: Schema
) -> Collection:
    collection = Collection.create(spark, resolve_output_dir(spark, out_dir), schema)
    collection.insert(read_table(spark, data_dir, "article_feed"), "feed_id")
    return collection
