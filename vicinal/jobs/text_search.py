"""Jobs for full-text indexing, boolean matching and BM25 ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vicinal.collection import Collection
from vicinal.functions.text import UNICODE_TERM_PATTERN
from vicinal.indexes import TextIndex
from vicinal.jobs.tables import ARTICLE, read_deleted_keys, read_table, search_requests
from vicinal.operators import text
from vicinal.plans.joins import lookup_join
from vicinal.plans.scratch import resolve_output_dir, stored
from vicinal.schema import KEY, Schema, text_field

INDEXED_BODY = Schema([text_field("body", nullable=True)])


def text_index_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a full-text index of the article bodies and return its postings with statistics.

    :return: ``(term, pk, tf, doc_length, doc_freq)``.
    """
    index = _build_body_index(spark, data_dir, out_dir)
    postings = index.postings().withColumnRenamed("value", "term")
    postings_with_stats = lookup_join(
        postings, index.frequencies().drop("total_tf"), "term", KEY
    )
    return postings_with_stats.select("term", KEY, "tf", "doc_length", "doc_freq")


def text_index_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply upserts and deletes to a stored full-text index and return its term frequencies.

    :return: ``(term, doc_freq, total_tf)``.
    """
    articles = read_table(spark, data_dir, "articles")
    path = resolve_output_dir(spark, out_dir)
    collection = Collection.open_or_create(spark, path, INDEXED_BODY, articles)
    collection.upsert(read_table(spark, data_dir, "article_feed"), "feed_id")
    collection.delete(read_deleted_keys(spark, data_dir))
    return collection.reopen().index("body").frequencies()


def text_dictionary_unicode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the term dictionary of the ``documents`` table using Unicode-aware tokenization.

    :return: ``(term, doc_freq, total_tf)``.
    """
    documents = read_table(spark, data_dir, "documents").withColumnRenamed(
        "doc_id", KEY
    )
    dictionary = text.compute_term_frequencies(
        text.build_term_bags(documents, "text", UNICODE_TERM_PATTERN)
    )
    return stored(dictionary, f"{resolve_output_dir(spark, out_dir)}/dictionary")


def text_boolean_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all articles whose body contains every term of a request's ``AND`` expression.

    :return: ``(request_id, pk)``.
    """
    requests = search_requests(spark, data_dir, query="fts_expr")
    return text.match_all_terms(
        read_table(spark, data_dir, "articles"), "body", requests
    )


def text_index_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find all articles containing every request term using the stored index, rarest term first.

    :return: ``(request_id, pk)``.
    """
    requests = search_requests(spark, data_dir, query="fts_expr")
    return _build_body_index(spark, data_dir, out_dir).matching_all(requests)


def text_bm25_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 articles per request by BM25, scanning the bodies without an index."""
    requests = search_requests(spark, data_dir, query="match_text")
    return text.bm25_top_k(read_table(spark, data_dir, "articles"), "body", requests)


def text_index_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the top 10 articles per request by BM25, reading only query terms from the index."""
    requests = search_requests(spark, data_dir, query="match_text")
    return _build_body_index(spark, data_dir, out_dir).search(requests)


def bm25_sparse_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the bodies as sparse BM25 vectors with their term dictionary and return the weights.

    :return: ``(pk, sparse_index, term, weight)``.
    """
    output_path = resolve_output_dir(spark, out_dir)
    encoding = text.bm25_encode(read_table(spark, data_dir, "articles"), "body")
    encoding.dictionary.write.parquet(f"{output_path}/dictionary")
    encoding.vectors.write.parquet(f"{output_path}/vectors")
    return encoding.weights


def _build_body_index(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> TextIndex:
    articles = read_table(spark, data_dir, "articles")
    return TextIndex.create(
        articles, ARTICLE["body"], resolve_output_dir(spark, out_dir)
    )
