"""Maintenance jobs for the article collection: writes, schema changes, indexing and compaction.

Each job opens the collection at ``out_dir``, creating it from the articles table if needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, lit, percentile_approx

from vicinal.collection import Collection
from vicinal.errors import OK
from vicinal.jobs.tables import ARTICLE, read_deleted_keys, read_table, search_requests
from vicinal.loading import resume_log
from vicinal.operators import write_log
from vicinal.operators.evolution import NewColumn
from vicinal.operators.writes import OP, OUTCOME, REASON, SEQUENCE
from vicinal.plans.joins import semi_join
from vicinal.plans.scratch import resolve_output_dir
from vicinal.schema import KEY, Schema

# The article fields included in the write log.
LOGGED = ARTICLE.select("title", "pub_year", "content_vec")


def open_or_create_article_collection(
    spark: SparkSession, data_dir: str, out_dir: str | None, schema: Schema = ARTICLE
) -> Collection:
    articles = read_table(spark, data_dir, "articles")
    return Collection.open_or_create(
        spark, resolve_output_dir(spark, out_dir), schema, articles
    )


def insert_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the feed without overwriting existing documents and return each row's outcome.

    :return: ``(feed_id, pk, outcome)``.
    """
    collection = open_or_create_article_collection(spark, data_dir, out_dir)
    report = collection.insert(read_table(spark, data_dir, "article_feed"), "feed_id")
    accepted = report.written().select(SEQUENCE, KEY, lit(OK))
    rejected = report.refused().select(SEQUENCE, KEY, OUTCOME)
    return accepted.union(rejected).toDF("feed_id", KEY, "outcome")


def upsert_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed by key and label every document ``added``, ``replaced`` or ``kept``.

    :return: ``(pk, change, feed_id, title, category, pub_year, content_vec)``.
    """
    collection = open_or_create_article_collection(spark, data_dir, out_dir)
    collection.upsert(read_table(spark, data_dir, "article_feed"), "feed_id")
    existing_keys = read_table(spark, data_dir, "articles").select(
        KEY, lit(True).alias("known")
    )
    change = "CASE WHEN feed_id IS NULL THEN 'kept' WHEN known THEN 'replaced' ELSE 'added' END"
    merged = (
        collection.reopen()
        .documents(sequence="feed_id")
        .join(existing_keys, KEY, "left")
    )
    output_cols = "feed_id", "title", "category", "pub_year", "content_vec"
    return merged.selectExpr(KEY, f"{change} AS change", *output_cols)


def update_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the write log's updates and return every article with its applied update count.

    :return: ``(pk, title, pub_year, content_vec, updates_applied)``.
    """
    collection = open_or_create_article_collection(spark, data_dir, out_dir)
    updates = read_table(spark, data_dir, "write_log").where("op = 'update'")
    collection.update(updates, "seq", set_fields="set_fields")
    valid_updates = write_log.validate_writes(updates, LOGGED, "seq").where(
        col(REASON) == ""
    )
    counts = valid_updates.groupBy(KEY).agg(
        count_distinct(SEQUENCE).alias("updates_applied")
    )
    updated = collection.reopen().documents().select(KEY, *LOGGED.names)
    return updated.join(counts, KEY, "left").fillna({"updates_applied": 0})


def delete_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the write log's deletes and return the documents that remain after reopening.

    :return: ``(pk, publisher_id, title)``.
    """
    collection = open_or_create_article_collection(spark, data_dir, out_dir)
    collection.delete(read_deleted_keys(spark, data_dir))
    return collection.reopen().documents().select(KEY, "publisher_id", "title")


def write_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status code of each logged write, given all earlier writes to its key.

    :return: ``(seq, op, pk, outcome)``.
    """
    writes = write_log.validate_writes(
        read_table(spark, data_dir, "write_log"), LOGGED, "seq"
    )
    existing_keys = semi_join(
        read_table(spark, data_dir, "articles").select(KEY), writes.select(KEY)
    )
    outcomes = write_log.write_outcomes(
        writes.select(KEY, SEQUENCE, OP, REASON), existing_keys
    )
    return outcomes.select(SEQUENCE, OP, KEY, OUTCOME).toDF("seq", "op", KEY, "outcome")


def write_log_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the write log into the collection, skipping writes applied by an earlier run.

    :return: ``(pk, title, pub_year, content_vec, last_seq)``.
    """
    collection = open_or_create_article_collection(spark, data_dir, out_dir, LOGGED)
    resume_log(collection, read_table(spark, data_dir, "write_log"), "seq")
    return collection.reopen().documents(sequence="last_seq")


def add_column_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add five numeric columns and backfill them from their defaults in a single pass.

    :return: ``(pk, priority, boost, stars_share, views_small, views_large)``.
    """
    columns = [
        NewColumn("priority", "int32"),
        NewColumn("boost", "float", default="1.5"),
        NewColumn("stars_share", "double", default="rating / 5"),
        NewColumn("views_small", "uint32", default="view_count"),
        NewColumn("views_large", "uint64", default="view_count"),
    ]
    collection = open_or_create_article_collection(spark, data_dir, out_dir)
    collection.add_columns(*columns)
    return (
        collection.reopen()
        .documents()
        .select(KEY, *(column.name for column in columns))
    )


def schema_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add, drop and rename a column, then insert the feed using the new schema.

    :return: ``(pk, title, pub_year, stars, priority)``.
    """
    collection = open_or_create_article_collection(spark, data_dir, out_dir)
    collection.add_column("priority", "int32")
    collection.drop_column("view_count")
    collection.rename_column("rating", "stars")
    feed = read_table(spark, data_dir, "article_feed").withColumnRenamed(
        "rating", "stars"
    )
    collection.insert(feed.withColumn("priority", lit(5)), "feed_id")
    return (
        collection.reopen()
        .documents()
        .select(KEY, "title", "pub_year", "stars", "priority")
    )


def optimize_collection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert two batches, apply deletes, then compact the writes and rebuild the concept index.

    :return: ``(pk, feed_id, title, content_vec, index_entries)``.
    """
    collection = open_or_create_article_collection(spark, data_dir, out_dir)
    collection.create_index("concepts", "invert")
    feed = read_table(spark, data_dir, "article_feed")
    in_first_half = (
        col("feed_id") <= feed.agg(percentile_approx("feed_id", 0.5)).first()[0]
    )
    collection.upsert(feed.where(in_first_half), "feed_id")
    collection.upsert(feed.where(~in_first_half), "feed_id")
    collection.delete(read_deleted_keys(spark, data_dir))
    collection.optimize()
    optimized = collection.reopen()
    postings = optimized.index("concepts").postings()
    posting_counts = postings.groupBy(KEY).agg(expr("int(count(*)) AS index_entries"))
    documents = optimized.documents("feed_id").select(
        KEY, "feed_id", "title", "content_vec"
    )
    return documents.join(posting_counts, KEY, "left").fillna({"index_entries": 0})


def search_after_writes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Search a flat index after upserts and deletes; results are current without optimizing."""
    return _search_after_writes(spark, data_dir, out_dir, "flat")


def ann_after_writes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Search an IVF index after upserts and deletes, which are applied without retraining."""
    return _search_after_writes(spark, data_dir, out_dir, "ivf")


def drop_and_replace_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Search title vectors after dropping their int8 index, then again with a new L2 index.

    :return: ``(stage, request_id, rank, pk, score)``.
    """
    collection = open_or_create_article_collection(spark, data_dir, out_dir)
    requests = search_requests(spark, data_dir, k=5)

    def search(stage: str) -> DataFrame:
        hits = collection.reopen().search("title_vec", requests)
        return hits.select(lit(stage).alias("stage"), "*")

    collection.create_index("title_vec", "flat", metric="cosine", quantization="int8")
    collection.drop_index("title_vec")
    unindexed_hits = search("no_index")
    collection.create_index("title_vec", "flat", metric="l2")
    return unindexed_hits.union(search("flat_l2"))


def _search_after_writes(
    spark: SparkSession, data_dir: str, out_dir: str | None, index_type: str
) -> DataFrame:
    collection = open_or_create_article_collection(
        spark, data_dir, out_dir, ARTICLE.select("content_vec")
    )
    collection.create_index("content_vec", index_type)
    collection.upsert(read_table(spark, data_dir, "article_feed"), "feed_id")
    collection.delete(read_deleted_keys(spark, data_dir))
    return collection.reopen().search("content_vec", search_requests(spark, data_dir))
