"""Schemas and readers for the service's input tables and main collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vicinal.operators.batch import QueryBatch
from vicinal.schema import (
    KEY,
    Schema,
    array_field,
    scalar_field,
    sparse_field,
    vector_field,
)

CONTENT_VEC = vector_field("content_vec", 64)
TITLE_VEC = vector_field("title_vec", 32)
SPARSE_VEC = sparse_field("sparse_vec")
EMBEDDING = vector_field("embedding", 64)

ARTICLE = Schema(
    [
        scalar_field("publisher_id", "int64", nullable=True),
        scalar_field("category", "string", nullable=True),
        scalar_field("pub_year", "int32", nullable=True),
        scalar_field("title", "string"),
        scalar_field("body", "string", nullable=True),
        array_field("concepts", "string", nullable=True),
        array_field("section_ids", "int32", nullable=True),
        array_field("review_marks", "float", nullable=True),
        scalar_field("view_count", "int64", nullable=True),
        scalar_field("rating", "double", nullable=True),
        scalar_field("is_public", "bool", nullable=True),
        CONTENT_VEC,
        TITLE_VEC,
        SPARSE_VEC,
    ]
)

TABLES = {
    # The persisted main collection.
    "articles": ARTICLE.ddl,
    # Raw, unvalidated full documents; a repeated feed_id is a duplicate delivery.
    "article_feed": f"""feed_id bigint, batch_id bigint, sent_at timestamp, arrived_at timestamp,
        {ARTICLE.ddl}""",
    # Raw, unvalidated write operations, applied in seq order.
    "write_log": """seq bigint, issued_at timestamp, arrived_at timestamp, op string, pk string,
        set_fields array<string>, title string, pub_year int, content_vec array<float>""",
    # Field definitions, JSON exports and stored vectors of the additional collections.
    "field_specs": """spec_id bigint, collection_name string, field_name string, data_type string,
        dims int, is_nullable boolean, metric string, index_type string""",
    "import_lines": "line_id bigint, collection_name string, json_text string",
    "field_vectors": "pk string, spec_id bigint, vec array<float>",
    # Search requests.
    "search_requests": """request_id bigint, top_k int, content_vec array<float>,
        title_vec array<float>, sparse_vec map<bigint, float>, match_text string, fts_expr string,
        category string, min_year int, concepts array<string>, section_ids array<int>,
        filter_expr string""",
    "multi_requests": """multi_id bigint, top_k int, arms array<struct<field_name: string,
        dense: array<float>, sparse: map<bigint, float>, candidates: int>>, rank_constant int,
        weights array<double>, min_year int""",
    "routed_requests": """routed_id bigint, collection_name string, field_name string,
        vec array<float>""",
    "search_log": """search_id bigint, asked_at timestamp, arrived_at timestamp,
        publisher_id bigint, content_vec array<float>""",
    # Relevance judgments for (request, article) pairs: 0 irrelevant, 1 related, 2 relevant.
    "judgments": "judgment_id bigint, request_id bigint, pk string, grade int, judged_at timestamp",
    # Standalone tables of embeddings and long text documents.
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "documents": "doc_id bigint, text string",
}

_MICRO_BATCH_BYTES = 64 << 30
_TARGET = "struct(collection_name, field_name) AS target"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxBytesPerTrigger", _MICRO_BATCH_BYTES
    )
    # The streaming file source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def search_requests(spark: SparkSession, data_dir: str, **batch_options) -> QueryBatch:
    """Read the search requests, passing ``batch_options`` to :class:`QueryBatch`."""
    return QueryBatch(
        read_table(spark, data_dir, "search_requests"), "request_id", **batch_options
    )


def read_search_log(spark: SparkSession, data_dir: str, **batch_options) -> QueryBatch:
    """Read the live search log as a query batch, deduplicated by ``search_id``."""
    searches = read_table(spark, data_dir, "search_log").dropDuplicates(["search_id"])
    return QueryBatch(searches, "search_id", **batch_options)


def read_dense_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dense vector field specs as ``(target, field_id, dims, metric, index_type)``."""
    specs = read_table(spark, data_dir, "field_specs").where(
        "data_type = 'vector_fp32'"
    )
    dense_fields = specs.selectExpr(
        _TARGET, "spec_id AS field_id", "dims", "metric", "index_type"
    )
    return dense_fields.fillna({"metric": "cosine", "index_type": "hnsw"})


def routed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the search requests for the declared collections as ``(routed_id, target, vector)``."""
    requests = read_table(spark, data_dir, "routed_requests")
    return requests.selectExpr("routed_id", _TARGET, "vec AS vector")


def read_deleted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key of every delete operation in the write log."""
    return read_table(spark, data_dir, "write_log").where("op = 'delete'").select(KEY)
