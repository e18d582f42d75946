"""Exact nearest-neighbour search over any DataFrame with a key column ``pk``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, explode, expr, lit, map_entries

from vicinal.errors import NotSupported
from vicinal.functions import checks, vectors
from vicinal.operators.batch import QueryBatch
from vicinal.operators.bounded_join import bounded_lists
from vicinal.operators.postings import with_stored_columns
from vicinal.operators.top_k import Scoring, explode_hits, top_k_join
from vicinal.plans.joins import fetch_join, collect_distinct_if_few, in_list_sql
from vicinal.plans.numbering import NUMBER
from vicinal.plans.ranking import top_per_key
from vicinal.schema import DOT, KEY, Field

_PAIR_SCORES = {
    "cosine": vectors.cosine_distance,
    "l2": vectors.l2_distance,
    "ip": vectors.ip_distance,
    DOT: vectors.dot,
}


def get_searchable_points(
    documents: DataFrame, field: Field, *columns: Column | str
) -> DataFrame:
    """Return ``(pk, vector, *columns)`` for the documents with a valid vector in ``field``."""
    vector = map_entries(field.name) if field.is_sparse else col(field.name)
    valid_docs = documents.where(checks.searchable(field))
    return valid_docs.select(KEY, vector.alias("vector"), *columns)


def prepare_queries(batch: QueryBatch, field: Field, points: DataFrame) -> DataFrame:
    """Return the batch's valid queries, adding the points' maximum squared norm for ``mips_l2``."""
    queries = batch.vectors(field)
    if field.metric != "mips_l2":
        return queries
    return queries.withColumn("ceiling", lit(max_squared_norm(points)))


def knn_join(documents: DataFrame, field: Field, batch: QueryBatch) -> DataFrame:
    """Return ``(id, rank, pk, score)`` for each query's exact top-k matching documents.

    For a dense field the score is the distance under the field's metric, lowest first. For a
    sparse field it is the inner product, highest first, among documents that share an index
    with the query. Scores are rounded to 6 decimals and ties go to the lower key. Filters apply
    before top-k selection, and invalid vectors on either side are excluded.
    """
    points = get_searchable_points(documents, field, *batch.stored_columns())
    queries = prepare_queries(batch, field, points)
    scoring = Scoring.of(field, batch.masks())
    return batch.named(
        top_k_join(filter_to_query_terms(points, batch), queries, scoring)
    )


def bounded_knn_join(
    documents: DataFrame, field: Field, batch: QueryBatch
) -> DataFrame:
    """Run an exact k-NN join that clusters the documents first, for large query batches.

    The result matches :func:`knn_join`. On clustered data only a small fraction of the pairs is
    compared.
    """
    if batch.filtered_fields():
        raise NotSupported("a bounded join takes no per-query filters")
    points = get_searchable_points(documents, field)
    hit_lists = bounded_lists(
        points, prepare_queries(batch, field, points), field, batch.largest_k()
    )
    return batch.named(explode_hits(hit_lists, col("hits")))


def filter_to_query_terms(points: DataFrame, batch: QueryBatch) -> DataFrame:
    """Keep only the terms that appear in some query, and drop rows with no terms left."""
    for name, condition in batch.named_conditions():
        if condition.on_terms:
            query_terms = collect_distinct_if_few(
                batch.frame.select(explode(condition.values))
            )
            predicate = (
                "true" if query_terms is None else in_list_sql("term", query_terms)
            )
            matched_terms_sql = f"array_distinct(filter({name}, term -> {predicate}))"
            # A separate filter would make Spark tokenize each text twice.
            non_empty_sql = (
                f"explode(filter(array({matched_terms_sql}), terms -> size(terms) > 0))"
            )
            points = points.withColumn(name, expr(non_empty_sql))
    return points


def knn_self_join(documents: DataFrame, field: Field, k: int) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of every document, excluding the document itself.

    Pairs are pruned using distance bounds on k-means cells; see :func:`bounded_knn_join`.
    Returns ``(pk, rank, neighbour_pk, score)``.
    """
    points = get_searchable_points(documents, field)
    queries = prepare_queries(QueryBatch(documents, KEY, k + 1), field, points)
    return exclude_self_matches(bounded_lists(points, queries, field, k + 1), k)


def exclude_self_matches(hit_lists: DataFrame, k: int) -> DataFrame:
    """Remove self-matches from lists of ``k + 1`` hits and explode the top ``k`` into links."""
    neighbours = expr(f"slice(filter(hits, hit -> hit.pk != query_id), 1, {k})")
    return explode_hits(hit_lists, neighbours).toDF(
        KEY, "rank", "neighbour_pk", "score"
    )


def rescore(
    candidates: DataFrame,
    documents: DataFrame,
    field: Field,
    batch: QueryBatch,
    max_sq_norm: float | None = None,
) -> DataFrame:
    """Re-rank each query's candidates by their original dense vectors and keep the top ``k``.

    Candidates are ``(id, pk)``, or ``(id, _number)`` for documents stored by number, in which case
    only the pages containing them are read. For ``mips_l2``, pass ``max_sq_norm`` to avoid a scan
    for the maximum squared norm.
    """
    points = get_searchable_points(documents, field)
    if field.metric == "mips_l2":
        norm_bound = max_squared_norm(points) if max_sq_norm is None else max_sq_norm
        score = vectors.mips_l2_distance("query", "vector", norm_bound)
    else:
        score = _PAIR_SCORES[field.metric]("query", "vector")
    query_id = col(batch.id).alias("query_id")
    if NUMBER in candidates.columns:
        originals = documents.withColumn("vector", col(field.name))
        fetched = with_stored_columns(
            candidates.select(query_id, NUMBER), originals, KEY, "vector"
        )
    else:
        fetched = fetch_join(candidates.select(query_id, KEY), points, KEY, "query_id")
    queries = batch.vectors(field).selectExpr("query_id", "k", "vector AS query")
    rounded_score = vectors.round_score(score).alias("score")
    scored = fetched.join(queries, "query_id").select(
        "query_id", "k", KEY, rounded_score
    )
    score_order = desc("score") if field.metric == DOT else asc("score")
    top_hits = top_per_key(scored, ["query_id"], [score_order, KEY], col("k"))
    return batch.named(top_hits.select("query_id", "rank", KEY, "score"))


def with_stored_fields(
    hits: DataFrame, documents: DataFrame, *fields: str
) -> DataFrame:
    """Append stored fields to the hits, fetching them only after ranking."""
    fetched = fetch_join(hits, documents.select(KEY, *fields), KEY, hits.columns[0])
    return fetched.select(*hits.columns, *fields)


def max_squared_norm(points: DataFrame) -> float:
    """Return the maximum squared norm, used to convert inner products to Euclidean distances."""
    return points.agg(F.max(vectors.squared_length("vector"))).first()[0] or 0.0
