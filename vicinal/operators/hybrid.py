"""Hybrid search: query several vector fields per request and fuse the results into one ranking."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit, posexplode, struct

from vicinal.errors import OK
from vicinal.functions import checks
from vicinal.functions.vectors import score_to_similarity
from vicinal.operators.batch import QueryBatch
from vicinal.operators.fusion import (
    DEFAULT_CANDIDATES,
    DEFAULT_RANK_CONSTANT,
    SearchArm,
    Fusion,
    RankFusion,
    fuse,
    fuse_contributions,
    reciprocal_rank,
)
from vicinal.plans.concurrency import run_concurrently
from vicinal.schema import KEY, Field

# A single-field search function, such as ``partial(knn_join, documents)`` or an index search.
Search = Callable[[Field, QueryBatch], DataFrame]


def search_arms(
    search: Search,
    fields: Sequence[Field],
    batch: QueryBatch,
    candidates: int = DEFAULT_CANDIDATES,
) -> list[SearchArm]:
    """Search each field and return one ranked list per field.

    Only queries with a valid vector for every field, in a column named after it, are searched.
    """
    valid_queries = reduce(DataFrame.where, map(checks.searchable, fields), batch.frame)
    arm_batch = batch.but(frame=valid_queries, k=candidates)
    spark = batch.frame.sparkSession
    return run_concurrently(
        spark, lambda field: SearchArm(search(field, arm_batch), field), fields
    )


def hybrid_search(
    search: Search,
    fields: Sequence[Field],
    batch: QueryBatch,
    fusion: Fusion = RankFusion(),
    candidates: int = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Run a hybrid search in which all queries share the same fields and fusion settings.

    Returns ``(id, rank, pk, fused_score)``.
    """
    arms = search_arms(search, fields, batch, candidates)
    return batch.cut(fuse(arms, batch.id, fusion, batch.largest_k()).drop("positions"))


def validate_request(fields: Sequence[Field]) -> Column:
    """Return a column with ``ok`` or the first validation error of each hybrid request.

    A request has ``arms``, a list of ``(field_name, dense, sparse, candidates)``, and
    ``weights``, one per arm, or null to use reciprocal rank fusion with ``rank_constant``.
    """
    field_names = ", ".join(f"'{field.name}'" for field in fields)
    vector_checks = " ".join(
        f"WHEN '{field.name}' THEN {checks.searchable(field, f'arm.{_vector_column_name(field)}')}"
        for field in fields
    )
    return expr(f"""CASE
        WHEN zeroifnull(array_size(arms)) < 2 THEN 'too_few_arms'
        WHEN exists(arms, arm -> (arm.field_name IN ({field_names})) IS NOT TRUE) THEN 'unknown_field'
        WHEN exists(arms, arm -> NOT CASE arm.field_name {vector_checks} END) THEN 'bad_vector'
        WHEN array_min(arms.candidates) < 1 THEN 'bad_candidates'
        WHEN weights IS NOT NULL AND NOT {checks.is_valid_dense("weights", "array_size(arms)")}
            THEN 'bad_weights'
        WHEN weights IS NULL AND rank_constant < 0 THEN 'bad_constant'
        ELSE '{OK}' END""")


def serve_requests(
    search: Search, fields: Sequence[Field], batch: QueryBatch
) -> DataFrame:
    """Return ``(id, rank, pk, fused_score)`` for the requests that pass :func:`validate_request`.

    The arms of all requests are grouped by field, so each field is searched once.
    """
    # Embed the fusion parameters in each arm's ID to avoid joining back to the requests.
    arm_id = struct(
        col(batch.id).alias("request"),
        lit(batch.k).alias("size"),
        col("_arm_number").alias("arm"),
        coalesce("rank_constant", lit(DEFAULT_RANK_CONSTANT)).alias("constant"),
        get("weights", "_arm_number").alias("weight"),
    )
    arms = (
        batch.frame.where((validate_request(fields) == OK) & (lit(batch.k) > 0))
        .select("*", posexplode("arms").alias("_arm_number", "_arm"))
        .withColumn("_ticket", arm_id)
    )

    def compute_contributions(field: Field) -> DataFrame:
        field_batch = batch.but(
            frame=arms.where(col("_arm.field_name") == field.name),
            id="_ticket",
            k=coalesce("_arm.candidates", lit(DEFAULT_CANDIDATES)),
            query=f"_arm.{_vector_column_name(field)}",
        )
        weighted_score = col("_ticket.weight") * score_to_similarity(
            field, col("score")
        )
        contribution = coalesce(
            weighted_score, reciprocal_rank(col("_ticket.constant"))
        )
        return search(field, field_batch).select(
            "_ticket.*", KEY, "rank", contribution.alias("contribution")
        )

    field_results = run_concurrently(arms.sparkSession, compute_contributions, fields)
    fused = fuse_contributions(
        reduce(DataFrame.union, field_results), ["request", "size"], col("size")
    )
    return fused.select(col("request").alias(batch.id), "rank", KEY, "fused_score")


def _vector_column_name(field: Field) -> str:
    return "sparse" if field.is_sparse else "dense"
