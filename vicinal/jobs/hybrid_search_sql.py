"""DuckDB reference queries for the jobs in :mod:`vicinal.jobs.hybrid_search`."""

from vicinal.jobs import sql_parts as sql
from vicinal.jobs.text_search_sql import BM25_SCORES

RRF_SCORE = "1 / (60 + rank)"
_NORMALIZED_COSINE_SCORE = "(1 - score / 2)"
_NORMALIZED_IP_SCORE = "(0.5 + atan(score) / pi())"


def arm(scored: str, score_expr: str = RRF_SCORE, order: str = "score") -> str:
    return f"SELECT request_id, pk, {score_expr} AS share FROM {sql.best(scored, 100, order=order)}"


def fuse_arms(*arms: str) -> str:
    fused_scores = f"""(
        SELECT request_id, pk, round(sum(share), 9) AS fused_score
        FROM ({" UNION ALL ".join(arms)}) GROUP BY ALL)"""
    ranked = sql.best(fused_scores, order="fused_score DESC")
    return f"SELECT request_id, rank, pk, fused_score FROM {ranked}"


_VALID_DENSE_REQUESTS = sql.filter_valid_vectors(
    "search_requests", "title_vec", "content_vec"
)
TITLE_DISTANCES = sql.distances("title_vec", requests=_VALID_DENSE_REQUESTS)
CONTENT_DISTANCES = sql.distances("content_vec", requests=_VALID_DENSE_REQUESTS)

HYBRID_RRF_DENSE = f"""
WITH f AS ({fuse_arms(arm(TITLE_DISTANCES), arm(CONTENT_DISTANCES))}),
    t AS {sql.best(TITLE_DISTANCES, 100)}, c AS {sql.best(CONTENT_DISTANCES, 100)}
SELECT f.*, t.rank AS title_rank, c.rank AS content_rank
FROM f LEFT JOIN t USING (request_id, pk) LEFT JOIN c USING (request_id, pk)"""

HYBRID_WEIGHTED_DENSE = fuse_arms(
    arm(TITLE_DISTANCES, f"0.7 * {_NORMALIZED_COSINE_SCORE}"),
    arm(CONTENT_DISTANCES, f"0.3 * {_NORMALIZED_COSINE_SCORE}"),
)

HYBRID_WEIGHTED_MIXED_METRICS = fuse_arms(
    arm(
        sql.distances("title_vec", sql.euclidean, requests=_VALID_DENSE_REQUESTS),
        "0.7 / (1 + score)",
    ),
    arm(
        sql.distances(measure=sql.dot, requests=_VALID_DENSE_REQUESTS),
        f"0.3 * {_NORMALIZED_IP_SCORE}",
        "score DESC",
    ),
)

_VALID_DENSE_SPARSE_REQUESTS = sql.filter_valid_vectors(
    _VALID_DENSE_REQUESTS, "sparse_vec"
)

HYBRID_RRF_THREE_FILTERED = fuse_arms(
    arm(
        sql.distances(
            "title_vec",
            where=sql.MIN_YEAR_FILTER,
            requests=_VALID_DENSE_SPARSE_REQUESTS,
        )
    ),
    arm(
        sql.distances(
            "content_vec",
            where=sql.MIN_YEAR_FILTER,
            requests=_VALID_DENSE_SPARSE_REQUESTS,
        )
    ),
    arm(
        sql.sparse_inner_products(
            sql.MIN_YEAR_FILTER, requests=_VALID_DENSE_SPARSE_REQUESTS
        ),
        order="score DESC",
    ),
)

HYBRID_RRF_BM25 = fuse_arms(arm(sql.distances()), arm(BM25_SCORES, order="score DESC"))

_RECENT_BM25_SCORES = f"""(
    SELECT request_id, pk, score FROM {BM25_SCORES}
    JOIN search_requests q USING (request_id) JOIN articles a USING (pk)
    WHERE {sql.MIN_YEAR_FILTER})"""

HYBRID_FILTERED_INDEX_SEARCH = fuse_arms(
    arm(sql.distances(where=sql.MIN_YEAR_FILTER)),
    arm(sql.sparse_inner_products(sql.MIN_YEAR_FILTER), order="score DESC"),
    arm(_RECENT_BM25_SCORES, order="score DESC"),
)

MULTI_REQUEST_CHECK = f"""
WITH faults AS (
    SELECT multi_id,
        bool_or(coalesce(part.field_name NOT IN ('content_vec', 'title_vec', 'sparse_vec'), true))
            AS unknown_field,
        bool_or(NOT CASE part.field_name
            WHEN 'content_vec' THEN {sql.is_valid_dense("part.dense", 64)}
            WHEN 'title_vec' THEN {sql.is_valid_dense("part.dense", 32)}
            ELSE {sql.is_valid_sparse("part.sparse")} END) AS bad_vector,
        bool_or(part.candidates < 1) AS bad_candidates
    FROM (SELECT multi_id, unnest(arms) AS part FROM multi_requests) GROUP BY multi_id
)
SELECT multi_id, coalesce(len(arms), 0)::INTEGER AS arm_count,
    if(weights IS NULL, 'rrf', 'weighted') AS fusion,
    CASE WHEN arm_count < 2 THEN 'too_few_arms'
        WHEN unknown_field THEN 'unknown_field'
        WHEN bad_vector THEN 'bad_vector'
        WHEN bad_candidates THEN 'bad_candidates'
        WHEN weights IS NOT NULL AND NOT {sql.is_valid_dense("weights", "len(arms)")}
            THEN 'bad_weights'
        WHEN weights IS NULL AND rank_constant < 0 THEN 'bad_constant'
        ELSE 'ok' END AS outcome
FROM multi_requests LEFT JOIN faults USING (multi_id)"""


def _multi_request_sql(
    fusion: str, dense_score_expr: str, sparse_score_expr: str
) -> str:
    def build_arm_sql(field: str) -> str:
        search_kwargs = {
            "where": sql.MIN_YEAR_FILTER,
            "requests": f"(FROM parts WHERE field_name = '{field}')",
            "columns": "q.multi_id, q.number, q.candidates, q.size, q.rank_constant, q.weight",
        }
        scored, score_expr, order = (
            (
                sql.sparse_inner_products(**search_kwargs),
                sparse_score_expr,
                "score DESC",
            )
            if field == "sparse_vec"
            else (sql.distances(field, **search_kwargs), dense_score_expr, "score")
        )
        ranked = sql.best(scored, "candidates", "multi_id, number", order)
        return f"SELECT multi_id, size, number, pk, {score_expr} AS share FROM {ranked}"

    return f"""
    WITH parts AS (
        SELECT multi_id, number, min_year, part.field_name, weights[number] AS weight,
            part.dense AS content_vec, part.dense AS title_vec, part.sparse AS sparse_vec,
            coalesce(part.candidates, 100) AS candidates, coalesce(top_k, 10) AS size,
            coalesce(rank_constant, 60)::BIGINT AS rank_constant
        FROM (
            SELECT *, unnest(arms) AS part, generate_subscripts(arms, 1) AS number
            FROM multi_requests JOIN ({MULTI_REQUEST_CHECK}) USING (multi_id)
            WHERE outcome = 'ok' AND fusion = '{fusion}')
    ), summed AS (
        SELECT multi_id, size, pk, round(sum(share ORDER BY number), 9) + 0 AS fused_score
        FROM ({" UNION ALL ".join(map(build_arm_sql, ("content_vec", "title_vec", "sparse_vec")))})
        GROUP BY ALL
    )
    SELECT multi_id, rank, pk, fused_score
    FROM {sql.best("summed", "size", "multi_id", "fused_score DESC")}"""


MULTI_REQUEST_RRF = _multi_request_sql(
    "rrf", "1 / (rank_constant + rank)", "1 / (rank_constant + rank)"
)

MULTI_REQUEST_WEIGHTED = _multi_request_sql(
    "weighted",
    f"weight * {_NORMALIZED_COSINE_SCORE}",
    f"weight * {_NORMALIZED_IP_SCORE}",
)
