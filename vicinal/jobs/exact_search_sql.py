"""DuckDB reference queries for the jobs in :mod:`vicinal.jobs.exact_search`."""

from vicinal.jobs import sql_parts as sql

_EMBEDDINGS = "(SELECT *, vec_id AS pk FROM embeddings)"
_FIRST_EMBEDDING = f"(FROM {sql.filter_valid_vectors('embeddings', 'embedding')} ORDER BY vec_id LIMIT 1)"


def _nearest_embeddings(requests: str, where: str) -> str:
    scored = sql.distances(
        "embedding", sql.cosine, where, _EMBEDDINGS, requests, "q.vec_id"
    )
    return sql.best(scored, by="vec_id")


def _mips_l2(query_vec: str, doc_vec: str, max_squared_norm: str) -> str:
    squared_distance = f"{sql.dot(query_vec, query_vec)} + {max_squared_norm} - 2 * {sql.dot(query_vec, doc_vec)}"
    return f"sqrt(greatest({squared_distance}, 0))"


KNN_SINGLE_QUERY = f"""
SELECT rank, pk AS vec_id, score FROM {_nearest_embeddings(_FIRST_EMBEDDING, "true")}"""

KNN_SELF_JOIN = f"""
SELECT vec_id, rank, pk AS neighbour_id, score
FROM {_nearest_embeddings("embeddings", "q.vec_id != a.vec_id")}"""

_SEARCHES = sql.deduplicate_by("search_log", "search_id")

KNN_JOIN_SEARCH_LOG = sql.hits(
    sql.distances(requests=_SEARCHES, columns="q.search_id"), by="search_id"
)

KNN_COSINE = sql.hits(
    sql.distances(columns="q.request_id, q.top_k"), k="coalesce(top_k, 10)"
)

KNN_L2 = sql.hits(sql.distances(measure=sql.euclidean))

KNN_INNER_PRODUCT = sql.hits(sql.distances(measure=sql.one_minus_dot))

_MAX_SQUARED_NORM = f"""(
    SELECT max({sql.dot("content_vec", "content_vec")})
    FROM {sql.filter_valid_vectors("articles", "content_vec")})"""

KNN_MIPS_L2 = sql.hits(
    sql.distances(measure=lambda q, a: _mips_l2(q, a, _MAX_SQUARED_NORM))
)

KNN_WITH_FIELDS = f"""
SELECT h.*, title, body, category, pub_year, concepts
FROM ({sql.hits(sql.distances("title_vec"), k=5)}) h JOIN articles USING (pk)"""

ROUTED_DISTANCES = f"""
WITH stored AS MATERIALIZED (
    SELECT spec_id, pk, vec FROM field_vectors JOIN field_specs USING (spec_id)
    WHERE {sql.is_valid_dense("vec", "dims")}
), asked AS MATERIALIZED (
    SELECT routed_id, spec_id, vec, coalesce(metric, 'cosine') AS metric
    FROM routed_requests JOIN field_specs USING (collection_name, field_name)
    WHERE data_type = 'vector_fp32' AND {sql.is_valid_dense("vec", "dims")}
), longest AS (
    SELECT spec_id, max({sql.dot("vec", "vec")}) AS ceiling FROM stored GROUP BY spec_id
), scored AS (
    SELECT routed_id, pk, round(CASE metric
        WHEN 'cosine' THEN {sql.cosine("q.vec", "a.vec")}
        WHEN 'l2' THEN {sql.euclidean("q.vec", "a.vec")}
        WHEN 'ip' THEN {sql.one_minus_dot("q.vec", "a.vec")}
        WHEN 'mips_l2' THEN {_mips_l2("q.vec", "a.vec", "ceiling")} END, 6) + 0 AS score
    FROM asked q JOIN stored a USING (spec_id) JOIN longest USING (spec_id)
    WHERE metric IN ('cosine', 'l2', 'ip', 'mips_l2')
)
FROM scored"""

KNN_ROUTED_COLLECTIONS = sql.hits(f"({ROUTED_DISTANCES})", by="routed_id")
