"""DuckDB reference queries for the jobs in :mod:`vicinal.jobs.relevance`."""

from vicinal.jobs import sql_parts as sql
from vicinal.jobs.hybrid_search_sql import (
    CONTENT_DISTANCES,
    TITLE_DISTANCES,
    arm,
    fuse_arms,
)

_CONTENT_VEC_COLUMNS = "q.content_vec", "a.content_vec"

SCORE_CANDIDATE_PAIRS = f"""
WITH pairs AS (SELECT DISTINCT request_id, pk FROM judgments),
dense AS (
    SELECT request_id, pk, round({sql.cosine(*_CONTENT_VEC_COLUMNS)}, 6) + 0 AS cosine_distance,
        round({sql.euclidean(*_CONTENT_VEC_COLUMNS)}, 6) AS l2_distance,
        round({sql.one_minus_dot(*_CONTENT_VEC_COLUMNS)}, 6) + 0 AS ip_distance
    FROM pairs JOIN {sql.filter_valid_vectors("search_requests", "content_vec")} q USING (request_id)
    JOIN {sql.filter_valid_vectors("articles", "content_vec")} a USING (pk)
)
SELECT request_id, pk, cosine_distance, l2_distance, ip_distance,
    if({sql.sound("q.sparse_vec")} AND {sql.sound("a.sparse_vec")}, coalesce(score, 0), NULL)
        AS sparse_dot
FROM pairs JOIN search_requests q USING (request_id) JOIN articles a USING (pk)
LEFT JOIN dense USING (request_id, pk) LEFT JOIN {sql.sparse_inner_products()} USING (request_id, pk)"""

FUSION_WEIGHT_SWEEP = f"""
WITH settings AS (SELECT unnest(range(0, 101, 10))::INTEGER AS title_percent),
graded AS (
    SELECT request_id, pk, grade, 1 - {sql.cosine(*_CONTENT_VEC_COLUMNS)} / 2 AS by_content,
        1 - {sql.cosine("q.title_vec", "a.title_vec")} / 2 AS by_title
    FROM (SELECT request_id, pk, max(grade) AS grade FROM judgments
          WHERE grade BETWEEN 0 AND 2 GROUP BY ALL)
    JOIN {sql.filter_valid_vectors("search_requests", "title_vec", "content_vec")} q USING (request_id)
    JOIN {sql.filter_valid_vectors("articles", "title_vec", "content_vec")} a USING (pk)
), blended AS (
    SELECT *, round((title_percent * by_title + (100 - title_percent) * by_content) / 100, 9) AS mix
    FROM graded, settings
), placed AS (
    SELECT title_percent, request_id, grade,
        row_number() OVER (PARTITION BY title_percent, request_id ORDER BY mix DESC, pk) AS place,
        row_number() OVER (PARTITION BY title_percent, request_id ORDER BY grade DESC) AS ideal
    FROM blended
), measured AS (
    SELECT title_percent, request_id, sum(if(place <= 10, grade / log2(1 + place), 0))
        / sum(if(ideal <= 10, grade / log2(1 + ideal), 0)) AS ndcg
    FROM placed GROUP BY title_percent, request_id HAVING max(grade) > 0
)
SELECT title_percent, count(request_id) AS request_count, avg(ndcg) AS mean_ndcg
FROM settings LEFT JOIN measured USING (title_percent) GROUP BY title_percent"""


def _judged_precision(label_expr: str, results_query: str) -> str:
    return f"""
    SELECT {label_expr}, count(*) AS returned, count(grade) AS judged,
        count(*) FILTER (grade > 0) AS relevant, relevant / nullif(judged, 0) AS judged_precision
    FROM ({results_query})
    LEFT JOIN (SELECT request_id, pk, max(grade) AS grade FROM judgments GROUP BY ALL)
    USING (request_id, pk)"""


SEARCH_QUALITY_BY_METRIC = " UNION ALL ".join(
    _judged_precision(
        f"'{name}' AS metric", sql.hits(sql.distances(measure=distance_fn))
    )
    for name, distance_fn in (
        ("cosine", sql.cosine),
        ("l2", sql.euclidean),
        ("ip", sql.one_minus_dot),
    )
)

RANK_CONSTANT_SWEEP = " UNION ALL ".join(
    _judged_precision(
        f"{constant} AS rank_constant",
        fuse_arms(
            arm(TITLE_DISTANCES, f"1 / ({constant} + rank)"),
            arm(CONTENT_DISTANCES, f"1 / ({constant} + rank)"),
        ),
    )
    for constant in (1, 10, 60, 100)
)
