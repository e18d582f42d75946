"""DuckDB reference queries for the jobs in :mod:`vicinal.jobs.filtered_search`."""

from vicinal.jobs import sql_parts as sql

KNN_FILTER_CATEGORY = sql.hits(sql.distances(where="q.category = a.category"))

KNN_FILTER_YEAR = sql.hits(sql.distances(where=sql.MIN_YEAR_FILTER))

CATEGORY_AND_YEAR_PREDICATE = (
    f"(q.category IS NULL OR a.category = q.category) AND {sql.MIN_YEAR_FILTER}"
)

KNN_FILTER_COMPOUND = f"""
SELECT h.*, category, pub_year
FROM ({sql.hits(sql.distances(where=CATEGORY_AND_YEAR_PREDICATE))}) h JOIN articles USING (pk)"""

KNN_CONTAIN_ANY = sql.hits(
    sql.distances(where="list_has_any(q.section_ids, a.section_ids)")
)

_FILTER_CLAUSE_PATTERN = (
    r"(?:category\s*=\s*'[^']*'|(?:pub_year|view_count)\s*>=?\s*[+-]?\d+"
    r"|concepts\s+CONTAIN_ANY\s*\(\s*'[^']*'(?:\s*,\s*'[^']*')*\s*\))"
)

# An article matches a valid filter unless at least one clause evaluates to false or null.
FILTER_MATCH_CTES = rf"""
WITH valid AS (
    SELECT request_id, filter_expr FROM search_requests WHERE regexp_full_match(
        coalesce(filter_expr, ''), $$\s*(?:{_FILTER_CLAUSE_PATTERN}(?:\s*\bAND\s+{_FILTER_CLAUSE_PATTERN})*)?\s*$$)
), clauses AS (
    SELECT request_id, clause, regexp_extract(clause, '^\w+') AS field,
        regexp_extract_all(clause, $$'([^']*)'$$, 1) AS texts,
        try_cast(regexp_extract(clause, '[+-]?\d+$') AS HUGEINT)
            + if(contains(clause, '>='), 0, 1) AS bound
    FROM (SELECT request_id, unnest(regexp_extract_all(filter_expr, $${_FILTER_CLAUSE_PATTERN}$$)) AS clause
          FROM valid)
), failing AS (
    SELECT request_id, pk FROM clauses JOIN articles ON (CASE field
        WHEN 'category' THEN category = texts[1]
        WHEN 'pub_year' THEN pub_year >= bound
        WHEN 'view_count' THEN view_count >= bound
        ELSE list_has_any(concepts, texts) END) IS NOT TRUE
), passing AS (
    SELECT request_id, pk FROM valid, articles EXCEPT SELECT request_id, pk FROM failing
)"""

KNN_FILTER_EXPRESSION = f"""{FILTER_MATCH_CTES}
{sql.hits(f"(FROM {sql.distances()} JOIN passing USING (request_id, pk))")}"""

FILTER_MATCH_COUNTS = f"""{FILTER_MATCH_CTES}
SELECT request_id, 'ok' AS outcome, count(pk) AS match_count
FROM valid LEFT JOIN passing USING (request_id) GROUP BY request_id
UNION ALL
SELECT request_id, 'invalid_argument', NULL
FROM search_requests ANTI JOIN valid USING (request_id)"""


def knn_by_publisher(k: int, where: str = "true") -> str:
    scored = sql.distances(
        where=f"q.publisher_id = a.publisher_id AND {where}",
        requests=sql.deduplicate_by("search_log", "search_id"),
        columns="q.search_id",
    )
    return sql.hits(scored, k, by="search_id")


KNN_WITHIN_PUBLISHER = knn_by_publisher(10)

_ARTICLE_TERMS = (
    f"(SELECT *, list_distinct({sql.terms('body')}) AS terms FROM articles)"
)

KNN_TEXT_BOOLEAN = sql.hits(
    sql.distances(
        where="len(q.terms) > 0 AND list_has_all(a.terms, q.terms)",
        documents=_ARTICLE_TERMS,
        requests=f"(SELECT *, {sql.terms('fts_expr', 'AND')} AS terms FROM search_requests)",
    )
)

KNN_TEXT_MATCH = sql.hits(
    sql.distances(
        where=f"list_has_any(a.terms, q.terms) AND {sql.MIN_YEAR_FILTER}",
        documents=_ARTICLE_TERMS,
        requests=f"(SELECT *, {sql.terms('match_text')} AS terms FROM search_requests)",
    )
)

_POINT_IN_TIME_DISTANCES = sql.distances(
    where="q.publisher_id = a.publisher_id AND since <= asked_at AND asked_at < until",
    documents="versions",
    requests=sql.deduplicate_by("search_log", "search_id"),
    columns="q.search_id, a.feed_id",
)

SEARCH_LOG_REPLAY = f"""
WITH changes AS (
    SELECT pk, publisher_id, content_vec, NULL::BIGINT AS feed_id, '-infinity'::TIMESTAMP AS since
    FROM articles
    UNION ALL
    SELECT pk, publisher_id, content_vec, feed_id, sent_at
    FROM {sql.deduplicate_by("article_feed", "feed_id")} WHERE pk != '' AND {sql.sound("content_vec")}
    UNION ALL
    SELECT pk, NULL, NULL, NULL, issued_at FROM write_log WHERE op = 'delete'
), versions AS MATERIALIZED (
    SELECT *, lead(since, 1, 'infinity') OVER (
        PARTITION BY pk ORDER BY since, feed_id NULLS LAST) AS until
    FROM changes WHERE since IS NOT NULL
)
SELECT search_id, rank, pk, feed_id, score FROM {sql.best(_POINT_IN_TIME_DISTANCES, by="search_id")}"""
