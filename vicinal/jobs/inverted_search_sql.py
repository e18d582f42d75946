"""DuckDB reference queries for the jobs in :mod:`vicinal.jobs.inverted_search`."""

from vicinal.jobs import sql_parts as sql


def _explode_concepts(table: str, id_col: str = "pk") -> str:
    return f"""(
        SELECT DISTINCT concept, {id_col} FROM (SELECT unnest(concepts) AS concept, {id_col} FROM {table})
        WHERE concept IS NOT NULL)"""


CONCEPT_INDEX_BUILD = f"""
SELECT concept, pk, count(*) OVER (PARTITION BY concept) AS doc_count
FROM {_explode_concepts("articles")}"""

CONCEPT_INDEX_LOOKUP = f"""
SELECT request_id, pk, count(*)::INTEGER AS shared_count
FROM {_explode_concepts("search_requests", "request_id")} JOIN {_explode_concepts("articles")} USING (concept)
GROUP BY ALL"""

CONCEPT_INDEX_REFRESH = f"""
WITH earlier AS {_explode_concepts("articles")}, later AS {_explode_concepts(sql.upserted(sql.IS_VALID_ROW))}
SELECT *, 'removed' AS change FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT *, 'added' FROM (FROM later EXCEPT FROM earlier)"""

SPARSE_TOPK = sql.hits(sql.sparse_inner_products(), order="score DESC")

ANN_SPARSE = SPARSE_TOPK

SPARSE_INDEX_BUILD = f"""
SELECT *, count(*) OVER (PARTITION BY sparse_index) AS doc_count FROM (
    SELECT unnest(map_keys(sparse_vec)) AS sparse_index, pk,
        unnest(map_values(sparse_vec)) AS weight
    FROM {sql.filter_valid_vectors("articles", "sparse_vec")})"""
