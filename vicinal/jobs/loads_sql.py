"""DuckDB reference queries for the jobs in :mod:`vicinal.jobs.loads`."""

from vicinal.jobs import sql_parts as sql
from vicinal.jobs.hybrid_search_sql import arm, fuse_arms

_DEDUPLICATED_FEED = sql.deduplicate_by("article_feed", "feed_id")

BULK_LOAD_COLLECTION = f"""
SELECT pk, publisher_id, category, pub_year, title, body, concepts, section_ids, review_marks,
    view_count, rating, is_public, content_vec, title_vec,
    [entry.key FOR entry IN list_sort(map_entries(sparse_vec))] AS sparse_indices,
    [entry.value FOR entry IN list_sort(map_entries(sparse_vec))] AS sparse_weights
FROM {sql.deduplicated_feed(sql.IS_VALID_ROW, "ASC")}"""

BULK_LOAD_RESUME = f"""
SELECT f.batch_id, count(w.feed_id) AS success_count, count(*) - count(w.feed_id) AS error_count
FROM {_DEDUPLICATED_FEED} f LEFT JOIN {sql.deduplicated_feed(sql.IS_VALID_ROW, "ASC")} w ON f.feed_id = w.feed_id
GROUP BY f.batch_id"""

_VALID_HYBRID_PREDICATE = (
    f"title IS NOT NULL AND {sql.sound('content_vec')} AND {sql.sound('sparse_vec')}"
)
_HYBRID_INPUTS = {
    "documents": sql.deduplicated_feed(_VALID_HYBRID_PREDICATE, "ASC"),
    "requests": sql.filter_valid_vectors(
        "search_requests", "content_vec", "sparse_vec"
    ),
}

HYBRID_LOAD_SEARCH = fuse_arms(
    arm(sql.distances(**_HYBRID_INPUTS)),
    arm(sql.sparse_inner_products(**_HYBRID_INPUTS), order="score DESC"),
)

TAGGED_LOAD_SEARCH = sql.hits(
    sql.distances(
        where="list_has_any(q.concepts, a.concepts)",
        documents=sql.deduplicated_feed(
            f"concepts IS NOT NULL AND {sql.sound('content_vec')}", "ASC"
        ),
    )
)


def _dense_vector_error(field: str) -> str:
    return f"""CASE WHEN {field} IS NULL THEN 'missing'
        WHEN len({field}) != {sql.DIMS[field]} THEN 'wrong_dimension'
        WHEN NOT {sql.all_finite(field)} THEN 'not_finite' END"""


VALIDATE_DOCUMENTS = f"""
FROM (
    SELECT feed_id, unnest(['pk', 'title', 'content_vec', 'title_vec', 'sparse_vec']) AS field_name,
        pk, unnest([
            if(coalesce(pk, '') = '', 'missing', NULL),
            if(title IS NULL, 'missing', NULL),
            {_dense_vector_error("content_vec")},
            {_dense_vector_error("title_vec")},
            CASE WHEN sparse_vec IS NULL THEN 'missing'
                WHEN NOT {sql.indices_in_range("sparse_vec")} THEN 'bad_index'
                WHEN NOT {sql.all_finite("map_values(sparse_vec)")} THEN 'not_finite' END]) AS problem
    FROM {_DEDUPLICATED_FEED})
WHERE problem IS NOT NULL"""
