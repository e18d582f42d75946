"""DuckDB reference queries for the final results of the jobs in :mod:`vicinal.jobs.streams`."""

from vicinal.jobs import sql_parts as sql
from vicinal.jobs.clustering_sql import CATEGORY_CENTROIDS_CTE, nearest_cells
from vicinal.jobs.filtered_search_sql import knn_by_publisher
from vicinal.jobs.maintenance_sql import FINAL_STATE_CTES
from vicinal.jobs.text_search_sql import body_postings

STREAM_UPSERT_FEED = f"""
SELECT pk, feed_id, title, pub_year, content_vec FROM {sql.deduplicated_feed(sql.IS_VALID_ROW, "DESC")}"""

STREAM_TEXT_INDEX = (
    f"SELECT term, pk, tf FROM {body_postings(sql.deduplicated_feed('true', 'DESC'))}"
)

_CURRENT_VECTORS = sql.filter_valid_vectors(
    sql.upserted(sql.sound("content_vec")), "content_vec"
)

STREAM_IVF_APPEND = f"""
WITH {CATEGORY_CENTROIDS_CTE} SELECT pk, feed_id, cell FROM {nearest_cells(_CURRENT_VECTORS)}"""

STREAM_WRITE_LOG = f"""{FINAL_STATE_CTES}
SELECT pk, coalesce(is_present, false) AS is_present, title, pub_year, content_vec
FROM (SELECT DISTINCT pk FROM write_log WHERE pk != '')
LEFT JOIN (FROM states WHERE is_present) USING (pk)"""

STREAM_INGEST_COUNTS = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS hour_start,
    count(*) FILTER ({sql.IS_VALID_ROW}) AS success_count,
    count(*) FILTER (NOT {sql.IS_VALID_ROW}) AS error_count
FROM {sql.deduplicate_by("article_feed", "feed_id")} GROUP BY hour_start"""

STREAM_SEARCH_LOG = knn_by_publisher(3, "a.is_public")

STREAM_STANDING_TOPK = sql.hits(
    sql.distances(documents=sql.deduplicated_feed(sql.sound("content_vec"), "DESC"))
)
