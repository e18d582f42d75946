"""DuckDB reference queries for the jobs in :mod:`vicinal.jobs.maintenance`."""

from vicinal.jobs import sql_parts as sql

_INSERTED_ROWS = f"(FROM {sql.deduplicated_feed(sql.IS_VALID_ROW, 'ASC')} ANTI JOIN articles USING (pk))"

INSERT_DOCUMENTS = f"""
SELECT feed_id, pk, CASE WHEN NOT {sql.IS_VALID_ROW} THEN 'invalid_argument'
    WHEN feed_id IN (SELECT feed_id FROM {_INSERTED_ROWS}) THEN 'ok' ELSE 'already_exists' END AS outcome
FROM {sql.deduplicate_by("article_feed", "feed_id")}"""

UPSERT_DOCUMENTS = f"""
SELECT pk, CASE WHEN feed_id IS NULL THEN 'kept'
        WHEN pk IN (SELECT pk FROM articles) THEN 'replaced' ELSE 'added' END AS change,
    feed_id, title, category, pub_year, content_vec
FROM {sql.upserted(sql.IS_VALID_ROW)}"""

_LOGGED_FIELDS = ("title", "pub_year", "content_vec")


def _outcome_ctes(predicate: str = "true", log: str = "write_log") -> str:
    """Build CTEs ending in ``outcomes``: each write matching ``predicate`` and its ``outcome``."""
    return f"""
    WITH writes AS (
        SELECT *, CASE WHEN op IN ('insert', 'upsert') THEN {list(_LOGGED_FIELDS)}
            WHEN op = 'update' THEN coalesce(set_fields, []) ELSE [] END AS sets
        FROM {sql.deduplicate_by(log, "seq")} WHERE {predicate}
    ), checked AS (
        SELECT *, coalesce(op IN ('insert', 'upsert', 'update', 'delete') AND pk != ''
            AND (title IS NOT NULL OR NOT list_contains(sets, 'title'))
            AND ({sql.sound("content_vec")} OR NOT list_contains(sets, 'content_vec')), false)
            AS sound
        FROM writes
    ), placed AS (
        SELECT *, coalesce(
            last_value(if(sound AND op != 'update', op != 'delete', NULL) IGNORE NULLS) OVER (
                PARTITION BY pk ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            pk IN (SELECT pk FROM articles)) AS was_present
        FROM checked
    ), outcomes AS (
        SELECT *, CASE WHEN NOT sound THEN 'invalid_argument'
            WHEN op = 'insert' AND was_present THEN 'already_exists'
            WHEN op = 'update' AND NOT was_present THEN 'not_found' ELSE 'ok' END AS outcome
        FROM placed
    )"""


def final_state_ctes(predicate: str = "true", log: str = "write_log") -> str:
    """Build CTEs ending in ``states``: the final values of every existing or written key."""
    last_values = ", ".join(
        f"last({name} ORDER BY seq NULLS FIRST) FILTER (list_contains(sets, '{name}')) AS {name}"
        for name in _LOGGED_FIELDS
    )
    return f"""{_outcome_ctes(predicate, log)}, history AS (
        SELECT pk, seq, op, sets, title, pub_year, content_vec FROM outcomes WHERE outcome = 'ok'
        UNION ALL
        SELECT pk, NULL, 'upsert', {list(_LOGGED_FIELDS)}, title, pub_year, content_vec
        FROM articles
    ), states AS (
        SELECT pk, last(op ORDER BY seq NULLS FIRST) != 'delete' AS is_present, {last_values},
            max(seq) AS last_seq, count(seq) AS applied
        FROM history GROUP BY pk
    )"""


FINAL_STATE_CTES = final_state_ctes()

WRITE_OUTCOMES = f"{_outcome_ctes()} SELECT seq, op, pk, outcome FROM outcomes"

WRITE_LOG_REPLAY = f"""{FINAL_STATE_CTES}
SELECT pk, title, pub_year, content_vec, last_seq FROM states WHERE is_present"""

_UPDATED_STATE_CTES = final_state_ctes("op = 'update'")

UPDATE_DOCUMENTS = f"""{_UPDATED_STATE_CTES}
SELECT pk, title, pub_year, content_vec, applied AS updates_applied FROM states"""

DELETE_DOCUMENTS = (
    f"SELECT pk, publisher_id, title FROM {sql.exclude_deleted('articles')}"
)

ADD_COLUMN_BACKFILL = """
SELECT pk, NULL::INTEGER AS priority, 1.5::FLOAT AS boost, rating / 5 AS stars_share,
    if(view_count BETWEEN 0 AND 4294967295, view_count, NULL) AS views_small,
    if(view_count >= 0, view_count, NULL)::DECIMAL(20, 0) AS views_large
FROM articles"""

SCHEMA_MIGRATION = f"""
SELECT pk, title, pub_year, rating AS stars, NULL::INTEGER AS priority FROM articles
UNION ALL SELECT pk, title, pub_year, rating, 5 FROM {_INSERTED_ROWS}"""

OPTIMIZE_COLLECTION = f"""
SELECT pk, feed_id, title, content_vec, coalesce(list_unique(concepts), 0)::INTEGER AS index_entries
FROM {sql.exclude_deleted(sql.upserted(sql.IS_VALID_ROW))}"""

SEARCH_AFTER_WRITES = sql.hits(
    sql.distances(documents=sql.exclude_deleted(sql.upserted(sql.sound("content_vec"))))
)

DROP_AND_REPLACE_INDEX = f"""
SELECT 'no_index' AS stage, * FROM ({sql.hits(sql.distances("title_vec"), 5)})
UNION ALL SELECT 'flat_l2', * FROM ({sql.hits(sql.distances("title_vec", sql.euclidean), 5)})"""
