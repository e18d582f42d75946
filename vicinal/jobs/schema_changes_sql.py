"""DuckDB reference queries for the jobs in :mod:`vicinal.jobs.schema_changes`."""

from vicinal.jobs.maintenance_sql import FINAL_STATE_CTES, final_state_ctes

_SCHEMA_CHANGE_TIME = "epoch_us(TIMESTAMP '2026-03-08 00:00:00')"
_ISSUED_AFTER_CHANGE = f"epoch_us(issued_at) >= {_SCHEMA_CHANGE_TIME}"
_TWO_RUN_LOG = f"""(
    SELECT * REPLACE (dense_rank() OVER (ORDER BY {_ISSUED_AFTER_CHANGE}, seq) AS seq) FROM write_log)"""


def _state_at_change(cutoff_seq_query: str) -> str:
    """Build a subquery for each key's year as of the cutoff sequence number.

    ``rewritten`` flags keys that were inserted, upserted or deleted after the cutoff.
    """
    return f"""(
        SELECT pk, bool_or(later AND op != 'update') AS rewritten,
            last(pub_year ORDER BY seq NULLS FIRST)
                FILTER (NOT later AND list_contains(sets, 'pub_year')) AS year_then
        FROM (SELECT *, coalesce(seq > ({cutoff_seq_query}), seq IS NOT NULL) AS later FROM history)
        GROUP BY pk)"""


_FIRST_RUN_MAX_SEQ = (
    f"SELECT max(seq) FROM {_TWO_RUN_LOG} WHERE NOT {_ISSUED_AFTER_CHANGE}"
)

WRITE_LOG_SCHEMA_CHANGE = f"""{final_state_ctes(log=_TWO_RUN_LOG)}
SELECT pk, title, pub_year AS release_year, if(rewritten, NULL, year_then) AS first_year,
    if(rewritten, NULL, 0)::BIGINT AS view_count, content_vec
FROM states JOIN {_state_at_change(_FIRST_RUN_MAX_SEQ)} USING (pk) WHERE is_present"""

_MAX_SEQ_BEFORE_CHANGE = (
    f"SELECT max(seq) FROM write_log WHERE epoch_us(arrived_at) < {_SCHEMA_CHANGE_TIME}"
)

STREAM_SCHEMA_CHANGE = f"""{FINAL_STATE_CTES}
SELECT pk, title, pub_year AS release_year, if(rewritten, NULL, 0)::BIGINT AS view_count,
    content_vec
FROM states JOIN {_state_at_change(_MAX_SEQ_BEFORE_CHANGE)} USING (pk) WHERE is_present"""
