"""DuckDB reference queries for the jobs in :mod:`vicinal.jobs.clustering`."""

from vicinal.jobs import sql_parts as sql

_VALID_ARTICLES = sql.filter_valid_vectors("articles", "content_vec")
_VALID_REQUESTS = sql.filter_valid_vectors("search_requests", "content_vec")


def _cell_means(assignments: str) -> str:
    return f"""(
        SELECT cell, list(mean ORDER BY dim) AS centre, max(members) AS members FROM (
            SELECT cell, dim, avg(x::DOUBLE) AS mean, count(*) AS members FROM (
                SELECT cell, unnest(content_vec) AS x, generate_subscripts(content_vec, 1) AS dim
                FROM {assignments})
            GROUP BY ALL)
        GROUP BY cell)"""


def nearest_cells(
    relation: str, id_col: str = "pk", num_cells: int = 1, centres: str = "centres_0"
) -> str:
    """Build a subquery joining each row to its ``num_cells`` nearest cells.

    Adds ``cell``, ``distance`` and ``turn``, the cell's 1-based rank by distance.
    """
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {id_col} ORDER BY distance, cell) AS turn FROM (
            SELECT v.*, cell, round({sql.cosine("content_vec", "centre")}, 6) + 0 AS distance
            FROM {relation} v, {centres})
        QUALIFY turn <= {num_cells})"""


CATEGORY_CENTROIDS_CTE = f"""centres_0 AS MATERIALIZED
{_cell_means(f"(SELECT category AS cell, content_vec FROM {_VALID_ARTICLES} WHERE category IS NOT NULL)")}"""


def _k_means_step(step: int) -> str:
    updated_centroids = _cell_means(
        nearest_cells("points", centres=f"centres_{step - 1}")
    )
    return f"""centres_{step} AS MATERIALIZED (
        SELECT cell, coalesce(m.centre, c.centre) AS centre, coalesce(m.members, 0) AS members
        FROM centres_{step - 1} c LEFT JOIN {updated_centroids} m USING (cell))"""


IVF_REFINE_CENTROIDS = f"""
WITH points AS MATERIALIZED (SELECT pk, content_vec FROM {_VALID_ARTICLES}), {CATEGORY_CENTROIDS_CTE},
{", ".join(map(_k_means_step, range(1, 11)))}
SELECT cell, generate_subscripts(centre, 1)::INTEGER AS dim, unnest(centre) AS coordinate, members
FROM centres_10"""

IVF_ASSIGN_CELLS = f"""
WITH {CATEGORY_CENTROIDS_CTE} SELECT pk, cell, distance FROM {nearest_cells(_VALID_ARTICLES)}"""


def _probe_ctes(nprobe: int) -> str:
    return f"""probes AS {nearest_cells(_VALID_REQUESTS, "request_id", nprobe)},
    placed AS {nearest_cells(_VALID_ARTICLES)},
    probed AS (SELECT request_id, pk, probes.turn FROM probes JOIN placed USING (cell))"""


IVF_PROBE_SEARCH = f"""
WITH {CATEGORY_CENTROIDS_CTE}, {_probe_ctes(2)}
{sql.hits(f"(FROM {sql.distances()} SEMI JOIN probed USING (request_id, pk))")}"""

IVF_PROBE_SWEEP = f"""
WITH {CATEGORY_CENTROIDS_CTE}, {_probe_ctes(8)}, truth AS {sql.best(sql.distances())},
found AS (FROM probed SEMI JOIN truth USING (request_id, pk))
SELECT *, hits / nullif(expected, 0) AS recall FROM (
    SELECT nprobe, (SELECT count(*) FROM truth) AS expected,
        (SELECT count(*) FROM found WHERE turn <= nprobe) AS hits,
        (SELECT count(*) FROM probed WHERE turn <= nprobe) AS scanned
    FROM (VALUES (1), (2), (4), (8)) settings(nprobe))"""
