"""SQL fragments shared by the DuckDB reference queries. They favour readability over speed."""

from __future__ import annotations

DIMS = {"content_vec": 64, "title_vec": 32, "embedding": 64}


def all_finite(values: str) -> str:
    return f"len(list_filter({values}, lambda x: isfinite(x))) = len({values})"


def is_valid_dense(vector: str, dims: int | str) -> str:
    return f"coalesce(len({vector}) = {dims} AND {all_finite(vector)}, false)"


def indices_in_range(vector: str) -> str:
    return (
        f"len(list_filter(map_keys({vector}), lambda i: i < 0 OR i > 4294967295)) = 0"
    )


def is_valid_sparse(vector: str) -> str:
    return f"coalesce({all_finite(f'map_values({vector})')} AND {indices_in_range(vector)}, false)"


def sound(column: str) -> str:
    """Build a predicate that checks a vector column, such as ``a.title_vec``, is valid."""
    field = column.rpartition(".")[2]
    return (
        is_valid_sparse(column)
        if field == "sparse_vec"
        else is_valid_dense(column, DIMS[field])
    )


def filter_valid_vectors(table: str, *fields: str) -> str:
    return f"(SELECT * FROM {table} WHERE {' AND '.join(map(sound, fields))})"


def dot(left: str, right: str) -> str:
    return f"list_inner_product(({left})::DOUBLE[], ({right})::DOUBLE[])"


def cosine(left: str, right: str) -> str:
    norm_product = f"sqrt({dot(left, left)}) * sqrt({dot(right, right)})"
    return f"(1 - coalesce({dot(left, right)} / nullif({norm_product}, 0), 0))"


def euclidean(left: str, right: str) -> str:
    return f"list_distance(({left})::DOUBLE[], ({right})::DOUBLE[])"


def one_minus_dot(left: str, right: str) -> str:
    return f"(1 - {dot(left, right)})"


def best(
    scored: str, k: int | str = 10, by: str = "request_id", order: str = "score"
) -> str:
    """Select the top ``k`` rows per request and add their ``rank``."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY {order}, pk)::INTEGER AS rank
        FROM {scored} QUALIFY rank <= {k})"""


def distances(
    field: str = "content_vec",
    measure=cosine,
    where: str = "true",
    documents: str = "articles",
    requests: str = "search_requests",
    columns: str = "q.request_id",
) -> str:
    """Compute the rounded ``score`` of each request ``q`` and document ``a`` matching ``where``."""
    return f"""(
        SELECT {columns}, a.pk, round({measure(f"q.{field}", f"a.{field}")}, 6) + 0 AS score
        FROM {filter_valid_vectors(requests, field)} q JOIN {filter_valid_vectors(documents, field)} a
        ON {where})"""


def sparse_inner_products(
    where: str = "true",
    documents: str = "articles",
    requests: str = "search_requests",
    columns: str = "q.request_id",
) -> str:
    """Compute the rounded inner product ``score`` of pairs sharing an index and matching ``where``."""

    def explode_entries(table: str) -> str:
        return f"""(
            SELECT *, unnest(map_keys(sparse_vec)) AS dim, unnest(map_values(sparse_vec)) AS w
            FROM {filter_valid_vectors(table, "sparse_vec")})"""

    return f"""(
        SELECT {columns}, a.pk, round(sum(q.w::DOUBLE * a.w::DOUBLE), 6) + 0 AS score
        FROM {explode_entries(requests)} q JOIN {explode_entries(documents)} a ON q.dim = a.dim AND {where}
        GROUP BY ALL)"""


def hits(
    scored: str, k: int | str = 10, by: str = "request_id", order: str = "score"
) -> str:
    """Select the top ``k`` rows per request in the standard search result schema."""
    return f"SELECT {by}, rank, pk, score FROM {best(scored, k, by, order)}"


def terms(text: str, stop_word: str = "") -> str:
    tokens = f"regexp_extract_all(coalesce({text}, ''), '[A-Za-z0-9]+')"
    return f"[lower(word) FOR word IN {tokens} IF word != '{stop_word}']"


def max_abs(vector: str) -> str:
    return f"list_max([abs(x::DOUBLE) FOR x IN {vector}])"


def code(x: str, max_code: int | str) -> str:
    """Quantize a coordinate to an integer code. Requires a column ``m`` from :func:`max_abs`."""
    return f"if(m = 0, 0, round(({max_code} * {x}::DOUBLE) / m))"


def half(x: str) -> str:
    """Round to half precision: 11 significant bits, with a minimum step of 2^-24."""
    step = f"pow(2, floor(log2(greatest(abs({x}::DOUBLE), pow(2, -14)))) - 10)"
    return f"(round_even({x}::DOUBLE / {step}, 0) * {step})"


def deduplicated_feed(condition: str, direction: str) -> str:
    """Select the first (``ASC``) or last (``DESC``) feed row per key that matches ``condition``."""
    return f"""(
        SELECT * FROM article_feed WHERE pk != '' AND {condition}
        QUALIFY row_number() OVER (PARTITION BY pk ORDER BY feed_id {direction}) = 1)"""


def upserted(condition: str, target_table: str = "articles") -> str:
    """Select the target rows after upserting the feed; ``feed_id`` is null for untouched rows."""
    return f"""(
        SELECT * FROM {deduplicated_feed(condition, "DESC")}
        UNION ALL BY NAME
        SELECT s.* FROM {target_table} s ANTI JOIN {deduplicated_feed(condition, "DESC")} w ON s.pk = w.pk)"""


def exclude_deleted(documents: str) -> str:
    return f"""(
        SELECT d.* FROM {documents} d
        ANTI JOIN (SELECT pk FROM write_log WHERE op = 'delete') w ON d.pk = w.pk)"""


def deduplicate_by(table: str, id_col: str) -> str:
    return f"(SELECT DISTINCT ON ({id_col}) * FROM {table})"


IS_VALID_ROW = f"""(coalesce(pk != '', false) AND title IS NOT NULL
    AND {sound("content_vec")} AND {sound("title_vec")} AND {sound("sparse_vec")})"""
MIN_YEAR_FILTER = "(q.min_year IS NULL OR a.pub_year >= q.min_year)"
