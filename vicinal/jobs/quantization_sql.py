"""DuckDB reference queries for the jobs in :mod:`vicinal.jobs.quantization`."""

from vicinal.jobs import sql_parts as sql

_VALID_ARTICLES = f"""(
    SELECT pk, content_vec AS vec, {sql.max_abs("content_vec")} AS m
    FROM {sql.filter_valid_vectors("articles", "content_vec")})"""
_VALID_VECTORS = f"""(
    SELECT *, {sql.max_abs("vec")} AS m FROM field_vectors
    WHERE len(vec) > 0 AND {sql.all_finite("vec")})"""


def _quantized_codes(max_code: int) -> str:
    return f"[{sql.code('x', max_code)} FOR x IN vec]"


def _quantized_articles(max_code: int) -> str:
    return f"(SELECT pk, {_quantized_codes(max_code)} AS content_vec FROM {_VALID_ARTICLES})"


_FP16_VALUES = f"[{sql.half('x')} FOR x IN vec]"

QUANTIZE_INT8 = f"SELECT pk, m / 127 AS scale, {_quantized_codes(127)}::TINYINT[] AS codes FROM {_VALID_ARTICLES}"

QUANTIZE_INT4 = f"""
SELECT spec_id, pk, m / 7 AS scale, {_quantized_codes(7)}::TINYINT[] AS codes FROM {_VALID_VECTORS}"""

QUANTIZE_FP16 = f"""
SELECT spec_id, pk, m >= 65520 AS overflowed, if(m < 65520, {_FP16_VALUES}, NULL)::FLOAT[] AS halves
FROM {_VALID_VECTORS}"""

QUANTIZATION_ERROR_REPORT = f"""
WITH coordinates AS (SELECT spec_id, pk, m, unnest(vec)::DOUBLE AS x FROM {_VALID_VECTORS}),
restored AS (
    SELECT *, 'int8' AS kind, {sql.code("x", 127)} * m / 127 AS y FROM coordinates
    UNION ALL SELECT *, 'int4', {sql.code("x", 7)} * m / 7 FROM coordinates
    UNION ALL SELECT *, 'fp16', {sql.half("x")} FROM coordinates WHERE m < 65520
)
SELECT spec_id, kind, count(DISTINCT pk) AS vector_count,
    round(avg(abs(x - y)), 12) AS mean_abs_error, round(max(abs(x - y)), 12) AS max_abs_error
FROM restored GROUP BY ALL"""

KNN_FP16 = f"""
WITH halved AS MATERIALIZED (SELECT pk, {_FP16_VALUES} AS content_vec FROM {_VALID_ARTICLES} WHERE m < 65520)
{sql.hits(sql.distances(documents="halved"))}"""

KNN_INT8_REFINE = f"""
WITH candidates AS {sql.best(sql.distances(documents=_quantized_articles(127)), 20)}
{sql.hits(f"(FROM {sql.distances()} SEMI JOIN candidates USING (request_id, pk))")}"""

REFINE_RECALL_SWEEP = f"""
WITH truth AS {sql.best(sql.distances())},
candidates AS (
    SELECT 8 AS bits, * FROM {sql.best(sql.distances(documents=_quantized_articles(127)), 40)}
    UNION ALL SELECT 4, * FROM {sql.best(sql.distances(documents=_quantized_articles(7)), 40)}
), found AS (FROM candidates SEMI JOIN truth USING (request_id, pk))
SELECT *, hits / nullif(expected, 0) AS recall FROM (
    SELECT b.bits, refine, (SELECT count(*) FROM truth) AS expected,
        (SELECT count(*) FROM found WHERE found.bits = b.bits AND rank <= 10 * refine) AS hits
    FROM (VALUES (8), (4)) b(bits), (VALUES (1), (2), (4)) r(refine))"""
