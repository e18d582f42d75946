"""DuckDB reference queries for the jobs in :mod:`vicinal.jobs.text_search`."""

from vicinal.jobs import sql_parts as sql


def body_postings(documents: str = "articles") -> str:
    return f"""(
        SELECT term, pk, count(*)::INTEGER AS tf
        FROM (SELECT pk, unnest({sql.terms("body")}) AS term FROM {documents}) GROUP BY ALL)"""


def _request_terms(column: str, stop_word: str = "") -> str:
    return f"""(
        SELECT DISTINCT request_id, unnest({sql.terms(column, stop_word)}) AS term
        FROM search_requests)"""


TEXT_INDEX_BUILD = f"""
SELECT term, pk, tf, (sum(tf) OVER (PARTITION BY pk))::INTEGER AS doc_length,
    count(*) OVER (PARTITION BY term) AS doc_freq
FROM {body_postings()}"""

TEXT_INDEX_REFRESH = f"""
SELECT term, count(*) AS doc_freq, sum(tf)::BIGINT AS total_tf
FROM {body_postings(sql.exclude_deleted(sql.upserted("true")))} GROUP BY term"""

# DuckDB lowercases one character at a time, so two Unicode special casing rules are applied
# explicitly: a dotted capital I keeps its dot, and a word-final sigma takes its final form.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_IGNORABLE = r"\p{Mn}\p{Me}\p{Lm}"
_FINAL_SIGMA = (
    f"([{_CASED}][{_IGNORABLE}]*)Σ([{_IGNORABLE}]*(?:[^{_CASED}{_IGNORABLE}]|$))"
)

TEXT_DICTIONARY_UNICODE = rf"""
SELECT lower(replace(regexp_replace(word, '{_FINAL_SIGMA}', '\1ς\2', 'g'), 'İ', 'i' || chr(775)))
        AS term,
    count(DISTINCT doc_id) AS doc_freq, count(*) AS total_tf
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[\pL\pM\pN]+')) AS word FROM documents)
GROUP BY term"""

TEXT_BOOLEAN_MATCH = f"""
SELECT request_id, pk
FROM (SELECT *, count(*) OVER (PARTITION BY request_id) AS required
      FROM {_request_terms("fts_expr", "AND")})
JOIN {body_postings()} USING (term)
GROUP BY request_id, pk, required HAVING count(*) = required"""

TEXT_INDEX_MATCH = TEXT_BOOLEAN_MATCH

_BM25_WEIGHTS = f"""(
    WITH totals AS (SELECT count(*) AS n, avg(len({sql.terms("body")})) AS avgdl FROM articles)
    SELECT pk, term, ln(1 + (n - doc_freq + 0.5::DOUBLE) / (doc_freq + 0.5::DOUBLE))
        * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * doc_length / avgdl)) AS weight
    FROM ({TEXT_INDEX_BUILD}), totals)"""

BM25_SCORES = f"""(
    SELECT request_id, pk, round(sum(weight), 6) AS score
    FROM {_request_terms("match_text")} JOIN {_BM25_WEIGHTS} USING (term) GROUP BY ALL)"""

TEXT_BM25_TOPK = sql.hits(BM25_SCORES, order="score DESC")

TEXT_INDEX_SEARCH = TEXT_BM25_TOPK

BM25_SPARSE_ENCODE = f"""
SELECT pk, dense_rank() OVER (ORDER BY term) - 1 AS sparse_index, term, weight
FROM {_BM25_WEIGHTS}"""
