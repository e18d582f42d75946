"""DuckDB reference queries for the jobs in :mod:`vicinal.jobs.declared_collections`."""

CREATE_COLLECTIONS = """
SELECT collection_name, field_name,
    row_number() OVER (PARTITION BY collection_name ORDER BY spec_id)::INTEGER AS field_no,
    data_type, dims,
    coalesce(is_nullable, false) AND data_type NOT IN ('vector_fp32', 'sparse_fp32') AS is_nullable,
    coalesce(metric, CASE data_type WHEN 'vector_fp32' THEN 'cosine'
        WHEN 'sparse_fp32' THEN 'ip' END) AS metric,
    coalesce(index_type, if(data_type IN ('vector_fp32', 'sparse_fp32'), 'hnsw', NULL))
        AS index_type
FROM field_specs"""

_NUMBER_TYPES = {
    "int32": "INTEGER",
    "int64": "BIGINT",
    "uint32": "UINTEGER",
    "uint64": "UBIGINT",
    "float": "FLOAT",
    "double": "DOUBLE",
}


def _matches_type(value: str, data_type: str) -> str:
    if data_type in ("string", "bool"):
        return f"json_type({value}) = '{'VARCHAR' if data_type == 'string' else 'BOOLEAN'}'"
    cast_expr = f"try_cast({value}::VARCHAR AS {_NUMBER_TYPES[data_type]})"
    if data_type in ("float", "double"):
        return f"(json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite({cast_expr}))"
    return f"(json_type({value}) IN ('BIGINT', 'UBIGINT') AND {cast_expr} IS NOT NULL)"


def _all_match_type(container_type: str, json_path: str, data_type: str) -> str:
    mismatches = f"[1 FOR e IN json_extract(member, '{json_path}') IF {_matches_type('e', data_type)} IS NOT TRUE]"
    return f"json_type(member) = '{container_type}' AND len({mismatches}) = 0"


def _extract_last_member(key_expr: str) -> str:
    reverse_index = f"list_position(list_reverse(json_keys(document)), {key_expr})"
    return f"json_extract(document, '$.*')[-{reverse_index}]"


_SCALAR_CASES = " ".join(
    f"WHEN '{data_type}' THEN {_matches_type('member', data_type)}"
    for data_type in ("string", "bool", *_NUMBER_TYPES)
)
_ARRAY_CASES = " ".join(
    f"WHEN 'array_{element_type}' THEN {_all_match_type('ARRAY', '$[*]', element_type)}"
    for element_type in ("string", "int32", "int64", "float")
)

_FIELD_ERROR_CTES = f"""
WITH declared AS (
    SELECT collection_name, field_name, data_type, dims,
        is_nullable AND data_type NOT IN ('vector_fp32', 'sparse_fp32') AS is_nullable
    FROM field_specs
    UNION SELECT collection_name, 'pk', 'string', NULL, false FROM field_specs
), parsed AS MATERIALIZED (
    SELECT line_id, collection_name, if(json_valid(json_text), json_text, NULL)::JSON AS document,
        CASE WHEN (collection_name IN (SELECT collection_name FROM field_specs)) IS NOT TRUE
            THEN 'unknown_collection'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed' END AS problem
    FROM import_lines
), members AS MATERIALIZED (
    SELECT line_id, declared.*, {_extract_last_member("'pk'")} ->> '$' AS pk,
        {_extract_last_member("field_name")} AS member
    FROM parsed JOIN declared USING (collection_name) WHERE problem IS NULL
), faults AS (
    FROM (
        SELECT line_id, '*' AS field_name, problem FROM parsed
        UNION ALL
        SELECT line_id, field_name, CASE
            WHEN coalesce(json_type(member), 'NULL') = 'NULL' THEN if(is_nullable, NULL, 'missing')
            WHEN (CASE data_type {_SCALAR_CASES} {_ARRAY_CASES}
                WHEN 'vector_fp32'
                    THEN {_all_match_type("ARRAY", "$[*]", "float")} AND json_array_length(member) = dims
                WHEN 'sparse_fp32' THEN {_all_match_type("OBJECT", "$.*", "float")} AND len([
                    1 FOR k IN json_keys(member)
                    IF NOT regexp_full_match(k, '[0-9]+') OR try_cast(k AS UINTEGER) IS NULL]) = 0
                END) IS NOT TRUE THEN 'misfit'
            WHEN field_name = 'pk' AND pk = '' THEN 'missing' END
        FROM members)
    WHERE problem IS NOT NULL
)"""

JSON_FIELD_ERRORS = (
    f"{_FIELD_ERROR_CTES} SELECT line_id, field_name, problem FROM faults"
)

JSON_IMPORT_COLLECTIONS = f"""{_FIELD_ERROR_CTES}, kept AS (
    SELECT min(line_id) AS line_id FROM members ANTI JOIN faults USING (line_id)
    GROUP BY collection_name, pk
)
SELECT collection_name, pk, field_name, line_id,
    if(data_type IN ('string', 'bool', 'int32', 'int64', 'uint32', 'uint64'), member ->> '$', NULL)
        AS text_value,
    CASE data_type WHEN 'float' THEN try_cast(member::VARCHAR AS FLOAT)::DOUBLE
        WHEN 'double' THEN try_cast(member::VARCHAR AS DOUBLE) END AS float_value,
    (CASE json_type(member) WHEN 'ARRAY' THEN json_array_length(member)
        WHEN 'OBJECT' THEN len(json_keys(member)) END)::INTEGER AS entries
FROM members JOIN kept USING (line_id) WHERE field_name != 'pk'"""
