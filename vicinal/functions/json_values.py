"""SQL expressions for strictly typed JSON parsing: values must match their declared type.

``from_json`` would coerce ``17`` to a string. Variants preserve the original JSON type, so
nothing is coerced.
"""

from __future__ import annotations

from vicinal.errors import NotSupported
from vicinal.functions import checks
from vicinal.schema import SPARK_TYPES

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_NUMERIC_TYPE_PATTERN = "BIGINT|DOUBLE|DECIMAL[(0-9,)]+"
# Accepted schema_of_variant results for a single value of each type. Integer literals are
# BIGINT unless they exceed 63 bits.
_VARIANT_TYPE_PATTERNS = {
    "string": "STRING",
    "bool": "BOOLEAN",
    "int32": "BIGINT",
    "int64": "BIGINT",
    "uint32": "BIGINT",
    "uint64": "BIGINT|DECIMAL[(](19|20),0[)]",
    "float": _NUMERIC_TYPE_PATTERN,
    "double": _NUMERIC_TYPE_PATTERN,
    "fp32": _NUMERIC_TYPE_PATTERN,
    "fp64": _NUMERIC_TYPE_PATTERN,
}
JSON_TYPES = (
    *("string", "bool", "int32", "int64", "uint32", "uint64", "float", "double"),
    *(
        "array_string",
        "array_bool",
        "array_int32",
        "array_int64",
        "array_float",
        "array_double",
    ),
    *("vector_fp32", "vector_fp64", "sparse_fp32"),
)


def parse_json_object(json_text: str) -> str:
    """Parse a JSON object into a ``map<string, variant>``.

    Evaluates to null unless the input is exactly one object. Duplicate keys are allowed only
    if the session enables ``ALLOW_DUPLICATE_KEYS_CONF``, in which case the last value is used.
    """
    # The parser ignores trailing content after a complete value. To detect it, wrap the input
    # in an array with its checksum, which is the second element only if the input is one value.
    checksum = f"xxhash64({json_text})"
    parsed_pair = f"try_parse_json(concat('[', {json_text}, ',', {checksum}, ']'))"
    checksum_matches = f"try_variant_get(pair, '$[1]', 'bigint') = {checksum}"
    members = "try_variant_get(pair, '$[0]', 'map<string, variant>')"
    return _let("pair", parsed_pair, f"if({checksum_matches}, {members}, NULL)")


def is_missing_or_null(member: str) -> str:
    """Check whether the member is missing or JSON null."""
    return f"({member} IS NULL OR is_variant_null({member}))"


def extract_raw_literal(json_text: str, key: str) -> str:
    """Extract the raw text of the last value for ``key`` in a JSON object."""
    members = f"map_entries(from_json({json_text}, 'map<string, string>'))"
    return f"try_element_at(filter({members}, each -> each.key = {key}), -1).value"


def cast_member(
    member: str, raw_literal: str, data_type: str, dims: int | str | None = None
) -> str:
    """Cast a member, whose source text is ``raw_literal``, to ``data_type``; null if invalid."""
    if data_type not in JSON_TYPES:
        raise NotSupported(f"{data_type} fields cannot be read from JSON")
    if data_type == "sparse_fp32":
        return _cast_sparse_vector(member)
    container_type, _, element_type = data_type.rpartition("_")
    values = "typed" if container_type else "array(typed)"
    if container_type == "vector":
        is_valid = checks.is_valid_dense(values, dims or "NULL")
    elif element_type in ("float", "double"):
        is_valid = checks.all_finite(values)
    elif element_type in ("uint32", "uint64"):
        # Variants drop an all-zero fractional part, so check the raw literal beyond 63 bits.
        is_integer = f"({_matches_variant_type(member, 'BIGINT')} OR {raw_literal} RLIKE '^[0-9]+$')"
        is_valid = (
            f"NOT {checks.any_out_of_range(values, element_type)} AND {is_integer}"
        )
    else:
        is_valid = f"forall({values}, item -> item IS NOT NULL)"
    pattern = (
        f"ARRAY<(VOID|{_VARIANT_TYPE_PATTERNS[element_type]})>"
        if container_type
        else _VARIANT_TYPE_PATTERNS[element_type]
    )
    cast_expr = (
        f"try_variant_get({member}, '$', '{SPARK_TYPES[data_type].simpleString()}')"
    )
    return _let(
        "typed",
        cast_expr,
        f"if({_matches_variant_type(member, pattern)} AND {is_valid}, typed, NULL)",
    )


def _cast_sparse_vector(member: str) -> str:
    entries = f"try_variant_get({member}, '$', 'map<string, variant>')"
    indices = "try_cast(map_keys(entries) AS array<bigint>)"
    weights = "try_cast(map_values(entries) AS array<float>)"
    is_valid = rf"""forall(map_keys(entries), name -> name RLIKE r'\A0*[0-9]{{1,10}}\z')
        AND NOT {checks.any_out_of_range(indices, "uint32")}
        AND size(array_distinct({indices})) = size(entries)
        AND forall(map_values(entries), number -> {_matches_variant_type("number", _NUMERIC_TYPE_PATTERN)})
        AND {checks.all_finite("weights")}"""
    vector = f"if({is_valid}, map_from_arrays({indices}, weights), NULL)"
    return _let("entries", entries, _let("weights", weights, vector))


def _matches_variant_type(member: str, pattern: str) -> str:
    return f"schema_of_variant({member}) RLIKE '^({pattern})$'"


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
