"""Parse JSON Lines into typed, validated documents.

If an object has duplicate keys, the last value is used. Spark only supports this through a
session setting, which must be enabled before calling these functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from vicinal.errors import FailedPrecondition
from vicinal.functions.json_values import (
    JSON_TYPES,
    ALLOW_DUPLICATE_KEYS_CONF,
    is_missing_or_null,
    parse_json_object,
    extract_raw_literal,
    cast_member,
)
from vicinal.operators.validation import KEY_FIELD, TYPE_MISMATCH, MISSING, PROBLEMS
from vicinal.plans.joins import lookup_join
from vicinal.plans.sizing import spread
from vicinal.schema import KEY, Schema

MALFORMED = "malformed"
UNKNOWN_COLLECTION = "unknown_collection"
# The field name used to report errors that apply to the whole line.
WHOLE_LINE_FIELD = "*"


def parse_documents(lines: DataFrame, json_column: str, schema: Schema) -> DataFrame:
    """Replace ``json_column`` with the schema's fields and a ``_problems`` struct of errors.

    The result can be passed directly to ``Collection.insert`` or ``Collection.upsert``. JSON
    members that are not in the schema are ignored.
    """
    _require_duplicate_keys_allowed(lines)
    passthrough_columns = [name for name in lines.columns if name != json_column]
    field_values = {}
    error_exprs = [f"if(_members IS NULL, '{MALFORMED}', NULL) AS `{WHOLE_LINE_FIELD}`"]
    for field in (KEY_FIELD, *schema):
        name_sql = f"'{field.name}'"
        column_sql = f"`{field.name}`"
        value_sql = cast_member(
            _field_lookup_sql(name_sql),
            extract_raw_literal("_text", name_sql),
            field.data_type,
            field.dims,
        )
        field_values[field.name] = expr(value_sql)
        error_sql = _field_error_sql(
            name_sql, f"{column_sql} IS NOT NULL", str(field.nullable)
        )
        error_exprs.append(f"if(_members IS NULL, NULL, {error_sql}) AS {column_sql}")
    return (
        lines.select(*passthrough_columns, col(json_column).alias("_text"))
        .withColumn("_members", expr(parse_json_object("_text")))
        .withColumns(field_values)
        .withColumn(PROBLEMS, expr(f"struct({', '.join(error_exprs)})"))
        .drop("_text", "_members")
    )


def find_validation_errors(
    lines: DataFrame, id_column: str, json_column: str, declarations: DataFrame
) -> DataFrame:
    """Validate lines for any number of collections in one pass.

    Both DataFrames need a ``collection_name`` column. ``declarations`` has one row per field, with
    ``field_name``, ``data_type``, ``dims`` and ``is_nullable``. Vectors are always required.
    Returns one ``(id_column, field_name, problem)`` row per error.
    """
    _require_duplicate_keys_allowed(lines)
    nullable_sql = (
        "is_nullable AND data_type NOT RLIKE '^(vector|sparse)_' AS is_nullable"
    )
    field_struct = f"struct(field_name, data_type, dims, {nullable_sql})"
    key_struct = f"struct('{KEY}' AS field_name, 'string' AS data_type, 0 AS dims, false AS is_nullable)"
    schemas = declarations.groupBy("collection_name").agg(
        expr(f"array_append(collect_list({field_struct}), {key_struct}) AS _fields")
    )
    lines = spread(lines.select(id_column, json_column, "collection_name"))
    lines_with_schema = lookup_join(
        lines, schemas, "collection_name", id_column, "left"
    )
    member_sql = _field_lookup_sql("f.field_name")
    literal_sql = extract_raw_literal(json_column, "f.field_name")
    type_checks = " ".join(
        f"WHEN '{data_type}' THEN {cast_member(member_sql, literal_sql, data_type, 'f.dims')} IS NOT NULL"
        for data_type in JSON_TYPES
    )
    error_sql = _field_error_sql(
        "f.field_name", f"CASE f.data_type {type_checks} END", "f.is_nullable"
    )
    error_array_sql = f"""CASE
        WHEN _fields IS NULL THEN array({_error_struct_sql(f"'{WHOLE_LINE_FIELD}'", f"'{UNKNOWN_COLLECTION}'")})
        WHEN _members IS NULL THEN array({_error_struct_sql(f"'{WHOLE_LINE_FIELD}'", f"'{MALFORMED}'")})
        ELSE transform(_fields, f -> {_error_struct_sql("f.field_name", error_sql)}) END"""
    parsed = lines_with_schema.selectExpr(
        id_column,
        json_column,
        "_fields",
        f"{parse_json_object(json_column)} AS _members",
    )
    return parsed.selectExpr(id_column, f"inline_outer({error_array_sql})").where(
        "problem IS NOT NULL"
    )


def _require_duplicate_keys_allowed(lines: DataFrame) -> None:
    if lines.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_CONF).lower() != "true":
        raise FailedPrecondition(
            f"set {ALLOW_DUPLICATE_KEYS_CONF} to read JSON documents"
        )


def _field_lookup_sql(name_sql: str) -> str:
    return f"try_element_at(_members, {name_sql})"


def _error_struct_sql(name_sql: str, error_sql: str) -> str:
    return f"struct({name_sql} AS field_name, {error_sql} AS problem)"


def _field_error_sql(name_sql: str, type_check_sql: str, nullable_sql: str) -> str:
    """Build a SQL expression for a field's validation error, which is NULL if it is valid."""
    return f"""CASE
        WHEN {is_missing_or_null(_field_lookup_sql(name_sql))} THEN if({nullable_sql}, NULL, '{MISSING}')
        WHEN ({type_check_sql}) IS NOT TRUE THEN '{TYPE_MISMATCH}'
        WHEN {name_sql} = '{KEY}' AND string({_field_lookup_sql(name_sql)}) = '' THEN '{MISSING}' END"""
