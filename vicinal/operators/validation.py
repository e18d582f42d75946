"""Schema validation for incoming rows."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, transform, transform_values

from vicinal.errors import InvalidArgument
from vicinal.functions import checks
from vicinal.functions.quantization import round_to_half
from vicinal.schema import KEY, Field, Schema

PROBLEMS = "_problems"

MISSING = "missing"
TYPE_MISMATCH = "misfit"

KEY_FIELD = Field(KEY, "string")
# Types with no Spark equivalent, which are stored in a wider type.
_NARROW_TYPES = ("int4", "uint32", "uint64")


def validate_rows(rows: DataFrame, schema: Schema) -> DataFrame:
    """Cast rows to the schema and add a ``_problems`` struct with each field's first error.

    The error codes are ``missing``, ``misfit`` (cannot be cast to the type), ``wrong_dimension``,
    ``bad_index``, ``not_finite`` and ``out_of_range``. Missing columns are treated as null, extra
    columns pass through, and already validated rows are returned unchanged.
    """
    if PROBLEMS in rows.columns:
        return rows
    if KEY not in rows.columns:
        raise InvalidArgument(f"documents need a key column {KEY!r}")
    input_types = dict(rows.dtypes)
    cast_columns = {}
    error_exprs = []
    for field in (KEY_FIELD, *schema):
        expected_type = field.spark_type.simpleString()
        actual_type = input_types.get(field.name)
        raw_sql = f"`{field.name}`" if actual_type else "NULL"
        value_sql = (
            raw_sql
            if actual_type == expected_type
            else f"try_cast({raw_sql} AS {expected_type})"
        )
        field_checks = _build_field_checks(field, value_sql)
        if actual_type not in (None, expected_type):
            field_checks.insert(
                0,
                (
                    _cast_failed_sql(raw_sql, value_sql, actual_type, field),
                    TYPE_MISMATCH,
                ),
            )
        if actual_type != expected_type or field.element_type == "fp16":
            cast_columns[field.name] = _as_stored(field, expr(value_sql))
        if field_checks:
            when_clauses = " ".join(
                f"WHEN {condition} THEN '{error_code}'"
                for condition, error_code in field_checks
            )
            error_exprs.append(f"CASE {when_clauses} END AS `{field.name}`")
    return rows.withColumns(
        {**cast_columns, PROBLEMS: expr(f"struct({', '.join(error_exprs)})")}
    )


def rejection_reason(validated: DataFrame, only: str | None = None) -> Column:
    """Format a validated row's errors as text, such as ``title: missing``; empty if it is valid.

    ``only`` names an array column listing the fields to report. Key errors are always reported.
    """
    message_exprs = []
    for name in validated.schema[PROBLEMS].dataType.names:
        include_sql = (
            "true"
            if only is None or name == KEY
            else f"array_contains({only}, '{name}')"
        )
        message_exprs.append(
            f"if({include_sql}, '{name}: ' || {PROBLEMS}.`{name}`, NULL)"
        )
    return expr(f"concat_ws(', ', {', '.join(message_exprs)})")


def conforming(rows: DataFrame, schema: Schema) -> DataFrame:
    """Return the rows that pass validation."""
    validated = validate_rows(rows, schema)
    return validated.where(rejection_reason(validated) == "").drop(PROBLEMS)


def explode_validation_errors(validated: DataFrame, *columns: str) -> DataFrame:
    """Return ``(*columns, field_name, problem)``, one row per invalid field of a validated row."""
    field_names = validated.schema[PROBLEMS].dataType.names
    stack_args = ", ".join(f"'{name}', {PROBLEMS}.`{name}`" for name in field_names)
    stacked = validated.selectExpr(
        *columns, f"stack({len(field_names)}, {stack_args}) AS (field_name, problem)"
    )
    return stacked.where("problem IS NOT NULL")


def _build_field_checks(field: Field, value_sql: str) -> list[tuple[str, str]]:
    """Return ordered ``(failure condition, error code)`` pairs for a correctly typed value."""
    field_checks = []
    if not field.nullable:
        is_missing_sql = (
            f"coalesce({value_sql}, '') = ''"
            if field is KEY_FIELD
            else f"{value_sql} IS NULL"
        )
        field_checks.append((is_missing_sql, MISSING))
    if field.is_dense:
        field_checks.append(
            (f"array_size({value_sql}) != {field.dims or 0}", "wrong_dimension")
        )
    if field.is_sparse:
        field_checks.append((checks.has_invalid_index(value_sql), "bad_index"))
    if field.is_vector:
        elements_sql = f"map_values({value_sql})" if field.is_sparse else value_sql
        field_checks.append(
            (
                f"{value_sql} IS NOT NULL AND NOT {checks.all_finite(elements_sql)}",
                "not_finite",
            )
        )
        if field.element_type == "fp16":
            field_checks.append((checks.overflows_fp16(elements_sql), "out_of_range"))
    if field.element_type in _NARROW_TYPES:
        elements_sql = (
            value_sql if field.is_dense or field.is_array else f"array({value_sql})"
        )
        field_checks.append(
            (checks.any_out_of_range(elements_sql, field.element_type), "out_of_range")
        )
    return field_checks


def _cast_failed_sql(raw_sql: str, cast_sql: str, raw_type: str, field: Field) -> str:
    if "int" in field.element_type and re.search("float|double|decimal", raw_type):
        return f"NOT try_cast({cast_sql} AS {raw_type}) <=> {raw_sql}"
    if raw_type.startswith("array"):
        return f"NOT array_size(array_compact({raw_sql})) <=> array_size(array_compact({cast_sql}))"
    return f"{raw_sql} IS NOT NULL AND {cast_sql} IS NULL"


def _as_stored(field: Field, value: Column) -> Column:
    """Round fp16 fields to half precision; they stay floats as Spark has no 16-bit float type."""
    if field.element_type != "fp16":
        return value
    if field.is_sparse:
        return transform_values(value, lambda _, weight: round_to_half(weight))
    return transform(value, round_to_half)
