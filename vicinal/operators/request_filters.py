"""Parse and apply filters for batches in which each request has its own filter string.

The strings are row data, possibly millions of them, so they cannot each become a Spark plan.
Regular expressions parse them into columns of bounds and values instead. A filter is either blank
or a list of clauses joined by ``AND``::

    category = 'science'                      a string field
    year >= 2020, year > 2019                 an integer field
    concepts CONTAIN_ANY ('physics', 'art')   a list of strings
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
    zeroifnull,
)

from vicinal.errors import NotSupported
from vicinal.operators.batch import QueryBatch
from vicinal.operators.conditions import at_least, contains_any_of_each
from vicinal.schema import INTEGER_RANGES, Field, Schema

_STRING_LITERAL_PATTERN = "'[^']*+'"
_LOWER_BOUND_PATTERN = r"\s*>=?\s*[+-]?\d++"
_CLAUSE_SUFFIX_PATTERNS = {
    "string": rf"\s*=\s*{_STRING_LITERAL_PATTERN}",
    "int32": _LOWER_BOUND_PATTERN,
    "int64": _LOWER_BOUND_PATTERN,
    "uint32": _LOWER_BOUND_PATTERN,
    "array_string": rf"\s+CONTAIN_ANY\s*\(\s*{_STRING_LITERAL_PATTERN}(?:\s*,\s*{_STRING_LITERAL_PATTERN})*+\s*\)",
}


def is_valid_filter(filter_col: str, fields: Schema) -> Column:
    """Check whether ``filter_col`` is null, blank, or a well-formed filter on ``fields``."""
    clause = _clause_pattern(fields)
    filter_pattern = rf"\A\s*+(?:{clause}(?:\s*\bAND\s+{clause})*+)?\s*\z"
    return coalesce(filter_col, lit("")).rlike(filter_pattern)


def parse_filter_fields(text: str, schema: Schema) -> list[Field]:
    """Return the fields that a filter string references.

    The list is empty if the filter does not match this grammar or SQL would parse it differently.
    """
    supported_fields = [
        field for field in schema if field.data_type in _CLAUSE_SUFFIX_PATTERNS
    ]
    clause = _clause_pattern(Schema(supported_fields))
    # In SQL, a backslash in quotes escapes the next character.
    if "\\" in text or not re.fullmatch(
        rf" *{clause}(?: +AND +{clause})* *", text, re.ASCII
    ):
        return []
    field_names = {
        re.match(r"\w*", match)[0] for match in re.findall(clause, text, re.ASCII)
    }
    return [field for field in supported_fields if field.name in field_names]


def apply_request_filters(
    batch: QueryBatch, filter_col: str, fields: Schema
) -> QueryBatch:
    """Add each request's filter to the batch.

    Requests are dropped if their filter is invalid or has a lower bound above the int64 range.
    """
    all_clauses = regexp_extract_all(filter_col, lit(_clause_pattern(fields)), 0)
    clauses_col = f"_clauses_of_{filter_col}"
    requests = batch.frame.where(is_valid_filter(filter_col, fields)).withColumn(
        clauses_col, all_clauses
    )
    conditions = list(batch.where)
    for field in fields:
        clauses = _clauses_for_field(clauses_col, field)
        if field.is_numeric:
            bound = array_max(transform(clauses, _parse_inclusive_bound))
            requests = requests.where(zeroifnull(bound) <= INTEGER_RANGES["int64"][1])
            conditions.append(at_least(field.name, bound.try_cast("bigint")))
        else:
            conditions.append(
                contains_any_of_each(
                    field.name, transform(clauses, _extract_quoted_values)
                )
            )
    return batch.but(frame=requests, where=conditions)


def _clause_pattern(fields: Schema) -> str:
    for field in fields:
        if field.data_type not in _CLAUSE_SUFFIX_PATTERNS:
            raise NotSupported(
                f"requests cannot filter on {field.data_type} field {field.name!r}"
            )
    return (
        "(?:"
        + "|".join(
            field.name + _CLAUSE_SUFFIX_PATTERNS[field.data_type] for field in fields
        )
        + ")"
    )


def _clauses_for_field(clauses_col: str, field: Field) -> Column:
    return F.filter(clauses_col, lambda clause: clause.rlike(rf"\A{field.name}[\s=>]"))


def _extract_quoted_values(clause: Column) -> Column:
    return regexp_extract_all(clause, lit("'([^']*)'"), 1)


def _parse_inclusive_bound(clause: Column) -> Column:
    """Return the clause's inclusive lower bound, as a decimal so large literals do not overflow."""
    int64_min, int64_max = INTEGER_RANGES["int64"]
    literal = regexp_extract(clause, r"[+-]?\d+\z", 0)
    saturated = when(literal.startswith("-"), expr(f"{int64_min - 1}BD"))
    number = coalesce(
        literal.try_cast("decimal(30, 0)"), saturated, expr(f"{int64_max + 1}BD")
    )
    return greatest(
        number + when(clause.contains(">="), 0).otherwise(1), lit(int64_min)
    )
