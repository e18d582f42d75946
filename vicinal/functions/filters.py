"""Filters that apply to an entire search, expressed so Spark can push them down to the scan."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_overlap, expr, lit

from vicinal.errors import InvalidArgument
from vicinal.functions.vectors import ColumnOrName

_QUOTED_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*["]"""
# Match string literals first so that keywords inside them are not rewritten.
_CONTAIN_ANY_PATTERN = re.compile(
    rf"""{_QUOTED_STRING_PATTERN}|(?P<field>\w+)\s+CONTAIN_ANY\s*\((?P<values>(?:{_QUOTED_STRING_PATTERN}|[^'")])*)\)""",
    re.IGNORECASE,
)


def contain_any(array_col: ColumnOrName, values: Iterable) -> Column:
    """Check whether the array contains at least one of ``values``. Never evaluates to null."""
    return arrays_overlap(array_col, array(*map(lit, values))).eqNullSafe(True)


def filter_to_sql(
    expression: str, resolve_clause: Callable[[str, str], str | None] | None = None
) -> str:
    """Translate a filter to Spark SQL by rewriting its ``field CONTAIN_ANY (...)`` clauses.

    ``resolve_clause`` receives a clause's field and raw value list and may return custom SQL.
    """

    def rewrite_clause(match: re.Match) -> str:
        field, values = match["field"], match["values"]
        if field is None:
            return match[0]
        resolved_sql = resolve_clause and resolve_clause(field, values)
        return resolved_sql or f"(arrays_overlap({field}, array({values})) <=> true)"

    return (
        _CONTAIN_ANY_PATTERN.sub(rewrite_clause, expression)
        if expression.strip()
        else "true"
    )


def find_contain_any_clauses(expression: str) -> list[tuple[str, str]]:
    """Return the field and raw value list of each ``CONTAIN_ANY`` clause in a filter."""
    return [clause for clause in _CONTAIN_ANY_PATTERN.findall(expression) if clause[0]]


def filter_to_column(condition: Column | str) -> Column:
    return expr(filter_to_sql(condition)) if isinstance(condition, str) else condition


def apply_filter(documents: DataFrame, condition: Column | str | None) -> DataFrame:
    """Filter documents by a Column or a string such as ``year >= 2020 AND kind = 'news'``."""
    if condition is None:
        return documents
    try:
        return documents.where(filter_to_column(condition))
    except AnalysisException as error:
        raise InvalidArgument(f"invalid filter {condition!r}") from error
