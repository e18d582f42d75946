"""Per-query filter conditions for a query batch.

For a small batch, rows that no query can match are filtered out at the scan. Regardless of batch
size, a filter shared by all queries should be applied directly to the documents instead.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    flatten,
    isnotnull,
    lit,
    size,
    transform,
    when,
)

from vicinal.functions.text import ASCII_TERM_PATTERN, parse_conjunction_terms, terms
from vicinal.functions.vectors import ColumnOrName
from vicinal.kernels import masks


class Condition(NamedTuple):
    """A predicate comparing ``stored``, an expression over ``field``, with each query's ``wanted``.

    :param values: all values a query filters on, as a flat list for index lookups.
    :param needs_a_value: whether a document must contain one of the query's ``values`` to match.
    :param on_terms: whether ``stored`` is the list of terms in a text field.
    :param sign: 1 if ``stored`` is the field itself, -1 if it is the negated field, and 0 for any
        other expression. When non-zero, the field's summary statistics can be used in its place.
    """

    field: str
    stored: Column
    wanted: Column
    mask: masks.MaskFn
    values: Column | None = None
    needs_a_value: bool = False
    on_terms: bool = False
    sign: int = 0


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def equals(field: str, value: ColumnOrName) -> Condition:
    """Match documents where ``field`` equals the query's value. A null value disables the filter."""
    return contains_any_of_each(field, when(isnotnull(value), array(array(value))))


def at_least(field: str, bound: ColumnOrName) -> Condition:
    """Match documents where ``field >= bound``. A null bound disables the filter."""
    return Condition(field, col(field), as_column(bound), masks.reaches, sign=1)


def at_most(field: str, bound: ColumnOrName) -> Condition:
    """Match documents where ``field <= bound``. A null bound disables the filter."""
    return Condition(field, -col(field), -as_column(bound), masks.reaches, sign=-1)


def contains_any(field: str, values: ColumnOrName) -> Condition:
    """Match documents where ``field`` contains any of ``values``. A null or empty list matches nothing."""
    field_col = col(field)
    query_values = as_column(values)
    return Condition(
        field,
        field_col,
        query_values,
        masks.overlaps,
        query_values,
        needs_a_value=True,
        sign=1,
    )


def contains_any_of_each(field: str, clauses: ColumnOrName) -> Condition:
    """Match documents where ``field`` contains a value from every clause. No clauses means no filter."""
    values = flatten(array_compact(clauses))
    return Condition(
        field, col(field), as_column(clauses), masks.overlaps_each, values, sign=1
    )


def has_any_term(
    field: str, text: ColumnOrName, pattern: str = ASCII_TERM_PATTERN
) -> Condition:
    """Match documents whose text field contains any term of the query's free text."""
    return _to_term_condition(contains_any(field, terms(text, pattern)), pattern)


def has_all_terms(
    field: str, expression: ColumnOrName, pattern: str = ASCII_TERM_PATTERN
) -> Condition:
    """Match documents containing every term of an ``AND`` expression. An empty one matches nothing."""
    required_terms = parse_conjunction_terms(expression, pattern)
    # The empty string is never a term, so it serves as a sentinel clause that matches nothing.
    clauses = when(size(required_terms) > 0, required_terms).otherwise(array(lit("")))
    single_term_clauses = transform(clauses, lambda term: array(term))
    return _to_term_condition(contains_any_of_each(field, single_term_clauses), pattern)


def _to_term_condition(condition: Condition, pattern: str) -> Condition:
    field_terms = terms(condition.field, pattern)
    return condition._replace(
        stored=field_terms, needs_a_value=True, on_terms=True, sign=0
    )
