"""Helpers for postings (one row per document and value) and the values that queries look up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    explode_outer,
)

from vicinal.functions.vectors import ColumnOrName
from vicinal.plans.joins import lookup_join, salted_join
from vicinal.plans.numbering import NUMBER
from vicinal.plans.scratch import materialize
from vicinal.plans.seeking import seek_numbers
from vicinal.plans.sizing import collect_if_small
from vicinal.schema import KEY

_MATCH_ROW_BYTES = 64


def build_list_postings(documents: DataFrame, values: ColumnOrName) -> DataFrame:
    """Return one ``(value, _number)`` row per document and distinct non-null array element."""
    entries = explode_outer(array_distinct(values)).alias("value")
    return documents.select(entries, NUMBER).where("value IS NOT NULL")


def get_query_value_lists(
    requests: DataFrame, id_col: str, values: ColumnOrName
) -> DataFrame:
    """Return ``(query_id, values)`` with each request's distinct non-null values."""
    distinct_values = array_distinct(array_compact(values)).alias("values")
    return requests.select(col(id_col).alias("query_id"), distinct_values)


def explode_query_values(value_lists: DataFrame) -> DataFrame:
    """Explode the output of :func:`get_query_value_lists` into one column, keeping duplicates."""
    return value_lists.select(explode("values").alias("value"))


def with_stored_columns(
    matches: DataFrame, table: DataFrame, *columns: str
) -> DataFrame:
    """Add ``columns`` from a table stored by ``_number``.

    If ``matches`` is small enough to collect, only the pages it references are read.
    """
    matches = materialize(matches)
    collected = collect_if_small(matches, _MATCH_ROW_BYTES)
    if collected is None:
        return salted_join(
            matches, table.select(NUMBER, *columns), NUMBER, matches.columns[0]
        )
    pages = seek_numbers(table, collected[NUMBER].to_numpy())
    return broadcast(matches).join(pages.select(NUMBER, *columns), NUMBER)


def with_document_counts(postings: DataFrame) -> DataFrame:
    """Add ``doc_count``, each value's document frequency, without collecting any posting list."""
    counts = postings.groupBy("value").agg(count("*").alias("doc_count"))
    return lookup_join(postings, materialize(counts), "value", KEY)
