"""Tokenizers and BM25 scoring components (Robertson and Zaragoza, 2009)."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    get,
    lit,
    ln,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from vicinal.functions.vectors import ColumnOrName

# Token patterns, matched before lowercasing.
ASCII_TERM_PATTERN = "[A-Za-z0-9]+"
UNICODE_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

BM25_K1 = 1.2
BM25_B = 0.75


def words(text: ColumnOrName, pattern: str = ASCII_TERM_PATTERN) -> Column:
    """Extract all matches of ``pattern``, preserving case. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def terms(text: ColumnOrName, pattern: str = ASCII_TERM_PATTERN) -> Column:
    """Tokenize text into lowercase terms, preserving order and duplicates."""
    return transform(words(text, pattern), lambda word: lower(word))


def parse_conjunction_terms(
    expression: ColumnOrName, pattern: str = ASCII_TERM_PATTERN
) -> Column:
    """The distinct terms of an expression such as ``quantum AND physics``."""
    operands = array_remove(words(expression, pattern), "AND")
    return array_distinct(transform(operands, lambda word: lower(word)))


def term_counts(tokens: ColumnOrName) -> Column:
    """Return ``(term, tf)`` for each distinct token, counted within the row to avoid a shuffle."""

    def run_length_encode(sorted_tokens: Column) -> Column:
        def is_run_end(pos: Column) -> Column:
            return ~get(sorted_tokens, pos).eqNullSafe(get(sorted_tokens, pos + 1))

        def build_entry(ends: Column, end_pos: Column, run_index: Column) -> Column:
            tf = end_pos - coalesce(get(ends, run_index - 1), lit(-1))
            return struct(get(sorted_tokens, end_pos).alias("term"), tf.alias("tf"))

        run_ends = F.filter(sequence(lit(0), size(sorted_tokens)), is_run_end)
        return _evaluate_once(
            run_ends, lambda ends: transform(ends, partial(build_entry, ends))
        )

    return _evaluate_once(sort_array(tokens), run_length_encode)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is read in a loop."""
    return transform(array(value), func)[0]


def inverse_document_frequency(doc_freq: Column, num_docs: int) -> Column:
    """Compute a term's BM25 IDF over ``num_docs`` documents. The result is always positive."""
    return ln(1.0 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))


def saturated_frequency(tf: Column, doc_length: Column, mean_length: float) -> Column:
    """Apply BM25 saturation and document length normalization to a term frequency."""
    length_norm = 1.0 - BM25_B + BM25_B * doc_length / mean_length
    return (BM25_K1 + 1.0) * tf / (tf + BM25_K1 * length_norm)
