"""Quality rules with adaptive thresholds for each language and source.

Text metrics are computed once per row. Quantile sketches summarise their distribution for each
language and source, and documents far outside the quartiles of their group are rejected. Unlike a
percentile cutoff, these outlier fences drop nothing from a group that is entirely clean. The module
uses only built-in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    collect_list,
    concat_ws,
    create_map,
    flatten,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    max_by,
    min_by,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from vicinal.llm import sketches
from vicinal.llm.rows import bind, or_empty, row_key, unique_column_name
from vicinal.plans.joins import prepare_semi_join_keys, lookup_join
from vicinal.plans.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS_PATTERN = r"[#*$%&|<>]+"
_WINDOW_WORDS = 3
# A language has more documents than any one of its sources, so it supports a higher tail quantile.
_GROUP_TAIL, _LANGUAGE_TAIL = 0.95, 0.99


class Signal(NamedTuple):
    """A ratio of two counts that indicates low quality if too high or, if ``two_sided``, too low."""

    name: str
    count: str
    per: str
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", two_sided=True),
    Signal("symbols", "n_symbols", "n_words"),
    Signal("capitals", "n_capitals", "word_chars"),
    Signal("duplicate_lines", "n_dup_lines", "n_lines"),
    Signal("repeated_words", "n_repeat_words", "n_words"),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality criteria that a document must meet.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in repeated trigrams. Each of the ``signals`` must lie within ``fence`` spreads of its group's
    quartiles, computed over the documents that pass the base rules. No signal has a fixed cutoff.

    The spread is the interquartile range (IQR). Because quartiles often coincide, it is at least
    half the distance from the upper quartile to the group's 95th percentile, and likewise to the
    language's 99th. Short texts have higher variance, so a ratio with denominator n may exceed the
    fences by 1/sqrt(n).

    To keep outliers from skewing those percentiles, they exclude values that exceed the upper
    quartile by more than ``fence`` times the IQR or, if larger, ``fence`` times the standard error
    of a proportion in a median-length text.

    A group with fewer than ``min_group`` documents falls back to the thresholds of its language,
    and then to those of the corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: tuple[Signal, ...] = SIGNALS
    fence: float = 4.0
    min_group: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute metrics and apply the rules to each row of ``docs (doc_id, text, lang, source)``.

    Returns ``doc_id``; ``n_words``; ``word_chars``, the number of code points in words;
    ``n_symbols``, the number of ``#*$%&|<>`` characters; ``n_dup_lines``, the number of non-blank
    lines that duplicate an earlier one; ``n_repeat_words``, the number of words in trigrams that
    occur more than once; ``base_failed``; ``kept``; and ``outliers``, the signals outside their
    thresholds.

    A null text has no words and fails. A null language or source is grouped like any other value.
    Thresholds are inclusive, and duplicate rows are each counted and evaluated. Texts are never
    truncated, other columns are ignored, and empty input gives empty output.
    """
    evaluated = _judged(docs, rules).withColumn("doc_id", F.col("row.id"))
    return evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`."""
    join_key = unique_column_name(docs, "row")
    rejected = materialize(
        _judged(docs, rules).where("NOT kept").select(F.col("row").alias(join_key))
    )
    return docs.join(
        prepare_semi_join_keys(rejected), _row_key() == F.col(join_key), "left_anti"
    )


def measure(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's key, language, source, text metrics and ``base_failed`` flag."""
    text = or_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    nested_metrics = docs.select(
        _row_key().alias("row"),
        "lang",
        "source",
        bind(regexp_extract_all(text, lit(_WORD_PATTERN), 0), _word_counts).alias(
            "of_words"
        ),
        bind(lines, _line_counts).alias("of_lines"),
        _count_matched_chars(text, _SYMBOLS_PATTERN).alias("n_symbols"),
        _count_matched_chars(text, r"\p{Lu}+").alias("n_capitals"),
    )
    metrics = nested_metrics.select("*", "of_words.*", "of_lines.*").drop(
        "of_words", "of_lines"
    )
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return metrics.withColumn("base_failed", too_short | too_repetitive)


def sketch_signals(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build per-group quantile sketches of each signal's value and denominator (``items``).

    ``metrics`` is the output of :func:`measure`.
    """
    signal_structs = (
        struct(lit(signal.name), lit(is_denominator), value.cast("double"))
        for signal in rules.signals
        for is_denominator, value in (
            (False, signal.value()),
            (True, F.col(signal.per)),
        )
    )
    unpivoted = inline(array(*signal_structs)).alias("signal", "items", "value")
    valid_df = metrics.where("NOT base_failed").select("lang", "source", unpivoted)
    return sketches.build_sketches(
        valid_df, ["lang", "source", "signal", "items"], "value"
    )


def compute_thresholds(
    signal_sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``(lang, source, limits)``, where ``limits`` maps each signal to ``(low, high)``.

    ``signal_sketches`` is the output of :func:`sketch_signals`, or a union of several outputs.
    """

    def compute_stats(output_col: str, tail_quantile: float, *keys: str) -> DataFrame:
        buckets = F.col("buckets")
        q1 = F.col("q1")
        q3 = F.col("q3")
        # A proportion over n items has a standard error of at most 0.5 / sqrt(n).
        std_error = 0.5 / sqrt(sketches.quantile(F.col("lengths"), 0.5))
        inlier_buckets = sketches.truncate_buckets(buckets, q3 + F.col("reach"))
        sketch_keys = [*keys, "signal", "items"]
        stats = (
            sketches.collect_sketches(
                sketches.merge(signal_sketches, sketch_keys), sketch_keys
            )
            .groupBy(*keys, "signal")
            .agg(
                F.max("count").alias("count"),
                min_by("buckets", "items").alias("buckets"),
                max_by("buckets", "items").alias("lengths"),
            )
            .withColumn("q1", sketches.quantile(buckets, 0.25))
            .withColumn("q3", sketches.quantile(buckets, 0.75))
            .withColumn("reach", rules.fence * greatest(q3 - q1, std_error))
            .withColumn("tail", sketches.quantile(inlier_buckets, tail_quantile) - q3)
        )
        entries = collect_list(struct("signal", struct("q1", "q3", "tail")))
        has_enough_docs = F.max("count") >= (rules.min_group if keys else 0)
        return stats.groupBy(*keys).agg(
            when(has_enough_docs, map_from_entries(entries)).alias(output_col)
        )

    def compute_fences(signal: Signal) -> Column:
        stats = coalesce("own", "wider")[signal.name]
        fallback = F.col("wider")[signal.name]
        margin = rules.fence * greatest(
            stats["q3"] - stats["q1"], stats["tail"] / 2, fallback["tail"] / 2
        )
        return struct(
            (stats["q1"] - margin).alias("low"), (stats["q3"] + margin).alias("high")
        )

    language_key = struct("lang").alias("language")
    group_stats = compute_stats("own", _GROUP_TAIL, "lang", "source").select(
        "*", language_key
    )
    language_stats = compute_stats("wider", _LANGUAGE_TAIL, "lang").select(
        language_key, "wider"
    )
    joined = lookup_join(
        group_stats, materialize(language_stats), "language", "source"
    ).withColumn(
        "wider", coalesce("wider", compute_stats("of_corpus", _LANGUAGE_TAIL).scalar())
    )
    limits = (
        col
        for signal in rules.signals
        for col in (lit(signal.name), compute_fences(signal))
    )
    return joined.select("lang", "source", create_map(*limits).alias("limits"))


def _judged(docs: DataFrame, rules: QualityRules) -> DataFrame:
    def flag_outlier(signal: Signal) -> Column:
        limits = F.col("limits")[signal.name]
        margin = F.pow(signal.per, -0.5)
        low = limits["low"] - margin
        high = limits["high"] + margin
        too_low = lit(signal.two_sided) & (signal.value() < low)
        return when(too_low | (signal.value() > high), signal.name)

    metrics = materialize(measure(docs, rules))
    signal_sketches = materialize(sketch_signals(metrics, rules))
    group_key = struct("lang", "source").alias("group")
    thresholds = materialize(
        compute_thresholds(signal_sketches, rules).select(group_key, "limits")
    )
    joined = lookup_join(
        metrics.select("*", group_key), thresholds, "group", "row", "left"
    )
    flagged = joined.withColumn(
        "outliers", array_compact(array(*map(flag_outlier, rules.signals)))
    )
    return flagged.withColumn("kept", ~F.col("base_failed") & (size("outliers") == 0))


def _row_key() -> Column:
    return row_key("text", "lang", "source")


def _count_matched_chars(text: Column, pattern: str) -> Column:
    return length(concat_ws("", regexp_extract_all(text, lit(pattern), 0))).cast("long")


def _line_counts(lines: Column) -> Column:
    counts = struct(size(lines), size(lines) - size(array_distinct(lines)))
    return counts.cast("struct<n_lines: long, n_dup_lines: long>")


def _word_counts(words: Column) -> Column:
    num_repeated = when(
        size(words) > _WINDOW_WORDS, _count_repeated_words(words)
    ).otherwise(0)
    counts = struct(size(words), length(concat_ws("", words)), num_repeated)
    return counts.cast("struct<n_words: long, word_chars: long, n_repeat_words: long>")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent."""
    offsets = range(_WINDOW_WORDS)

    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(" ", *(words[start + offset] for offset in offsets))
        return struct(ngram.alias("words"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def get_positions(i: Column) -> Column:
            pair_starts = (ngrams[i - 1]["start"], ngrams[i]["start"])
            return array(
                *(start + offset for start in pair_starts for offset in offsets)
            )

        indices = sequence(lit(1), size(ngrams) - 1)
        duplicate_indices = F.filter(
            indices, lambda i: ngrams[i]["words"] == ngrams[i - 1]["words"]
        )
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_positions)))
        )

    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    return bind(sort_array(transform(starts, build_ngram)), count_covered_words)
