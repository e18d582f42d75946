"""Full-text search without an index: term statistics, BM25 and boolean matching."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    inline_outer,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from vicinal.functions.text import (
    ASCII_TERM_PATTERN,
    parse_conjunction_terms,
    inverse_document_frequency,
    saturated_frequency,
    term_counts,
    terms,
)
from vicinal.kernels.measures import sparse_measure
from vicinal.operators.batch import QueryBatch
from vicinal.operators.postings import (
    explode_query_values,
    build_list_postings,
    get_query_value_lists,
)
from vicinal.operators.top_k import SPARSE_ROW_BYTES, Scoring, top_k_join
from vicinal.operators.value_sets import match_all_values, sets_from_postings
from vicinal.plans.joins import (
    broadcast_if_small,
    collect_distinct_if_few,
    in_list_sql,
    lookup_join,
)
from vicinal.plans.numbering import NUMBER, assign_stable_numbers
from vicinal.plans.ordering import number_rows
from vicinal.plans.scratch import materialize
from vicinal.plans.sizing import spread
from vicinal.schema import KEY


class CorpusStats(NamedTuple):
    """Document count (including empty documents) and total token count of a corpus."""

    documents: int
    terms: int

    @classmethod
    def of(cls, doc_lengths: DataFrame) -> CorpusStats:
        return cls(
            *doc_lengths.agg(count("*"), zeroifnull(F.sum("doc_length"))).first()
        )

    @property
    def mean_length(self) -> float:
        return self.terms / self.documents if self.terms else 1.0


class SparseEncoding(NamedTuple):
    """Documents encoded as sparse BM25 vectors.

    :param dictionary: ``(term, doc_freq, sparse_index)``, indexed from 0 in term order.
    :param weights: ``(pk, sparse_index, term, weight)``.
    :param vectors: ``(pk, vector)`` for every document, ready to store in a sparse field.
    """

    dictionary: DataFrame
    weights: DataFrame
    vectors: DataFrame


def build_term_bags(
    documents: DataFrame,
    field: str,
    pattern: str = ASCII_TERM_PATTERN,
    only: list[str] | None = None,
) -> DataFrame:
    """Tokenize ``field`` and replace it with ``doc_length`` and a ``bag`` of ``(term, tf)``.

    ``only`` restricts the bags to the given terms; ``doc_length`` still counts every token.
    """
    tokens_sql = (
        "tokens"
        if only is None
        else f"filter(tokens, term -> {in_list_sql('term', only)})"
    )
    other_columns = [name for name in documents.columns if name != field]
    tokenized = spread(documents).select(
        *other_columns, terms(field, pattern).alias("tokens")
    )
    doc_length = size("tokens").alias("doc_length")
    bag = term_counts(expr(tokens_sql)).alias("bag")
    return tokenized.select(*other_columns, doc_length, bag)


def build_term_postings(bags: DataFrame) -> DataFrame:
    """Return ``(pk, doc_length, term, tf)``, one row per document and distinct term."""
    return bags.select(KEY, "doc_length", inline_outer("bag")).where("term IS NOT NULL")


def compute_term_frequencies(bags: DataFrame) -> DataFrame:
    """Return ``(term, doc_freq, total_tf)``: each term's document and collection frequency."""
    aggregates = count("*").alias("doc_freq"), F.sum("tf").alias("total_tf")
    return build_term_postings(bags).groupBy("term").agg(*aggregates)


def match_all_terms(
    documents: DataFrame,
    field: str,
    batch: QueryBatch,
    pattern: str = ASCII_TERM_PATTERN,
) -> DataFrame:
    """Return ``(id, pk)`` for every document that contains all terms of an ``AND`` query.

    Documents are tokenized once, and each query starts from the postings of its rarest term.
    """
    query_terms = get_query_value_lists(
        batch.frame, batch.id, parse_conjunction_terms(batch.query_for(field), pattern)
    )
    distinct_terms = collect_distinct_if_few(explode_query_values(query_terms))
    term_filter_sql = (
        "true" if distinct_terms is None else in_list_sql("term", distinct_terms)
    )
    texts = spread(documents.select(KEY, field))
    tokenized = texts.select(KEY, terms(field, pattern).alias("held"))
    filtered_terms = expr(f"array_distinct(filter(held, term -> {term_filter_sql}))")
    numbered_docs = assign_stable_numbers(tokenized.withColumn("held", filtered_terms))
    matches = match_all_values(
        materialize(sets_from_postings(build_list_postings(numbered_docs, "held"))),
        query_terms,
    )
    key_lookup = broadcast_if_small(numbered_docs.select(KEY, NUMBER))
    return batch.named(matches.join(key_lookup, NUMBER).select("query_id", KEY))


def bm25_top_k(
    documents: DataFrame,
    field: str,
    batch: QueryBatch,
    pattern: str = ASCII_TERM_PATTERN,
) -> DataFrame:
    """Return ``(id, rank, pk, score)`` by descending BM25, among documents with a query term.

    The raw text is tokenized once and never shuffled; only the query terms are kept.
    """
    batch = batch.but(query=terms(batch.query_for(field), pattern))
    distinct_terms = collect_distinct_if_few(batch.frame.select(explode(batch.query)))
    texts = documents.select(KEY, field, *batch.stored_columns())
    bags = materialize(build_term_bags(texts, field, pattern, only=distinct_terms))
    return rank_by_bm25(
        bags, materialize(compute_term_frequencies(bags)), CorpusStats.of(bags), batch
    )


def build_idf_vectors(
    frequencies: DataFrame, corpus_stats: CorpusStats, batch: QueryBatch
) -> DataFrame:
    """Add a sparse ``vector`` of IDF weights to each query, dropping those with no known term.

    The batch's ``query`` must be a list of terms.
    """
    query_terms = get_query_value_lists(batch.frame, batch.id, batch.query)
    exploded_terms = query_terms.select("query_id", explode("values").alias("value"))
    doc_freqs = frequencies.selectExpr("term AS value", "doc_freq")
    idf = inverse_document_frequency(col("doc_freq"), corpus_stats.documents)
    entry = struct(col("value").alias("key"), idf.alias("value"))
    idf_vectors = (
        lookup_join(exploded_terms, doc_freqs, "value", "query_id")
        .groupBy("query_id")
        .agg(sort_array(collect_list(entry)).alias("vector"))
    )
    return batch.rows().join(idf_vectors, "query_id")


def rank_by_bm25(
    bags: DataFrame,
    frequencies: DataFrame,
    corpus_stats: CorpusStats,
    batch: QueryBatch,
) -> DataFrame:
    """Rank by BM25, the inner product of query IDF weights and saturated term frequencies."""

    def saturate_tf(term_count):
        weight = saturated_frequency(
            term_count["tf"], col("doc_length"), corpus_stats.mean_length
        )
        return struct(term_count["term"].alias("key"), weight.alias("value"))

    documents = bags.where("size(bag) > 0").withColumn(
        "vector", transform("bag", saturate_tf)
    )
    queries = build_idf_vectors(frequencies, corpus_stats, batch)
    scoring = Scoring(
        sparse_measure, SPARSE_ROW_BYTES, batch.masks(), highest_first=True
    )
    return batch.named(
        top_k_join(documents.drop("bag", "doc_length"), queries, scoring)
    )


def bm25_encode(
    documents: DataFrame, field: str, pattern: str = ASCII_TERM_PATTERN
) -> SparseEncoding:
    """Encode each text as a sparse vector whose inner product with a query's terms is BM25."""
    bags = materialize(build_term_bags(documents.select(KEY, field), field, pattern))
    corpus_stats = CorpusStats.of(bags)
    dictionary = number_rows(
        compute_term_frequencies(bags).drop("total_tf"), "term", "sparse_index"
    )
    # Keep a null row for each document without terms so that it still gets an empty vector.
    postings = bags.select(KEY, "doc_length", inline_outer("bag"))
    idf = inverse_document_frequency(col("doc_freq"), corpus_stats.documents)
    weight = idf * saturated_frequency(
        col("tf"), col("doc_length"), corpus_stats.mean_length
    )
    weights = lookup_join(postings, dictionary, "term", KEY, "left").select(
        KEY, "sparse_index", "term", weight.alias("weight")
    )
    entries_sql = "collect_list(struct(sparse_index, float(weight))) FILTER (WHERE term IS NOT NULL)"
    vectors = weights.groupBy(KEY).agg(
        expr(f"map_from_entries(sort_array({entries_sql})) AS vector")
    )
    return SparseEncoding(dictionary, weights.where("term IS NOT NULL"), vectors)
