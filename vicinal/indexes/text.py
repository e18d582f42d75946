"""Full-text index for a string field."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, inline, lit

from vicinal.functions.text import (
    ASCII_TERM_PATTERN,
    parse_conjunction_terms,
    saturated_frequency,
    terms,
)
from vicinal.indexes.inverted import RankingIndex
from vicinal.kernels.block_max import WeightFn
from vicinal.operators import value_sets
from vicinal.operators.batch import QueryBatch
from vicinal.operators.postings import (
    explode_query_values,
    get_query_value_lists,
    with_stored_columns,
)
from vicinal.operators.text import CorpusStats, build_idf_vectors, build_term_bags
from vicinal.plans.concurrency import together
from vicinal.plans.joins import filter_by_values
from vicinal.plans.numbering import NUMBER
from vicinal.plans.scratch import materialize
from vicinal.schema import KEY, Field


@dataclass
class TextIndex(RankingIndex):
    """Inverted index that serves BM25 and boolean queries without reading the source text.

    For each term and shard, it stores a posting list of ``(position, tf, doc_length)`` for ranking
    and a document set for matching. Each document's terms are stored with its key, so writes can
    append signed frequency deltas instead of rewriting the term dictionary. Scores always use
    corpus-wide statistics, regardless of query filters.

    :param pattern: regular expression matching a single term, such as ``UNICODE_TERM_PATTERN``.
    """

    kind = "fts"

    pattern: str = ASCII_TERM_PATTERN
    document_count: int = 0
    term_count: int = 0

    @staticmethod
    def accepts(field: Field) -> bool:
        return field.data_type == "string"

    @property
    def totals(self) -> CorpusStats:
        return CorpusStats(self.document_count, self.term_count)

    def build(self, documents: DataFrame) -> None:
        self.document_count = self.term_count = 0
        super().build(documents)

    def update(self, added: DataFrame | None, removed: DataFrame | None = None) -> None:
        deltas, write_tasks = [], []
        if removed is not None:
            removed_keys = materialize(self._keys_of(removed))
            deltas.append(removed_keys.withColumn("sign", lit(-1)))
            write_tasks.append(lambda: self._append_removed(removed_keys))
        if added is not None:
            field_name = self.field.name
            term_bags = self._append_keys(
                build_term_bags(
                    added.select(KEY, NUMBER, field_name), field_name, self.pattern
                )
            )
            deltas.append(term_bags.withColumn("sign", lit(1)))
            write_tasks.append(lambda: self._append_postings(term_bags))
        delta_df = reduce(DataFrame.unionByName, deltas)
        together(
            self.store.spark,
            *write_tasks,
            lambda: self._append_frequencies(delta_df),
            lambda: self._adjust_totals(delta_df),
        )
        self._record()

    def sets(self, values: DataFrame | None = None) -> DataFrame:
        """Return each term's document sets, optionally filtered by a single-column DataFrame."""
        return self._read("sets", values)

    def lengths(self) -> DataFrame:
        """Return ``(pk, doc_length)`` for every document, including those with no terms."""
        return self._keys().select(KEY, "doc_length")

    def frequencies(self, term_filter: DataFrame | None = None) -> DataFrame:
        """Return ``(term, doc_freq, total_tf)`` for each term in use.

        :param term_filter: optional single-column DataFrame of terms to restrict the result to.
        """
        deltas = self.store.read(self._table("terms"))
        deltas = (
            deltas
            if term_filter is None
            else filter_by_values(deltas, "term", term_filter)
        )
        if len(self.store.parts(self._table("terms"))) == 1:
            return deltas
        agg_exprs = F.sum("doc_freq").alias("doc_freq"), F.sum("total_tf").alias(
            "total_tf"
        )
        return deltas.groupBy("term").agg(*agg_exprs).where("doc_freq > 0")

    def matching_all(self, batch: QueryBatch) -> DataFrame:
        """Return ``(id, pk)`` for documents containing every term of a query's ``AND`` expression."""
        required_terms = parse_conjunction_terms(
            batch.query_for(self.field.name), self.pattern
        )
        query_terms = get_query_value_lists(batch.frame, batch.id, required_terms)
        matches = value_sets.match_all_values(
            self.sets(explode_query_values(query_terms)), query_terms
        )
        return batch.named(
            with_stored_columns(matches, self._keys(), KEY).select("query_id", KEY)
        )

    def matching_any(self, batch: QueryBatch) -> DataFrame:
        """Return ``(id, pk)`` for documents containing any term of a free-text query."""
        query_terms = get_query_value_lists(
            batch.frame, batch.id, self._terms_of(batch)
        )
        keys = self._keys().select(KEY, NUMBER)
        term_sets = self.sets(explode_query_values(query_terms))
        return batch.named(
            value_sets.count_shared_values(keys, term_sets, query_terms).select(
                "query_id", KEY
            )
        )

    def _queries(self, batch: QueryBatch) -> DataFrame:
        batch = batch.but(query=self._terms_of(batch))
        frequencies = materialize(
            self.frequencies(batch.frame.select(explode(batch.query)))
        )
        return materialize(build_idf_vectors(frequencies, self.totals, batch))

    def _weighed(self, posting_lists: DataFrame) -> tuple[DataFrame, WeightFn]:
        """Return the posting lists with weight bounds added, and the weight function.

        Weights are not stored because they depend on the mean document length, which writes change.
        """
        weight_fn = partial(saturated_frequency, mean_length=self.totals.mean_length)
        max_weight = weight_fn(col("most_tf"), col("most_tf") * col("least_spacing"))
        return (
            posting_lists.withColumns({"highest": max_weight, "lowest": lit(0.0)}),
            weight_fn,
        )

    def _terms_of(self, batch: QueryBatch) -> Column:
        return terms(batch.query_for(self.field.name), self.pattern)

    def _append_postings(self, term_bags: DataFrame) -> None:
        postings = term_bags.select(NUMBER, inline("bag"), "doc_length")
        # Weight increases with tf and decreases with doc_length / tf, so these give an upper bound.
        bound_exprs = "max(tf) AS most_tf", "min(doc_length / tf) AS least_spacing"
        posting_lists = self._append_lists(
            postings.withColumnRenamed("term", "value"), *bound_exprs
        )
        positions = posting_lists.selectExpr(
            "value", "shard", "entries.position AS positions"
        )
        self._append("sets", value_sets.sets_from_lists(positions))

    def _append_frequencies(self, delta_df: DataFrame) -> None:
        agg_exprs = expr("sum(sign) AS doc_freq"), expr("sum(sign * tf) AS total_tf")
        term_deltas = (
            delta_df.select("sign", inline("bag")).groupBy("term").agg(*agg_exprs)
        )
        nonzero_deltas = term_deltas.where(
            "doc_freq != 0 OR total_tf != 0"
        ).sortWithinPartitions("term")
        self.store.append(self._table("terms"), nonzero_deltas)

    def _adjust_totals(self, delta_df: DataFrame) -> None:
        doc_count_delta, term_count_delta = delta_df.selectExpr(
            "sum(sign)", "sum(sign * doc_length)"
        ).first()
        self.document_count += doc_count_delta or 0
        self.term_count += term_count_delta or 0
