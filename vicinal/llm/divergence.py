"""Measure term distribution divergence between sources and find each source's overused terms.

Each source, and each language as a whole, gets a smoothed, integer-scaled probability distribution
over the language's vocabulary. All terms absent from a source have the same smoothed probability,
so only non-zero counts are stored or compared.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr, lit, row_number, struct

from vicinal.errors import InvalidArgument
from vicinal.kernels.arrays import equi_join_indices, lookup_indices, whole
from vicinal.llm.rows import or_empty
from vicinal.llm.term_counts import count_terms
from vicinal.plans.joins import lookup, lookup_join
from vicinal.plans.ranking import top_per_key
from vicinal.plans.scratch import materialize

_DISTANCES_SCHEMA = "lang string, source string, item string, value long"


@dataclass(frozen=True)
class AuditConfig:
    """Configuration for a source divergence audit.

    With ``N`` total occurrences of ``V`` vocabulary terms, a term that occurs ``count`` times has
    the share (scaled probability) ``1 + floor(scale * (count + smoothing) / (N + smoothing * V))``.

    :param min_documents: minimum document frequency for a term to enter a language's vocabulary.
    :param top_terms: number of most overused terms to report per source.
    :param tile_sources: approximate number of sources in each of the two blocks a task compares.
    :param tile_entries: approximate number of term counts per task. Neither tile setting affects
        the results.
    """

    min_documents: int = 30
    smoothing: int = 5
    scale: int = 1_000_000_000
    top_terms: int = 50
    tile_sources: int = 128
    tile_entries: int = 100_000

    def __post_init__(self) -> None:
        if min(self.smoothing, self.scale, self.tile_sources, self.tile_entries) < 1:
            raise InvalidArgument(
                "the smoothing, the scale and the tile sizes must be positive"
            )

    def share(self, count: str, total: str) -> Column:
        """Return the smoothed share of ``count`` in ``total``. Requires an ``n_terms`` column."""
        numerator = f"CAST({count} + {self.smoothing} AS decimal(19, 0)) * {self.scale}"
        return expr(
            f"1 + ({numerator}) div greatest(1, {total} + {self.smoothing} * n_terms)"
        )


def source_divergence(
    docs: DataFrame, config: AuditConfig = AuditConfig()
) -> DataFrame:
    """Compute exact divergence metrics for each source in ``docs (text, lang, source)``.

    Returns ``(lang, source, part, item, value, rank)``. Where ``part`` is ``pair``, ``item`` is
    another source in the same language and ``value`` is the L1 distance between the two sources'
    shares. Where ``part`` is ``term``, ``item`` is a term that occurs in the source with a higher
    share than in the language overall, and ``value`` is the difference. Ranks start at 1 and are
    ordered by descending value, with ties broken by item in UTF-8 order.

    A null text, language or source is treated as an empty string. Duplicate rows are each counted,
    texts are never truncated, and other columns are ignored. Sources without terms are still
    compared, with a distance of 0 if the language's vocabulary is empty. Empty input produces
    empty output.
    """
    term_counts = materialize(count_terms(docs))
    term_aggs = F.sum("occurrences").alias("in_lang"), F.sum("documents").alias(
        "holders"
    )
    term_totals = term_counts.groupBy("lang", "term").agg(*term_aggs)
    vocabulary = materialize(
        term_totals.where(F.col("holders") >= config.min_documents)
    )
    vocab_counts = materialize(
        term_counts.join(vocabulary, ["lang", "term"]).drop("documents", "holders")
    )
    group_stats = materialize(
        _compute_group_stats(docs, vocab_counts, vocabulary, config)
    )

    group_key = struct("lang", "source").alias("group")
    keyed_stats = group_stats.select(group_key, "*").drop("lang", "source")
    shares = (
        lookup_join(vocab_counts.select(group_key, "*"), keyed_stats, "group", "term")
        .withColumn("share", config.share("occurrences", "total"))
        .withColumn("usual", config.share("in_lang", "lang_total"))
    )
    rank_order = [desc("value"), asc("item")]
    rank_window = Window.partitionBy("lang", "source").orderBy(*rank_order)
    pairs = _pair_distances(shares, group_stats).withColumn(
        "rank", row_number().over(rank_window)
    )
    excess = shares.selectExpr(
        "lang", "source", "term AS item", "share - usual AS value"
    )
    top_terms = top_per_key(
        excess.where("value > 0"), ["lang", "source"], rank_order, config.top_terms
    )

    def select_output(df: DataFrame, part: str) -> DataFrame:
        return df.select(
            "lang", "source", lit(part).alias("part"), "item", "value", "rank"
        )

    return select_output(pairs, "pair").union(select_output(top_terms, "term"))


def _compute_group_stats(
    docs: DataFrame, vocab_counts: DataFrame, vocabulary: DataFrame, config: AuditConfig
) -> DataFrame:
    """Compute the totals, ``unused`` term share and tile counts for each ``(lang, source)``."""
    zero_counts = docs.select(or_empty("lang"), or_empty("source"), lit(0), lit(0))
    counts = vocab_counts.selectExpr(
        "lang", "source", "occurrences", "1 AS entry"
    ).union(zero_counts)
    group_aggs = F.sum("occurrences").alias("total"), F.sum("entry").alias("entries")
    group_totals = materialize(counts.groupBy("lang", "source").agg(*group_aggs))
    vocab_sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("n_terms"))
    # Upper bound on the entries in any two blocks, however the sources are assigned to blocks.
    max_entries_expr = f"least(sum(entries), max(entries) * {2 * config.tile_sources})"
    lang_stats = group_totals.groupBy("lang").agg(
        F.sum("total").alias("lang_total"),
        expr(f"ceil(count(*) / {config.tile_sources}) AS blocks"),
        expr(
            f"greatest(1, ceil({max_entries_expr} / {config.tile_entries})) AS slices"
        ),
    )
    lang_stats = materialize(
        lang_stats.join(vocab_sizes, "lang", "left").fillna({"n_terms": 0})
    )
    group_stats = lookup(lang_stats, "lang")(group_totals.drop("entries"), "source")
    return group_stats.withColumn("unused", config.share("0", "total"))


def _pair_distances(shares: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Compute pairwise L1 distances between sources as ``(lang, source, item, value)``.

    Distances are summed over tiles, each covering two blocks of sources and one slice of terms.
    Every source gets a placeholder row in every slice, with a null term and its unused-term share.
    """
    entries = shares.selectExpr(
        "lang",
        "source",
        "blocks",
        "n_terms",
        "term",
        "share",
        "pmod(xxhash64(term), slices)",
    )
    placeholders = group_stats.selectExpr(
        "lang",
        "source",
        "blocks",
        "n_terms",
        "NULL",
        "unused",
        "explode(sequence(0L, slices - 1))",
    )
    tiled = (
        entries.union(placeholders)
        .toDF("lang", "source", "blocks", "n_terms", "term", "share", "slice")
        .withColumn("block", expr("pmod(xxhash64(source), blocks)"))
        .withColumn("other", expr("explode(sequence(0L, blocks - 1))"))
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .drop("blocks", "other")
    )
    partial_sums = tiled.groupBy("lang", "slice", "low", "high").applyInArrow(
        _tile_sums, _DISTANCES_SCHEMA
    )
    return partial_sums.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")
    )


class _SourceBlock(NamedTuple):
    """A block of sources with their unused-term shares and entries sorted by source and share."""

    sources: pa.Array
    unused: np.ndarray
    owners: np.ndarray
    terms: pa.Array
    shares: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _SourceBlock:
        placeholders = table.filter(table["term"].is_null())
        entries = table.filter(table["term"].is_valid())
        sources = whole(placeholders["source"])
        source_indices = lookup_indices(entries["source"], sources)
        shares = entries["share"].to_numpy()
        order = np.lexsort((shares, source_indices))
        terms = whole(entries["term"].take(order))
        return cls(
            sources,
            placeholders["share"].to_numpy(),
            source_indices[order],
            terms,
            shares[order],
        )

    def against_unused(self, other_unused: np.ndarray) -> np.ndarray:
        """Compute the distance each source's entries add against sources lacking those terms."""
        corrections = np.zeros((len(self.sources), len(other_unused)), np.int64)
        starts = np.searchsorted(self.owners, np.arange(len(self.sources)))
        for source_idx, shares in enumerate(np.split(self.shares, starts)[1:]):
            prefix_sums = np.concatenate(([0], shares.cumsum()))
            n_below = np.searchsorted(shares, other_unused)
            abs_diff_sums = (
                prefix_sums[-1]
                - 2 * prefix_sums[n_below]
                + other_unused * (2 * n_below - len(shares))
            )
            corrections[source_idx] = abs_diff_sums - len(shares) * np.abs(
                self.unused[source_idx] - other_unused
            )
        return corrections


def _tile_sums(tile: pa.Table) -> pa.Table:
    """Compute the partial L1 distances for one tile.

    The baseline assumes every term is unused. It is corrected for each side's entries, and then
    for terms that occur on both sides.
    """
    low, high = tile["low"][0], tile["high"][0]
    left, right = (
        _SourceBlock.of(tile.filter(pc.equal(tile["block"], block)))
        for block in (low, high)
    )
    unused_diff = np.abs(left.unused[:, None] - right.unused)
    distances = left.against_unused(right.unused) + right.against_unused(left.unused).T
    if tile["slice"][0].as_py() == 0:
        distances += tile["n_terms"][0].as_py() * unused_diff
    for left_idx, right_idx in equi_join_indices(left.terms, right.terms):
        row = left.owners[left_idx]
        col = right.owners[right_idx]
        left_shares = left.shares[left_idx]
        right_shares = right.shares[right_idx]
        already_counted = np.abs(left_shares - right.unused[col]) + np.abs(
            right_shares - left.unused[row]
        )
        np.add.at(
            distances,
            (row, col),
            np.abs(left_shares - right_shares)
            - already_counted
            + unused_diff[row, col],
        )

    row, col = (
        np.triu_indices(len(distances), 1)
        if low == high
        else np.indices(distances.shape)
    )
    row, col = row.ravel(), col.ravel()
    pair_sources = [left.sources.take(row), right.sources.take(col)]
    columns = {
        "lang": pa.repeat(tile["lang"][0], 2 * len(row)),
        "source": pa.concat_arrays(pair_sources),
        "item": pa.concat_arrays(pair_sources[::-1]),
        "value": np.tile(distances[row, col], 2),
    }
    return pa.table(columns)
