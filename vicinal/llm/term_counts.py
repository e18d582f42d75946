"""Term counts by language and source, tokenizing each distinct text once per language.

Identical texts are deduplicated into one row that records the number of copies per source. Term
counts are computed once for that row and weighted by the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    length,
    lit,
    sha2,
    struct,
    unhex,
)

from vicinal.kernels.arrays import flatten_lists, equi_join_indices, sizes_to_offsets
from vicinal.llm.buffers import from_bytes, rebatch_by_text_size, to_byte_buffer
from vicinal.llm.rows import or_empty
from vicinal.plans.scratch import materialize
from vicinal.plans.sizing import fits_broadcast

_COUNTS_SCHEMA = (
    "lang string, source string, term binary, occurrences long, documents long"
)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# In UTF-8, every byte of a non-ASCII character is at least 0x80.
_IS_TERM_BYTE = np.array(
    [bytes([code]).isalpha() or code >= 0x80 for code in range(256)]
)


def count_terms(docs: DataFrame) -> DataFrame:
    """Return ``(lang, source, term, occurrences, documents)`` aggregated over ``docs``.

    A term is a run of ASCII letters and non-ASCII characters; only A-Z is lowercased. A null text,
    language or source is treated as the empty string, and duplicate rows are each counted.
    """
    partial_counts = deduplicate_texts(docs).mapInArrow(
        _weighted_counts, _COUNTS_SCHEMA
    )
    sums = (F.sum(name).alias(name) for name in ("occurrences", "documents"))
    return partial_counts.groupBy(
        "lang", "source", col("term").cast("string").alias("term")
    ).agg(*sums)


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one ``(lang, text, sources)`` row per distinct language and text.

    ``sources`` is an array of ``(source, copies)``, so it does not grow with the number of copies.
    If the digests of the duplicated texts can be broadcast, unique texts are not shuffled.
    """
    digest = unhex(sha2(concat_ws(":", length("lang"), "lang", "text"), 256))
    hashed_docs = docs.select(*map(or_empty, ("lang", "source", "text"))).withColumn(
        "digest", digest
    )
    by_source = hashed_docs.groupBy("digest", "source").agg(count("*").alias("copies"))
    sources_agg = collect_list(struct("source", "copies")).alias("sources")
    by_text = by_source.groupBy("digest").agg(
        sources_agg, F.sum("copies").alias("total")
    )
    duplicates = materialize(by_text.where("total > 1").drop("total"))
    single_source = array(struct("source", lit(1).cast("long").alias("copies")))
    if fits_broadcast(duplicates.select("digest")):
        digests = broadcast(duplicates.select("digest"))
        unique_texts = hashed_docs.join(digests, "digest", "left_anti").select(
            "lang", "text", single_source
        )
        deduplicated = hashed_docs.join(digests, "digest", "left_semi").dropDuplicates(
            ["digest"]
        )
        return (
            deduplicated.join(duplicates, "digest")
            .select("lang", "text", "sources")
            .union(unique_texts)
        )
    texts = hashed_docs.dropDuplicates(["digest"]).join(
        duplicates.hint("merge"), "digest", "left"
    )
    return texts.select(
        "lang", "text", coalesce("sources", single_source).alias("sources")
    )


def _weighted_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        vocabulary, text_indices, term_indices, occurrences = _bag_of_words(
            batch["text"]
        )
        source_counts, source_text_indices = flatten_lists(batch["sources"])
        langs = batch["lang"].take(source_text_indices)
        sources = source_counts.field("source")
        group_keys = _dictionary_indices(langs) * len(
            source_counts
        ) + _dictionary_indices(sources)
        _, first_indices, group_ids = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        copies = source_counts.field("copies").to_numpy()
        for entry_idx, source_idx in equi_join_indices(
            pa.array(text_indices), pa.array(source_text_indices)
        ):
            weighted = {
                "cell": group_ids[source_idx] * len(vocabulary)
                + term_indices[entry_idx],
                "occurrences": occurrences[entry_idx] * copies[source_idx],
                "documents": copies[source_idx],
            }
            by_cell = pa.table(weighted).group_by("cell", use_threads=False)
            sums = by_cell.aggregate([("occurrences", "sum"), ("documents", "sum")])
            group_idx, term_idx = np.divmod(
                sums["cell"].to_numpy(), max(1, len(vocabulary))
            )
            columns = {
                "lang": langs.take(first_indices[group_idx]),
                "source": sources.take(first_indices[group_idx]),
                "term": vocabulary.take(term_idx).cast(pa.binary()),
                "occurrences": sums["occurrences_sum"],
                "documents": sums["documents_sum"],
            }
            yield from pa.table(columns).to_batches()


def _bag_of_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and sparse term counts: text indices, term indices, occurrences."""
    data, offsets = to_byte_buffer(texts)
    in_term = _IS_TERM_BYTE[data]
    continues_term = np.zeros(len(data) + 1, bool)
    continues_term[1:-1] = in_term[:-1] & in_term[1:]
    continues_term[offsets] = False
    starts = np.flatnonzero(in_term & ~continues_term[:-1])
    ends = np.flatnonzero(in_term & ~continues_term[1:]) + 1
    terms = from_bytes(
        _LOWERCASE_TABLE[data[in_term]], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    vocab_size = max(1, len(terms.dictionary))
    entries, occurrences = np.unique(
        text_indices * vocab_size + terms.indices.to_numpy(), return_counts=True
    )
    return terms.dictionary, *np.divmod(entries, vocab_size), occurrences


def _dictionary_indices(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
