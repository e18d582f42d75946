"""PII redaction, including terms that could re-identify a masked entity (Sánchez and Batet, 2016).

Masking an address is not enough if a name next to it is unique in the corpus. Over the documents
of the corpus, an entity c has information content IC(c) = -log p(c), and a term t discloses
PMI(c, t) = log p(c, t) / (p(c) p(t)) of it. If PMI / IC is too high, the term is generalised to its
prefix, or removed if the prefix still discloses too much.

Most entities occur in a single text, where every rare word has the maximum possible PMI. To rule
out chance co-occurrence there, a term must be near the entity and keep a high PMI after smoothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrow_udf,
    bit_xor,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    inline,
    lit,
    log,
    md5,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType
from pyspark.sql.pandas.types import from_arrow_schema

from vicinal.errors import InvalidArgument
from vicinal.llm.buffers import rebatch_by_text_size
from vicinal.llm.pii_patterns import PREFILTER_PATTERN, Span, find_personal_data
from vicinal.llm.rows import or_empty
from vicinal.plans.joins import salted_join
from vicinal.plans.scratch import materialize, resolve_output_dir, stored

Batches = Iterator[pa.RecordBatch]

GENERALISED, REMOVED = "generalised", "removed"

_TERM_PATTERN = re.compile(r"\w+")
_STEM_CHARS = 2
_COUNTER_FLUSH_THRESHOLD = 400_000
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_SANITIZED_SCHEMA = pa.schema([("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))])
_STRING_LIST_TYPE = pa.list_(pa.string())
_MENTIONS_SCHEMA = pa.schema(
    [
        ("digest", pa.string()),
        ("entity", pa.string()),
        ("neighbours", _STRING_LIST_TYPE),
    ]
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Criteria for deciding whether a term reveals an entity.

    The PMI must be at least ``threshold`` times the entity's information content. Unsmoothed counts
    are used if the two co-occur, at any distance, in at least ``min_support`` documents that are
    not all duplicates of one text. With ``min_support=1``, any co-occurrence qualifies.

    With less support, down to a single document, the co-occurrence may be due to chance. The term
    must then be inside the entity or within ``window`` words of it, excluding words of other
    entities, and is scored as if it also occurred in ``smoothing`` randomly sampled documents.

    If ``credentials`` is set, passwords and access tokens are also protected entities.
    """

    threshold: float = 0.85
    min_support: int = 2
    window: int = 5
    smoothing: float = 1.0
    credentials: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise InvalidArgument("threshold must be above 0 and at most 1")
        if self.window < 0 or self.smoothing < 0:
            raise InvalidArgument("window and smoothing must not be negative")


def sanitize(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    spans: str = "spans",
    work_dir: str | None = None,
) -> DataFrame:
    """Redact ``text``, and add or replace the column ``spans``, a list of ``(kind, start, end)``.

    Each entity detected by :func:`find_personal_data` is replaced with a placeholder for its kind,
    such as ``[EMAIL]``. Every occurrence of a term that reveals one of the text's entities is
    replaced with its first two letters and ``*`` (span kind ``generalised``) or with ``[REMOVED]``
    (span kind ``removed``). Spans are code point offsets into the original text, sorted by start.
    Overlapping spans share a single replacement.

    Texts without an entity, including null and empty ones, are unchanged and never shuffled.
    Duplicate rows each count towards the statistics and are redacted identically. All other
    columns are passed through, texts are never truncated, and empty input gives empty output.

    :param work_dir: an unused shared path for intermediate tables, which contain raw PII.
        Restrict access to it, and delete it once the result is written.
    """

    @arrow_udf("boolean")
    def has_entity(texts: pa.Array) -> pa.Array:
        spans_per_text = (
            find_personal_data(text.as_py(), policy.credentials) for text in texts
        )
        return pa.array(map(bool, spans_per_text), pa.bool_())

    @arrow_udf(from_arrow_schema(_SANITIZED_SCHEMA))
    def sanitize_texts(texts: pa.Array, revealing_terms: pa.Array) -> pa.Array:
        pairs = zip(texts, revealing_terms)
        rows = [
            _sanitize_text(text.as_py(), terms.as_py(), policy) for text, terms in pairs
        ]
        return pa.array(rows, pa.struct(_SANITIZED_SCHEMA))

    text = or_empty("text")
    has_pii = has_entity(when(text.rlike(PREFILTER_PATTERN), text).otherwise(""))
    base_df = docs.drop(spans)
    empty_spans = array().cast(from_arrow_schema(_SANITIZED_SCHEMA)["spans"].dataType)
    clean_df = base_df.where(~has_pii).withColumn(spans, empty_spans)

    packed_df = base_df.where(has_pii).select(
        struct("*").alias("row"), md5(text).alias("digest")
    )
    scratch_dir = resolve_output_dir(docs.sparkSession, work_dir)
    pii_df = stored(packed_df, f"{scratch_dir}/affected")
    pii_texts = pii_df.select("digest", "row.text")
    revealing_terms = _find_revealing_terms(
        pii_texts, docs.select(text), policy, scratch_dir
    )
    joined_df = salted_join(
        pii_df.select("*", "row.doc_id"), revealing_terms, "digest", "doc_id", "left"
    )
    sanitized_df = joined_df.select(
        "row", sanitize_texts("row.text", "terms").alias("new")
    )
    updated_row = col("row").withField("text", col("new.text")).alias("row")
    return clean_df.union(
        sanitized_df.select(updated_row, "new.spans").select("row.*", "spans")
    )


def terms_of(text: str) -> set[str]:
    """Return the distinct lowercase words of a text and their generalised prefixes."""
    words = set(map(str.lower, _TERM_PATTERN.findall(text)))
    return words | {f"{stem}*" for stem in {word[:_STEM_CHARS] for word in words}}


def _find_revealing_terms(
    pii_texts: DataFrame, corpus: DataFrame, policy: DisclosurePolicy, scratch_dir: str
) -> DataFrame:
    """Return ``(digest, terms)`` with the terms in each text that reveal one of its entities."""
    num_docs = corpus.count()
    extracted = pii_texts.mapInArrow(
        partial(_extract_mentions, policy), from_arrow_schema(_MENTIONS_SCHEMA)
    )
    mentions = stored(extracted, f"{scratch_dir}/mentions")
    is_recurring = count("*") >= min(policy.min_support, 2)
    has_support = (is_recurring & (F.sum("copies") >= policy.min_support)).alias(
        "supported"
    )

    # Entities that occur in the same texts have the same statistics, so each such group ("circle")
    # is counted once. This avoids a cross product between a long list of addresses and its words.
    text_entities = mentions.groupBy("digest", "entity").agg(
        count("*").alias("copies"), first("neighbours").alias("neighbours")
    )
    group_key = struct(
        bit_xor(xxhash64("digest")).alias("id"), F.sum("copies").alias("size")
    )
    entities = text_entities.groupBy("entity").agg(
        group_key.alias("circle"), is_recurring.alias("recurs")
    )
    neighbours = array_distinct(flatten(collect_list("neighbours"))).alias("neighbours")
    with_group = salted_join(text_entities, entities, "entity", "digest")
    text_groups = materialize(
        with_group.groupBy("digest", "copies", "circle", "recurs").agg(neighbours)
    )

    # A term can only co-occur repeatedly with a recurring entity. Any other group has a single
    # text, so its pairs are just its neighbours, need no aggregation, and join back on the group.
    singletons = text_groups.where("NOT recurs")
    singleton_pairs = singletons.selectExpr(
        "circle",
        "explode(neighbours) AS term",
        "copies AS together",
        "false AS supported",
    )
    cooccurrences = _term_cooccurrences(
        pii_texts, text_groups.where("recurs"), f"{scratch_dir}/terms"
    )
    pair_counts = cooccurrences.groupBy("circle", "term").agg(
        F.sum("copies").alias("together"), has_support, bool_or("near").alias("near")
    )
    pairs = singleton_pairs.unionByName(
        materialize(pair_counts.where("supported OR near").drop("near"))
    )

    info_content = log(num_docs / col("circle.size"))
    pseudocount = when(col("supported"), 0.0).otherwise(policy.smoothing)
    joint_count = col("together") + pseudocount * col("circle.size") / num_docs
    pmi = info_content + log(joint_count / (col("holders") + pseudocount))
    pair_stats = salted_join(
        pairs, _document_frequencies(corpus, pairs.select("term")), "term", "circle"
    )
    risky_pairs = pair_stats.where(
        (info_content > 0) & (pmi >= policy.threshold * info_content)
    )
    risky_pairs = materialize(risky_pairs.select("circle", "term"))

    pair_key = struct("circle", "term").alias("pair")
    recurring_terms = salted_join(
        cooccurrences.select("digest", pair_key),
        risky_pairs.select(pair_key),
        "pair",
        "digest",
    )
    singleton_terms = singletons.join(risky_pairs, "circle").select("digest", "term")
    revealing_terms = singleton_terms.union(
        recurring_terms.select("digest", "pair.term")
    )
    return revealing_terms.groupBy("digest").agg(collect_set("term").alias("terms"))


def _term_cooccurrences(
    pii_texts: DataFrame, text_groups: DataFrame, path: str
) -> DataFrame:
    """Return ``(digest, copies, circle, term, near)`` for each term of the texts in ``text_groups``.

    A text is cheaper to shuffle than its terms, so terms are extracted once, after the join.
    """
    groups = collect_list(struct("copies", "circle", "neighbours")).alias("circles")
    groups_by_text = text_groups.groupBy("digest").agg(groups)
    texts = pii_texts.dropDuplicates(["digest"]).join(groups_by_text, "digest")
    schema = groups_by_text.schema.toNullable().add("terms", ArrayType(StringType()))
    text_terms = stored(texts.mapInArrow(_extract_terms, schema), path)
    exploded = text_terms.select("*", inline("circles"))
    key_cols = ["digest", "copies", "circle"]
    near_terms = exploded.select(
        *key_cols, explode("neighbours").alias("term"), lit(True).alias("near")
    )
    distant_terms = exploded.select(
        *key_cols, explode(array_except("terms", "neighbours")), lit(False)
    )
    return near_terms.union(distant_terms)


def _document_frequencies(corpus: DataFrame, terms: DataFrame) -> DataFrame:
    """Return document frequencies as ``(term, holders)``, dropping any term not in ``terms``."""
    partial_counts = corpus.mapInArrow(_count_terms, "term string, holders long")
    flagged = partial_counts.withColumn("asked", lit(False)).union(
        terms.selectExpr("term", "0L", "true")
    )
    totals = flagged.groupBy("term").agg(
        F.sum("holders").alias("holders"), bool_or("asked").alias("asked")
    )
    return totals.where("asked").drop("asked")


def _extract_mentions(policy: DisclosurePolicy, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        digests, texts = batch["digest"].to_pylist(), batch["text"].to_pylist()
        entities_by_text = {
            text: _entity_context_terms(text, terms_of(text), policy)
            for text in set(texts)
        }
        rows = [
            {"digest": digest, "entity": entity, "neighbours": neighbours}
            for digest, text in zip(digests, texts)
            for entity, neighbours in entities_by_text[text]
        ]
        yield pa.RecordBatch.from_pylist(rows, _MENTIONS_SCHEMA)


def _extract_terms(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        terms = pa.array([*map(terms_of, batch["text"].to_pylist())], _STRING_LIST_TYPE)
        yield batch.select(["digest", "circles"]).append_column("terms", terms)


def _entity_context_terms(
    text: str, terms: set[str], policy: DisclosurePolicy
) -> list[tuple[str, set[str]]]:
    """Return each entity in a text with the ``terms`` inside it or within its context window."""
    spans = find_personal_data(text, policy.credentials)
    window = policy.window
    words = list(_iter_unmasked_words(text, spans))
    terms_by_entity: defaultdict[str, set[str]] = defaultdict(set)
    for span in spans:
        index = bisect_left(words, span.start, key=re.Match.start)
        context = (match[0] for match in words[max(index - window, 0) : index + window])
        terms_by_entity[_normalize_entity(text, span)] |= terms_of(
            " ".join([text[span.start : span.end], *context])
        )
    # An entity may start mid-word, leaving a fragment that is not a term of the text.
    return [
        (entity, candidates & terms) for entity, candidates in terms_by_entity.items()
    ]


def _count_terms(batches: Batches) -> Batches:
    """Yield a task's partial document frequencies, flushing whenever the counter grows large."""

    def flush() -> pa.RecordBatch:
        columns = pa.array(counts.keys(), pa.string()), pa.array(
            counts.values(), pa.int64()
        )
        counts.clear()
        return pa.record_batch(list(columns), names=["term", "holders"])

    counts: Counter[str] = Counter()
    for batch in rebatch_by_text_size(batches):
        for text in batch["text"].to_pylist():
            counts.update(terms_of(text))
        if len(counts) > _COUNTER_FLUSH_THRESHOLD:
            yield flush()
    yield flush()


def _normalize_entity(text: str, span: Span) -> str:
    """Return a canonical key for an entity, independent of case and number formatting."""
    value = text[span.start : span.end].lower()
    normalized = (
        re.sub("[^0-9]", "", value) if span.kind in ("card", "phone") else value
    )
    return f"{span.kind}:{normalized}"


def _sanitize_text(
    text: str, revealing_terms: list[str] | None, policy: DisclosurePolicy
) -> tuple[str, list[Span]]:
    spans = find_personal_data(text, policy.credentials)
    if revealing_terms:
        spans = sorted(
            [*spans, *_term_spans(text, spans, set(revealing_terms))],
            key=lambda s: s.start,
        )
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            stem = f"{text[start : start + _STEM_CHARS]}*"
            parts += text[cursor:start], (
                stem if kind == GENERALISED else f"[{kind.upper()}]"
            )
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]), spans


def _term_spans(
    text: str, entities: list[Span], revealing_terms: set[str]
) -> Iterator[Span]:
    for match in _iter_unmasked_words(text, entities):
        term = match[0].lower()
        if term in revealing_terms:
            is_stem_safe = (
                len(match[0]) > _STEM_CHARS
                and f"{term[:_STEM_CHARS]}*" not in revealing_terms
            )
            yield Span(GENERALISED if is_stem_safe else REMOVED, *match.span())


def _iter_unmasked_words(text: str, entities: list[Span]) -> Iterator[re.Match[str]]:
    """Iterate over the words that are not fully covered by entity spans."""
    mask = bytearray(len(text))
    for _, start, end in entities:
        mask[start:end] = b"\1" * (end - start)
    return (
        match
        for match in _TERM_PATTERN.finditer(text)
        if 0 in mask[match.start() : match.end()]
    )
