"""Test the source divergence audit against dense Python and SQL reference implementations."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)
from tests.support import assert_same_rows, get_physical_plan, run_sql
from vicinal.errors import InvalidArgument
from vicinal.llm.divergence import AuditConfig, source_divergence
from vicinal.llm.jobs import divergence_audit
from vicinal.llm.jobs_sql import SOURCE_DIVERGENCE
from vicinal.llm.term_counts import deduplicate_texts, count_terms


def reference_tokenize(text: str | None) -> list[str]:
    terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower().decode() for term in terms]


def reference_audit(rows: list[tuple], config: AuditConfig) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        term_counts[lang or ""][source or ""].update(reference_tokenize(text))
        doc_freqs[lang or ""].update(set(reference_tokenize(text)))
    result = []
    for lang, by_source in term_counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= config.min_documents
        ]

        def compute_distribution(
            counts: Counter, vocab: list[str] = vocab
        ) -> dict[str, int]:
            total = sum(counts[term] + config.smoothing for term in vocab)
            return {
                t: 1 + config.scale * (counts[t] + config.smoothing) // total
                for t in vocab
            }

        baseline = compute_distribution(sum(by_source.values(), Counter()))
        for source, counts in by_source.items():
            dist = compute_distribution(counts)
            other_dists = {
                name: compute_distribution(c)
                for name, c in by_source.items()
                if name != source
            }
            scores_by_part = {
                "pair": {
                    name: sum(abs(dist[t] - q[t]) for t in vocab)
                    for name, q in other_dists.items()
                },
                "term": {
                    t: dist[t] - baseline[t]
                    for t in vocab
                    if counts[t] and dist[t] > baseline[t]
                },
            }
            for part, scores in scores_by_part.items():
                ranked = sorted(
                    scores.items(), key=lambda item: (-item[1], item[0].encode())
                )
                reported = ranked if part == "pair" else ranked[: config.top_terms]
                result += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(reported, start=1)
                ]
    return sort_rows(result)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(3)
    sources = [
        None,
        "",
        "wiki",
        "Wiki",
        "ü",
        "\U0001f642",
        "￮",
        *(f"s{n}" for n in range(6)),
    ]
    texts = [generate_text(rng.randint(1, 60), seed) for seed in range(60)]
    texts += [text for _, text in make_edge_case_rows()] + [
        "Éa éA ￮ \U0001f642 x1y_z"
    ] * 9
    rows = [
        (n, rng.choice(texts), rng.choice(["en", "de", "", None]), rng.choice(sources))
        for n in range(400)
    ]
    singleton_rows = [
        (900, "only once", "fi", "a"),
        (901, None, "fi", "b"),
        (902, "1 2", "en", "digits"),
    ]
    return [*rows, *rows[:20], *singleton_rows, (None, "so alone " * 3, "sv", "a")]


@pytest.mark.parametrize("tile_sources, tile_entries", [(128, 100_000), (3, 40)])
def test_audit_matches_dense_reference(either, corpus, tile_sources, tile_entries):
    config = AuditConfig(
        3, top_terms=7, tile_sources=tile_sources, tile_entries=tile_entries
    )
    result_df = source_divergence(documents(either, corpus), config)
    assert collect_sorted_rows(result_df) == reference_audit(corpus, config)
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)


def test_scaled_probabilities_are_exact_when_product_overflows_long(spark, corpus):
    config = AuditConfig(3, smoothing=10**6, scale=10**15)
    assert collect_sorted_rows(
        source_divergence(documents(spark, corpus), config)
    ) == reference_audit(corpus, config)


def test_texts_are_deduplicated_per_language_before_tokenizing(either):
    rows = [(n, "Same same", "en", "ab"[n % 3 > 0]) for n in range(300)]
    rows += [(300, "Same same", "de", "a"), (301, "other", "en", "a")]
    deduped = collect_sorted_rows(deduplicate_texts(documents(either, rows)))
    source_counts = {
        (lang, text): sorted(tuple(s.values()) for s in sources)
        for lang, text, sources in deduped
    }
    assert len(deduped) == 3 and source_counts == {
        ("en", "Same same"): [("a", 100), ("b", 200)],
        ("de", "Same same"): [("a", 1)],
        ("en", "other"): [("a", 1)],
    }
    assert ("en", "b", "same", 400, 200) in collect_sorted_rows(
        count_terms(documents(either, rows))
    )


def test_pairwise_divergence_is_zero_for_language_without_frequent_terms(spark):
    result_df = source_divergence(
        documents(spark, [(1, "rare", "en", "a"), (2, None, "en", None)])
    )
    assert collect_sorted_rows(result_df) == [
        ("en", "", "pair", "a", 0, 1),
        ("en", "a", "pair", "", 0, 1),
    ]


def test_empty_input(spark):
    result_df = source_divergence(documents(spark, []))
    assert result_df.isEmpty() and dict(result_df.dtypes)["rank"] == "int"


def test_rejects_invalid_config():
    with pytest.raises(InvalidArgument):
        AuditConfig(smoothing=0)


def test_report_matches_sql_reference(spark, sample_tables):
    actual = divergence_audit(spark, sample_tables).toArrow()
    assert set(actual["part"].to_pylist()) == {"pair", "term"}
    assert_same_rows(actual, run_sql(SOURCE_DIVERGENCE, sample_tables))
