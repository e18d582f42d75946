"""Test PII patterns and disclosure rules against reference implementations. All PII is synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    table,
)
from vicinal.llm.jobs import personal_data_report
from vicinal.llm.pii import DisclosurePolicy, _document_frequencies, sanitize
from vicinal.llm.pii_patterns import PII_KINDS, find_personal_data

FRAGMENTS = [
    *"@@..+-() a0é٣",
    "b.org",
    "255",
    "256",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "+1 555",
]


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def luhn_checksum(digits):
        return (
            sum(sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits[::-1]))
            % 10
        )

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 12 <= len(extract_digits(candidate)) <= 19
            and not luhn_checksum(extract_digits(candidate)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_patterns_match_reference(text):
    assert find_personal_data(text) == reference_pii_spans(text)


@pytest.mark.parametrize("unit", ["a", "7", "a@", "+1", "@a"])
def test_long_repetitive_input_runs_in_linear_time(unit):
    assert find_personal_data(unit * 500_000) == []


def test_disclosing_terms_are_generalised_or_removed(spark):
    rows = [(n, f"a plain letter by Lorna number {'x' * n}") for n in range(1, 200)]
    rows += [
        (200, "a letter by Lovelace of Quux: ada@mail.example"),
        (201, "QUUX, lovelace: ADA@mail.example or +44 20 7946 0000"),
        (202, "a rare word beside 10.0.0.1"),
        (202, "a rare word beside 10.0.0.1"),
        (None, "🙂 +1.2.3.4 555 0100 and 4111-1111-1111-1111"),
    ]
    docs = documents(spark, rows + make_edge_case_rows())
    result_df = sanitize(docs)
    assert result_df.columns == [*docs.columns, "spans"]
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(
        [
            *rows[:199],
            # In this corpus "of", "or" and "and" only occur near an entity, so they look like names.
            (200, "a letter by Lo* [REMOVED] [REMOVED]: [EMAIL]"),
            (201, "[REMOVED], lo*: [EMAIL] [REMOVED] [PHONE]"),
            (202, "a [REMOVED] [REMOVED] [REMOVED] [IP]"),
            (202, "a [REMOVED] [REMOVED] [REMOVED] [IP]"),
            (None, "🙂 [PHONE] [REMOVED] [CARD]"),
            *make_edge_case_rows(),
        ]
    )


def test_masks_name_near_address_in_unique_or_duplicated_text(spark):
    filler = "please write a long note to the bank"
    cases = [
        (
            f"Zyzzyva {filler}, Lovelace: ada@mail.example",
            f"Zyzzyva {filler}, Lo*: [EMAIL]",
        ),
        *[("write to cb@mail.example (Babbage)", "write to [EMAIL] (Ba*)")] * 3,
        (f"Noether, {filler} noether@mail.example", f"No*, {filler} [EMAIL]"),
        # Without smoothing, co-occurring in one of two documents would count as an association.
        ("write soon to 10.0.0.1", "write soon to [IP]"),
        ("soon", "soon"),
        *[(filler, filler)] * 200,
    ]
    texts, expected = zip(*cases)
    docs = documents(spark, enumerate(texts))
    assert collect_sorted_rows(sanitize(docs), "doc_id", "text") == sort_rows(
        enumerate(expected)
    )
    low_support_df = sanitize(docs, DisclosurePolicy(min_support=1)).where("doc_id = 0")
    assert collect_sorted_rows(low_support_df, "text") == [
        (f"[REMOVED] {filler}, Lo*: [EMAIL]",)
    ]


def test_disclosure_matches_pmi_reference(cramped):
    rng = random.Random(0)
    policy = DisclosurePolicy(threshold=0.55, min_support=2)
    addresses = [f"10.0.0.{n}" for n in range(25)]
    texts = [
        " ".join([generate_text(25, n), *rng.sample(addresses, n % 3)])
        for n in range(90)
    ]
    texts += [texts[1]] * 40 + [generate_text(25, n) for n in range(100, 200)]
    words_by_doc = [set(re.findall("[a-z]+", text)) for text in texts]
    inverted_index = defaultdict(set)
    for n, text in enumerate(texts):
        for term in words_by_doc[n] | (set(text.split()) & set(addresses)):
            inverted_index[term].add(n)

    def is_within_window(word: str, address: str, text: str) -> bool:
        contexts = f"{text} ".split(f" {address} ")
        before, after = (re.findall("[a-z]+", context) for context in contexts)
        return word in before[-policy.window :] + after[: policy.window]

    def discloses(word: str, address: str) -> bool:
        word_docs = inverted_index[word]
        address_docs = inverted_index[address]
        shared_docs = word_docs & address_docs
        pmi = math.log(
            len(shared_docs) * len(texts) / len(word_docs) / len(address_docs)
        )
        information_content = math.log(len(texts) / len(address_docs))
        if len({texts[n] for n in shared_docs}) > 1:
            return pmi >= policy.threshold * information_content
        prior = len(address_docs) / len(texts)
        pseudocount = policy.smoothing
        smoothed_pmi = math.log(
            (len(shared_docs) + pseudocount * prior)
            / (len(word_docs) + pseudocount)
            / prior
        )
        in_window = is_within_window(word, address, texts[min(shared_docs)])
        return in_window and smoothed_pmi >= policy.threshold * information_content

    expected = {
        (n, word)
        for address in addresses
        for n in inverted_index[address]
        for word in words_by_doc[n]
        if discloses(word, address)
    }
    result = collect_sorted_rows(
        sanitize(documents(cramped, enumerate(texts)), policy), "doc_id", "spans"
    )
    actual = {
        (n, texts[n][span["start"] : span["end"]])
        for n, spans in result
        for span in spans
        if span["kind"] != "ip"
    }
    assert len(expected) > 20 and actual == expected


def test_full_term_lists_are_stored_only_for_texts_with_recurring_entities(spark, path):
    texts = [
        "first from 10.0.0.1",
        "second from 10.0.0.1",
        *["a copy from 10.0.0.2"] * 2,
        "none",
    ]
    sanitize(documents(spark, enumerate(texts)), work_dir=path)
    intermediate_dfs = [
        spark.read.parquet(str(subdir)) for subdir in Path(path).iterdir()
    ]
    (terms_df,) = (df for df in intermediate_dfs if "terms" in df.columns)
    digests = [(hashlib.md5(text.encode()).hexdigest(),) for text in texts[:2]]
    assert collect_sorted_rows(terms_df, "digest") == sort_rows(digests)


def test_document_frequencies_include_only_requested_terms(spark):
    corpus_df = documents(spark, enumerate(["red red green", "Red blue", ""])).select(
        "text"
    )
    terms_df = table(spark, [("red",), ("red",), ("bl*",)], "term string")
    assert collect_sorted_rows(
        _document_frequencies(corpus_df, terms_df), "term", "holders"
    ) == [("bl*", 1), ("red", 2)]


def test_unique_and_recurring_entities_with_duplicate_and_null_rows(either):
    filler = "one two three four five six"
    cases = [
        *[(1, f"Quux {filler} 10.0.0.1 {filler}", f"[REMOVED] {filler} [IP] {filler}")]
        * 2,
        (
            None,
            f"10.0.0.1 {filler} quux {filler} 10.0.0.2 Zyzzyva",
            f"[IP] {filler} [REMOVED] {filler} [IP] [REMOVED]",
        ),
        (None, f"Xylo {filler} 10.0.0.3 Wombat", f"Xylo {filler} [IP] [REMOVED]"),
        (None, None, None),
        (2, "", ""),
        *[(3, f"{filler} 10 0 1 2 3", f"{filler} 10 0 1 2 3")] * 200,
    ]
    result_df = sanitize(documents(either, [case[:2] for case in cases]))
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(
        case[::2] for case in cases
    )


def test_empty_input(spark):
    assert sanitize(documents(spark, [])).count() == 0


def test_report_has_expected_span_counts_and_digests(spark, sample_tables):
    texts = dict(
        collect_sorted_rows(
            pq.read_table(f"{sample_tables}/documents.parquet"), "doc_id", "text"
        )
    )
    report = personal_data_report(spark, sample_tables).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for doc_id, *counts, digest, spans in report:
        expected_spans = reference_pii_spans(texts[doc_id] or "")
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert counts == [
            sum(span[0] == kind for span in expected_spans) for kind in PII_KINDS
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(",")) and bool(spans) == bool(
            expected_spans
        )
