"""Tests for secret candidates, their features and the random forest. All credentials are fake."""

import hashlib
import random
import string
from itertools import groupby

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    uses_python_udf,
    table,
)
from vicinal.llm.secret_features import build_finding_features
from vicinal.llm.secret_scan import (
    CandidateRules,
    find_candidates,
    frequent_words,
    scan_secrets,
    train_secret_filter,
)

FINDING_SCHEMA = "value string, before string, after string, path string, is_secret boolean, label int"
DICTIONARY_WORDS = (
    "connection manager default request handler factory your here change".split()
)


def generate_finding(rng: random.Random) -> tuple:
    """Generate a labelled finding. Each false positive differs from a secret in one feature group."""
    value = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    name = rng.choice(["token", "apiKey", "DB_PASSWORD"])
    path = "deploy/prod.env"
    kind = rng.randrange(6)
    if kind == 0:
        name = rng.choice(["commit", "checksum"])
    elif kind == 1:
        path = "tests/fixtures.py"
    elif kind == 2:
        value = "".join(word.title() for word in rng.sample(DICTIONARY_WORDS, 4))
    return (
        value,
        f'{generate_text(3, rng.random())} {name} = "',
        '" and so on',
        path,
        kind > 2,
    )


@pytest.fixture(scope="module")
def secret_filter(spark):
    # Once a session has used an Observation, it can no longer be serialized along with a model.
    spark.range(1).observe(Observation(), count("*")).collect()
    rng = random.Random(0)
    rows = [generate_finding(rng) for _ in range(600)] + [
        (None,) * 5,
        (None,) * 4 + (False,),
    ]
    return train_secret_filter(
        table(spark, rows, FINDING_SCHEMA), DICTIONARY_WORDS, max_training_rows=500
    )


def test_classifies_held_out_findings_accurately(spark, secret_filter):
    rng = random.Random(1)
    held_out_df = table(
        spark, [generate_finding(rng) for _ in range(300)], FINDING_SCHEMA
    )
    scored_df = secret_filter.score(held_out_df)
    assert not uses_python_udf(scored_df)
    predictions = collect_sorted_rows(scored_df, "probability", "is_secret")
    is_correct = [(score >= 0.5) == label for score, label in predictions]
    assert len(is_correct) == 300 and sum(is_correct) >= 0.98 * 300


def test_features_match_hand_computed_values(spark):
    finding = (
        "YourManagerX9",
        "see the commit. myApiKey: '",
        "' example",
        "docs/setup.md",
    )
    features = build_finding_features(DICTIONARY_WORDS)
    df = table(spark, [finding], FINDING_SCHEMA)
    actual = df.select(
        *(column.alias(name) for name, column in features.items())
    ).first()
    assert {
        name: value for name, value in actual.asDict().items() if value
    } == pytest.approx(
        {
            "length": 13,
            "distinct_characters": 11,
            "dictionary_coverage": 11 / 13,
            "assigned": 1,
            "quoted": 1,
            "lower_to_lower": 7 / 13,
            "lower_to_upper": 2 / 13,
            "upper_to_lower": 2 / 13,
            "upper_to_digit": 1 / 13,
            "named_as_credential": 2,
            "near_credential": 2,
            "near_identifier": 1,
            "near_placeholder": 1,
            "path_of_samples": 2,
        }
    )


def test_candidate_offsets_are_in_code_points(spark):
    text = (
        "🙂 é pwd='hunter2hunter2' https://a.example/b x=short "
        + "0123456789abcdef " * 3000
    )
    actual = collect_sorted_rows(
        find_candidates(documents(spark, [(1, text)])), "start", "end", "value"
    )
    assert all(text[start:end] == value for start, end, value in actual)
    assert sorted(value for *_, value in actual) == ["0123456789abcdef"] * 3000 + [
        "hunter2hunter2"
    ]


def test_value_after_long_key_is_extracted_with_key_in_context(spark):
    lines = ["DATABASE_ADMIN_PASSWORD=hunter2!x", 'SERVICE_ACCESS_TOKEN = "q8Zr1LmX0v"']
    docs = documents(spark, enumerate([*lines, "cThacjFMbVgwdlRiN0twVw== follows"]))
    assert set(collect_sorted_rows(find_candidates(docs), "before", "value")) >= {
        ("DATABASE_ADMIN_PASSWORD=", "hunter2!x"),
        ('SERVICE_ACCESS_TOKEN = "', "q8Zr1LmX0v"),
        ("", "cThacjFMbVgwdlRiN0twVw=="),
    }


def test_short_and_quoted_values_are_extracted_in_full(spark):
    expected = {
        "password=hunter2": ["hunter2"],
        "DATABASE_ADMIN_PASSWORD=abc": ["DATABASE_ADMIN_PASSWORD", "abc"],
        "auth: pwd: 7": ["7"],
        "see postgres://admin:S3cr3t@db.example/app now": ["S3cr3t"],
        "Authorization: Bearer q8Zr1": ["q8Zr1"],
        'password = "my long pass phrase"': ["my long pass phrase"],
        """{"pin": "12", "x": 'a,b; c'}""": ["12", "a,b; c"],
        r'secret="say \"hi\" now"': [r"say \"hi\" now"],
        'run = "env token=q8Zr1LmX0v go"': ["env token=q8Zr1LmX0v go", "q8Zr1LmX0v"],
        'pwd="open\nline"': ["open"],
        'note: the password = ""': [],
        'x="' + r"a \n" * 20_000 + '"': [r"a \n" * 20_000],
    }
    texts = list(expected)
    candidates_df = find_candidates(documents(spark, enumerate(texts)))
    actual = sorted(
        collect_sorted_rows(candidates_df, "doc_id", "start", "end", "value")
    )
    assert all(texts[n][start:end] == value for n, start, end, value in actual)
    assert [(texts[n], value) for n, _, _, value in actual] == [
        (text, value) for text in texts for value in expected[text]
    ]


def test_scan_reports_secrets_and_drops_false_positives(spark, secret_filter):
    value = "q8Zr1LmX0vTb7KpW3nYc5HdJ"
    prod_path = "deploy/prod.env"
    text_with_secret = f'{generate_text(20_000, 1)} token = "{value}" at the end'
    rows = [
        (1, text_with_secret, None, prod_path),
        (1, text_with_secret, None, prod_path),
        (None, text_with_secret, None, prod_path),
        (2, f'built from commit = "{value}" today', None, prod_path),
        (3, f'token = "{value}"', None, "tests/fixtures.py"),
        (4, 'token = "DefaultRequestHandlerFactory"', None, prod_path),
        *make_edge_case_rows(),
    ]
    findings_df = scan_secrets(documents(spark, rows), secret_filter, path="source")
    offset_and_hash = (
        text_with_secret.index(value),
        hashlib.sha256(value.encode()).hexdigest(),
    )
    assert collect_sorted_rows(
        findings_df, "doc_id", "start", "value_sha256"
    ) == sort_rows([(1, *offset_and_hash), (None, *offset_and_hash)])


def test_detects_formats_absent_from_training_data(spark, secret_filter):
    value = "q8Zr1LmX0vTb7KpW3nYc5HdJ"
    texts = (
        f"see postgres://admin:{value}@db.example/app now",
        f"Authorization: Bearer {value}",
    )
    docs = documents(
        spark, [(n, text, None, "deploy/prod.env") for n, text in enumerate(texts)]
    )
    actual = collect_sorted_rows(
        scan_secrets(docs, secret_filter, path="source"), "doc_id", "start", "end"
    )
    assert [texts[n][start:end] for n, start, end in actual] == [value, value]


def test_bare_tokens_match_reference_scan_with_custom_min_length(spark):
    rng, delimiters = random.Random(2), " .(é"
    texts = ["".join(rng.choices("aB3_-" * 3 + delimiters, k=300)) for _ in range(30)]
    expected = []
    for doc_id, text in enumerate(texts):
        for is_token, offsets in groupby(
            range(len(text)), lambda i, text=text: text[i] not in delimiters
        ):
            if is_token and len(offsets := list(offsets)) >= 5:
                expected.append((doc_id, offsets[0], offsets[-1] + 1))
    candidates_df = find_candidates(
        documents(spark, enumerate(texts)), rules=CandidateRules(5)
    )
    assert collect_sorted_rows(candidates_df, "doc_id", "start", "end") == sort_rows(
        expected
    )


def test_untrained_filter_keeps_all_candidates(spark):
    empty_dictionary = frequent_words(documents(spark, []))
    untrained = train_secret_filter(table(spark, [], FINDING_SCHEMA), empty_dictionary)
    assert scan_secrets(documents(spark, []), untrained).count() == 0
    findings_df = scan_secrets(documents(spark, [(1, "a" * 20)]), untrained)
    assert collect_sorted_rows(findings_df, "path", "start", "end", "probability") == [
        (None, 0, 20, 1.0)
    ]


def test_dictionary_contains_most_frequent_words(spark):
    docs = documents(
        spark, [(1, "pear plum fig plum"), (2, "plum pear apple kiwi"), (3, None)]
    )
    assert frequent_words(docs, size=3) == ["plum", "pear", "apple"]
