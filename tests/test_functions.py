"""Tests for column expressions on small in-memory DataFrames."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.support import compute_exact_distances, uniform, make_vector_df
from vicinal.errors import InvalidArgument
from vicinal.functions import checks, text, vectors
from vicinal.functions.filters import apply_filter, contain_any
from vicinal.functions.quantization import round_to_half
from vicinal.plans.scratch import local_frame


def evaluate_column(spark, column, values, dtype):
    df = local_frame(spark, [(value,) for value in values], f"x {dtype}")
    return [row[0] for row in df.select(column).collect()]


@pytest.mark.parametrize("metric", ["cosine", "l2", "ip", "mips_l2"])
def test_distances_match_reference(spark, metric):
    doc_vectors = uniform(20, 16, seed=1)
    query = uniform(1, 16, seed=2)
    doc_vectors[3], doc_vectors[4], doc_vectors[5] = 0, query, -query
    max_norm_args = (
        [float((doc_vectors.astype(float) ** 2).sum(axis=1).max())]
        if metric == "mips_l2"
        else []
    )
    distance = getattr(vectors, f"{metric}_distance")(
        lit(query[0].tolist()), "vec", *max_norm_args
    )
    actual = [
        row[0] for row in make_vector_df(spark, doc_vectors).select(distance).collect()
    ]
    assert actual == pytest.approx(
        compute_exact_distances(metric, query, doc_vectors)[0], abs=1e-6
    )


def test_dense_vector_validation(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    is_valid = expr(checks.is_valid_dense("x", 2))
    actual = evaluate_column(spark, is_valid, [[0.0, 3e38], *invalid], "array<float>")
    assert actual == [True] + [False] * len(invalid)


def test_sparse_vector_validation(spark):
    valid = [{}, {0: 0.0, 2**32 - 1: -1.0}]
    invalid = [None, {-1: 1.0}, {2**32: 1.0}, {1: None}, {1: math.nan}]
    actual = evaluate_column(
        spark, expr(checks.is_valid_sparse("x")), valid + invalid, "map<bigint, float>"
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_half_precision_matches_ieee(spark):
    fp16_values = np.arange(0x7C00, dtype=np.uint16).view(np.float16).astype(np.float32)
    values = np.concatenate(
        [(fp16_values[1:] + fp16_values[:-1]) / 2, -fp16_values * 1.0001, [65519]]
    )
    values = values.astype(np.float32)
    actual = evaluate_column(spark, round_to_half(col("x")), values.tolist(), "float")
    assert actual == values.astype(np.float16).tolist()


def test_ascii_tokenization_splits_before_lowercasing(spark):
    texts = ["Naïve_x2 \N{KELVIN SIGN}elvin", None]
    assert evaluate_column(spark, text.terms("x"), texts, "string") == [
        ["na", "ve", "x2", "elvin"],
        [],
    ]


def test_unicode_tokenization(spark):
    words = ["Naïve", "ΟΔΟΣ", "İz", "٤٢", "日本"]
    actual = evaluate_column(
        spark, text.terms("x", text.UNICODE_TERM_PATTERN), ["_".join(words)], "string"
    )
    assert actual == [[word.lower() for word in words]]


def test_and_operator_is_case_sensitive(spark):
    actual = evaluate_column(
        spark, text.parse_conjunction_terms("x"), [" A AND and AND a ANDES"], "string"
    )
    assert actual == [["a", "and", "andes"]]


def test_term_counts_for_long_and_empty_text(spark):
    tokens = [f"t{i % 50_000}" for i in range(150_001)]
    counts, empty_counts = evaluate_column(
        spark, text.term_counts("x"), [tokens, []], "array<string>"
    )
    assert dict(counts) == {term: 4 if term == "t0" else 3 for term in tokens}
    assert empty_counts == []


@pytest.fixture(scope="module")
def tagged(spark):
    rows = [
        (1, 2020, ["physics", None]),
        (2, 2021, ["a) AND tags CONTAIN_ANY (b"]),
        (3, None, [None]),
        (4, 2022, None),
    ]
    return local_frame(spark, rows, "id int, year int, tags array<string>")


@pytest.mark.parametrize(
    ("condition", "ids"),
    [
        (" ", [1, 2, 3, 4]),
        ("year > 2020", [2, 4]),
        ("tags CONTAIN_ANY ('physics', 'art') AND year >= 2020", [1]),
        ("tags CONTAIN_ANY ('a) AND tags CONTAIN_ANY (b')", [2]),
        ("tags[0] = 'a) AND tags CONTAIN_ANY (b'", [2]),
        ("NOT tags CONTAIN_ANY ('physics')", [2, 3, 4]),
    ],
)
def test_filter_expressions_select_matching_rows(tagged, condition, ids):
    assert [row.id for row in apply_filter(tagged, condition).collect()] == ids


def test_contain_any_column(tagged):
    assert [
        row.id for row in tagged.where(contain_any("tags", ["physics"])).collect()
    ] == [1]


@pytest.mark.parametrize("condition", ["year >=", "shelf = 1", "tags CONTAIN_ANY ('a'"])
def test_rejects_invalid_filter_expressions(tagged, condition):
    with pytest.raises(InvalidArgument):
        apply_filter(tagged, condition)
