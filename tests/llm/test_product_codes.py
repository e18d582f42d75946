"""Test equal-average search and product quantization against brute force on Python integers."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import sort_rows, collect_sorted_rows, table
from tests.support import generate_clustered_vectors, get_physical_plan
from vicinal.errors import InvalidArgument
from vicinal.llm.equal_average import find_nearest_entries
from vicinal.llm.jobs import compressed_embeddings
from vicinal.llm.product_codes import (
    ProductQuantizerConfig,
    decode_vectors,
    encode_vectors,
    train_codebooks,
)
from vicinal.plans import sizing

COLUMNS = (
    "vec_id long, embedding array<float>, label int, code int, error int, dims int"
)


def full_search(part: list[int], book: list[list[int]]) -> tuple[int, int]:
    return min(
        (sum((x - y) ** 2 for x, y in zip(part, entry)), n)
        for n, entry in enumerate(book)
    )


def reference_encode(
    rows: list[tuple], config: ProductQuantizerConfig
) -> tuple[list[tuple], str]:
    """Return ``(vec_id, code, error)`` for each valid row, and the digest of the codebooks."""
    valid_rows = [
        (vec_id, [float(np.float32(x)) for x in vector])
        for vec_id, vector, *_ in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    encoded_rows, components = [], []
    for dims in sorted({len(vector) for _, vector in valid_rows}):
        width, split_rows = config.width(dims), []
        for vec_id, vector in (row for row in valid_rows if len(row[1]) == dims):
            padded = [math.floor(config.scale * x) for x in vector] + [
                0
            ] * config.parts * width
            split_rows.append(
                (
                    vec_id,
                    [padded[n * width : (n + 1) * width] for n in range(config.parts)],
                )
            )
        codebooks = [
            [subvectors[n] for _, subvectors in split_rows[: config.entries]]
            for n in range(config.parts)
        ]
        for n, codebook in enumerate(codebooks):
            for _ in range(config.rounds):
                clusters = [[] for _ in codebook]
                for _, subvectors in split_rows:
                    clusters[full_search(subvectors[n], codebook)[1]].append(
                        subvectors[n]
                    )
                for entry, members in enumerate(clusters):
                    codebook[entry] = (
                        [sum(xs) // len(members) for xs in zip(*members)]
                        if members
                        else codebook[entry]
                    )
            components += [x for entry in codebook for x in entry]
        for vec_id, subvectors in split_rows:
            errors, entries = zip(*map(full_search, subvectors, codebooks))
            encoded_rows.append(
                (vec_id, bytes(entries), sum(errors) if sum(errors) < 2**63 else None)
            )
    return (
        sort_rows(encoded_rows),
        hashlib.sha256(",".join(map(str, components)).encode()).hexdigest(),
    )


def train_and_encode(df, config: ProductQuantizerConfig) -> tuple[list[tuple], str]:
    codebooks = train_codebooks(df, config)
    return (
        collect_sorted_rows(encode_vectors(df, codebooks), "vec_id", "code", "error"),
        codebooks.digest(),
    )


small_rows = st.lists(
    st.lists(st.integers(-3, 3), min_size=2, max_size=2), min_size=1, max_size=12
)


@settings(deadline=None, max_examples=300)
@given(small_rows, small_rows)
def test_search_matches_brute_force_including_ties(parts, book):
    nearest = find_nearest_entries(np.array(parts), np.array(book))
    assert list(zip(nearest.distances, nearest.entries)) == [
        full_search(part, book) for part in parts
    ]


def test_entry_exactly_on_bound_is_not_pruned():
    assert find_nearest_entries(
        np.array([[0, 0]]), np.array([[1, 1], [1, -1]])
    ).entries == [0]


def test_search_prunes_entries_with_distant_sums():
    rng = np.random.default_rng(0)
    subvectors = rng.integers(0, 4000, (2000, 1)) + rng.integers(-50, 50, (2000, 8))
    assert find_nearest_entries(subvectors, subvectors[:64]).compared < 0.1 * 64 * len(
        subvectors
    )


def test_codes_match_reference_k_means_on_edge_cases(spark):
    valid_rows = [
        (300 - n, vector.tolist(), n % 3)
        for n, vector in enumerate(generate_clustered_vectors(90, 8, seed=1))
    ]
    duplicate_rows = [(n, valid_rows[0][1], None) for n in range(1, 4)] + [
        valid_rows[5],
        (None, valid_rows[6][1]),
    ]
    invalid_rows = [
        (0, None),
        (-1, [None] * 8),
        (-2, [math.nan] * 8),
        (-3, [math.inf, *[0.0] * 7]),
    ]
    edge_case_rows = [
        (400, []),
        (401, [0.5, -0.25, 1e-9]),
        (402, [-1e-9, 0.0, 1.0]),
        (403, [0.0] * 8),
    ]
    rows = valid_rows + duplicate_rows + invalid_rows + edge_case_rows
    config = ProductQuantizerConfig(4, 5, rounds=3)
    assert train_and_encode(table(spark, rows, COLUMNS), config) == reference_encode(
        rows, config
    )


def test_encoding_is_exact_for_large_components(spark):
    vectors = (generate_clustered_vectors(40, 4, seed=2) + 5) * np.resize(
        [1, -7e4, 1e9], (40, 1)
    )
    rows = list(enumerate(vectors.tolist()))
    config = ProductQuantizerConfig(2, 3, rounds=2)
    actual = train_and_encode(table(spark, rows, COLUMNS), config)
    assert actual == reference_encode(rows, config)
    assert {error is None for _, _, error in actual[0]} == {True, False}


def test_reconstruction_error_matches_reported_error(spark):
    vectors = generate_clustered_vectors(400, 16, seed=3, clusters=8)
    config = ProductQuantizerConfig(4, 32)
    df = table(spark, enumerate(vectors.tolist()), COLUMNS).checkpoint()
    codebooks = train_codebooks(df, config)
    codes_df = encode_vectors(df, codebooks)
    assert "Exchange" not in get_physical_plan(codes_df)
    errors = dict(collect_sorted_rows(codes_df, "vec_id", "error"))
    for vec_id, reconstructed in collect_sorted_rows(
        decode_vectors(codes_df, codebooks)
    ):
        distance = np.linalg.norm(vectors[vec_id] - reconstructed)
        assert distance == pytest.approx(
            math.sqrt(errors[vec_id]) / config.scale, abs=1e-3
        )
    assert (
        np.mean(list(errors.values())) / config.scale**2
        < 0.15 * vectors.var(axis=0).sum()
    )


def test_empty_input(spark):
    assert train_and_encode(
        table(spark, [], COLUMNS), ProductQuantizerConfig()
    ) == reference_encode([], ProductQuantizerConfig())


def test_rejects_codebooks_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set(sizing.CENTRE_BYTES.key, 100)
    with pytest.raises(InvalidArgument, match="centreBytes"):
        train_codebooks(table(session, [(1, [0.5] * 8)], COLUMNS))


def test_report_sums_errors_by_label_with_nulls_as_one_group(
    either, sample_tables, tmp_path
):
    source_table = pq.read_table(f"{sample_tables}/embeddings.parquet").slice(0, 120)
    labels = [None if n % 3 == 0 else n % 4 for n in range(120)]
    embeddings = source_table.drop_columns("label").append_column(
        "label", pa.array(labels)
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    label_by_id = dict(collect_sorted_rows(embeddings, "vec_id", "label"))
    codes, digest = reference_encode(
        collect_sorted_rows(embeddings, "vec_id", "embedding"), ProductQuantizerConfig()
    )
    error_by_label = Counter()
    for vec_id, _, error in codes:
        error_by_label[label_by_id[vec_id]] += error
    expected = [
        (n, code.hex(), error, error_by_label[label_by_id[n]], digest)
        for n, code, error in codes
    ]
    assert collect_sorted_rows(
        compressed_embeddings(either, str(tmp_path))
    ) == sort_rows(expected)
