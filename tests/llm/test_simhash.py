"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)
from vicinal.llm import simhash
from vicinal.llm.jobs import simhash_groups
from vicinal.llm.simhash import (
    find_close_pairs,
    keep_one_per_group,
    near_duplicate_groups,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(rows: list[tuple]) -> list[list[tuple]]:
    """Group near-duplicates by comparing all pairs; members are ``(doc_id, fingerprint, text)``."""
    groups = []
    for doc_id, text in rows:
        fingerprint = reference_fingerprint(text)
        matches = [
            any((fingerprint ^ other).bit_count() <= 3 for _, other, _ in group)
            for group in groups
        ]
        merged = [
            member
            for group, is_match in zip(groups, matches)
            if is_match
            for member in group
        ]
        groups = [group for group, is_match in zip(groups, matches) if not is_match]
        groups.append([*merged, (doc_id, fingerprint, text)])
    return groups


def min_doc_id(group: list[tuple]) -> int | None:
    return min((doc_id for doc_id, *_ in group if doc_id is not None), default=None)


def make_duplicate_heavy_rows() -> list[tuple]:
    """Build rows with near-duplicates of one text, exact duplicates of another, and unrelated texts."""
    rng = random.Random(0)
    words = generate_text(500, 0).split()
    near_duplicates = [
        " ".join(word for word in words if rng.random() > 0.006) for _ in range(150)
    ]
    texts = (
        near_duplicates
        + [generate_text(90, 1).upper()] * 30
        + [generate_text(90, seed) for seed in range(1, 40)]
    )
    rng.shuffle(texts)
    return [*enumerate(texts, start=-5), *make_edge_case_rows()]


def test_groups_match_brute_force_reference(either):
    rows = make_duplicate_heavy_rows()
    actual = collect_sorted_rows(
        near_duplicate_groups(documents(either, rows), tile_rows=8)
    )
    assert sort_rows(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == sort_rows(
        (doc_id, fingerprint, min_doc_id(group))
        for group in reference_duplicate_groups(rows)
        for doc_id, fingerprint, _ in group
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_duplicate_heavy_rows()
    docs = documents(spark, rows)
    deduplicated_df = keep_one_per_group(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        (min_doc_id(group),) for group in reference_duplicate_groups(rows)
    )


@pytest.mark.parametrize("pivots, distance", [(1, 3), (32, 3), (32, 0), (8, 9)])
def test_pivot_table_finds_all_close_pairs(pivots, distance):
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(-(2**63), 2**63, 10).repeat(30)
    for _ in range(3):
        fingerprints ^= rng.integers(0, 2, 300) << rng.integers(0, 64, 300)
    tiles = rng.integers(0, 2, 300)
    batches = find_close_pairs(fingerprints, tiles, distance, pivots)
    actual = sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
    unsigned = fingerprints.view(np.uint64)
    assert actual == [
        (a, b)
        for a, b in combinations(range(300), 2)
        if tiles[a] == tiles[b]
        and int(unsigned[a] ^ unsigned[b]).bit_count() <= distance
    ]


@pytest.mark.parametrize(
    "fingerprints, tables", [(10**5, 4), (10**8, 10), (10**11, 20)]
)
def test_block_masks_tolerate_any_three_bit_flips(fingerprints, tables):
    masks = np.array(simhash._block_masks(fingerprints, 3)).view(np.uint64)
    flips = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)], "u8"
    )
    assert len(masks) == tables and (flips[:, None] & masks == 0).any(axis=1).all()


def test_empty_input(spark):
    assert keep_one_per_group(documents(spark, [])).count() == 0


def test_report_formats_fingerprints_as_hex(spark, sample_tables):
    docs = collect_sorted_rows(
        pq.read_table(f"{sample_tables}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_rows(simhash_groups(spark, sample_tables)) == sort_rows(
        (doc_id, f"{fingerprint:016x}", min_doc_id(group))
        for group in reference_duplicate_groups(docs)
        for doc_id, fingerprint, _ in group
    )
