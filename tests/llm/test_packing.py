"""Test sum-of-squares bin packing against brute force, and that every token round-trips."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    documents,
    library_ids,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)
from tests.support import get_physical_plan
from vicinal.llm.jobs import packing_layout
from vicinal.llm.packing import (
    FillLevelHistogram,
    Piece,
    assemble_sequences,
    pack_documents,
    pack_stream,
)


def check_sequence_lengths(pieces) -> list[int]:
    """Return the sequence lengths, asserting that each one's pieces are non-empty and contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(0)
    histogram = FillLevelHistogram(20)
    fill_levels = []

    def compute_cost(sequence_id: int, size: int) -> int:
        new_levels = [
            fill + size * (n == sequence_id) for n, fill in enumerate([*fill_levels, 0])
        ]
        return sum(
            count**2 for fill, count in Counter(new_levels).items() if 0 < fill < 20
        )

    for _ in range(400):
        size = rng.randint(1, 20)
        min_cost = min(
            compute_cost(n, size)
            for n, fill in enumerate([*fill_levels, 0])
            if fill + size <= 20
        )
        sequence_id, offset = histogram.place(size)
        assert (
            compute_cost(sequence_id, size) == min_cost
            and offset == [*fill_levels, 0][sequence_id]
        )
        fill_levels[sequence_id : sequence_id + 1] = [offset + size]


@pytest.mark.parametrize("max_padding, sequences", [(None, 1000), (0.0, 510)])
def test_pieces_are_split_only_to_reduce_padding(max_padding, sequences):
    pieces = (Piece(n, 0, 51, np.arange(51)) for n in range(1000))
    placements = list(pack_stream(pieces, 100, max_padding))
    assert len({sequence_id for _, sequence_id, _ in placements}) in (
        sequences,
        sequences + 1,
    )
    assert sum(len(piece.ids) for piece, _, _ in placements) == 51_000
    assert (len(placements) == 1000) == (max_padding is None)


def test_every_token_is_packed_exactly_once(spark):
    rows = [*((n, generate_text(3 * n, n)) for n in range(80)), *make_edge_case_rows()]
    packed_df = pack_documents(documents(spark, rows), separator_id=7, capacity=96)
    pieces = packed_df.collect()
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + n, token)
        for piece in pieces
        for n, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    encoded = [(doc_id, [*library_ids(text), 7]) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(ids), *item) for doc_id, ids in encoded for item in enumerate(ids)
    )
    assert actual == expected
    assert max(check_sequence_lengths(pieces)) == 96

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 9, 96).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert piece.offset in sequence.starts
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
    for sequence in sequences.values():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 96 - sequence.n_tokens
        assert (
            np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist()
            == [9] * padding
        )


def test_fixed_stream_count_makes_layout_independent_of_partitioning(spark):
    rows = [(n, generate_text(10 + n % 50, n)) for n in range(200)]
    single_partition_df, multi_partition_df = (
        pack_documents(documents(spark, rows, n), 1, 96, streams=3) for n in (1, 7)
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )


def test_handles_empty_input_and_avoids_shuffle(spark, sample_tables):
    assert pack_documents(documents(spark, []), 1).count() == 0
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet")
    assert "Exchange" not in get_physical_plan(pack_documents(docs, 1))


def test_report_has_correct_checksums_and_low_padding(spark, sample_tables):
    docs = collect_sorted_rows(
        pq.read_table(f"{sample_tables}/documents.parquet"), "doc_id", "text"
    )
    ids_by_doc = {
        doc_id: np.array([*library_ids(text), 1], "<u4") for doc_id, text in docs
    }
    pieces = sorted(packing_layout(spark, sample_tables).collect())
    tokens_seen = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert (start, doc_tokens) == (tokens_seen[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            ids_by_doc[doc_id][start : start + length].tobytes()
        )
        tokens_seen[doc_id] += length
    assert tokens_seen == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    sequence_lengths = check_sequence_lengths(pieces)
    assert max(sequence_lengths) == 2048 and sum(sequence_lengths) > 0.985 * 2048 * len(
        sequence_lengths
    )
