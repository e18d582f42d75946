"""Test that BPE encoding with chunk reuse yields the same ids as the ``tokenizers`` library."""

import hashlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    sort_rows,
    library_ids,
    library_tokenizer,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    table,
    vocabulary_path,
)
from vicinal.errors import NotSupported
from vicinal.llm.bpe import decode_documents, encode_documents, merge_chunk_tokens
from vicinal.llm.chunking import split_into_chunks
from vicinal.llm.jobs import token_round_trip
from vicinal.llm.tokenizer import ID_TYPE, ByteBpe, unpack_ids

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'0é日🙂.\u00a0\u2003\u3000\x85\x1c\u180e",
    *("  ", "the", "ing", "ll", "s", "1234", "<|endoftext|>", "<|", "aaaa", "Ü"),
]


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe(Path(vocabulary_path()).read_text())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
    st.lists(st.integers(0, 90)),
)
def test_merged_chunks_match_library_for_any_split(tokenizer, text, split_points):
    chunks = [
        text[start:end] for start, end in pairwise([0, *sorted(split_points), None])
    ]
    merged_ids = merge_chunk_tokens(
        tokenizer.encode(pa.array(chunks)).to_pylist(), tokenizer
    )
    assert np.frombuffer(merged_ids, ID_TYPE).tolist() == library_ids(text)


def test_encoding_matches_library_for_all_tokens_and_common_characters(tokenizer):
    characters = map(chr, range(0x900))
    tokens = library_tokenizer().decode_batch(
        [[n, 50_000 - n // 2] for n in range(50_257)], False
    )
    texts = [f" a{char}a 1{char}1 .{char}.  {char}'{char}" for char in characters]
    texts.append(" ".join(tokens))
    assert unpack_ids(tokenizer.encode(pa.array(texts))).to_pylist() == [
        *map(library_ids, texts)
    ]


def test_chunk_boundaries_are_position_independent():
    passage = generate_text(3000, 1) + "日本語" * 50
    texts = [passage, "", generate_text(33, 2) + passage + generate_text(20, 3)]
    chunks = split_into_chunks(pa.array(texts), 128)
    standalone_hashes, embedded_hashes = (
        set(chunks.hash[chunks.row == row]) for row in (0, 2)
    )
    assert len(standalone_hashes) > 50 and len(standalone_hashes - embedded_hashes) <= 3
    for row, text in enumerate(texts):
        ranges = zip(chunks.start[chunks.row == row], chunks.end[chunks.row == row])
        assert (
            "".join(text.encode()[start:end].decode() for start, end in ranges) == text
        )


@pytest.mark.parametrize("chunk_bytes, filter_bytes", [(64, 1 << 20), (8, 8)])
def test_chunked_encoding_matches_full_text_encoding(
    cramped, chunk_bytes, filter_bytes
):
    passage = (
        generate_text(200, 0)
        + " <|endoftext|> "
        + "".join(map(chr, range(0x4E00, 0x4F00)))
    )
    rows = [
        (n, generate_text(n * 7, n) + passage + generate_text(n, -n))
        for n in range(1, 20)
    ]
    rows += [(20, generate_text(300, 20)), *make_edge_case_rows()]
    encoded_df = encode_documents(
        documents(cramped, rows), None, chunk_bytes, filter_bytes
    )
    actual = decode_documents(encoded_df).toArrow()
    expected = ((doc_id, library_ids(text), text or "") for doc_id, text in rows)
    assert collect_sorted_rows(actual, "doc_id", "ids", "text") == sort_rows(expected)
    reused_bytes = dict(collect_sorted_rows(actual, "doc_id", "reused_bytes"))
    assert all(reused_bytes[n] > 0.6 * len(passage.encode()) for n in range(1, 20))


def test_decode_handles_null_empty_and_invalid_ids(spark):
    truncated_ids = library_ids("日本語")[1:-1]
    id_lists = [None, [], [50256, 15], [15, None, -1, 99_999], truncated_ids]
    decoded_df = decode_documents(
        table(spark, enumerate(id_lists), "n int, ids array<int>, text int")
    )
    lossy_text = library_tokenizer().decode(truncated_ids, skip_special_tokens=False)
    assert [text for _, text in collect_sorted_rows(decoded_df, "n", "text")] == [
        "",
        "",
        "<|endoftext|>0",
        "0",
        lossy_text,
    ]


def test_empty_input(spark):
    assert decode_documents(encode_documents(documents(spark, []))).collect() == []


def test_rejects_unsupported_vocabulary(spark):
    with pytest.raises(NotSupported):
        unsupported_path = Path(vocabulary_path()).with_name("word_bpe_49k.json")
        encode_documents(documents(spark, []), str(unsupported_path))


def test_round_trip_report_has_expected_digests(spark, sample_tables):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library_ids(text)
        payloads = (",".join(map(str, ids)), text or "")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload.encode()).hexdigest() for payload in payloads),
        )

    docs = collect_sorted_rows(
        pq.read_table(f"{sample_tables}/documents.parquet"), "doc_id", "text"
    )
    report_df = token_round_trip(spark, sample_tables).drop("reused_bytes")
    assert collect_sorted_rows(report_df) == sort_rows(
        build_expected_row(*row) for row in docs
    )
