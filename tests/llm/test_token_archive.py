"""Tests that full scans and lookups of an archive return the same IDs as the tokenizers library."""

import os
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    vocabulary_path,
)
from tests.support import get_physical_plan
from vicinal.errors import AlreadyExists, FailedPrecondition, NotFound
from vicinal.llm.jobs import archived_tokens
from vicinal.llm.token_archive import ArchiveLayout, TokenArchive, write_token_archive
from vicinal.llm.token_frames import FrameCodec
from vicinal.llm.word_tokenizer import WORD_VOCABULARY, WordTokenizer
from vicinal.plans.scratch import local_frame, stored

SMALL_LAYOUT = ArchiveLayout(
    dictionary_bytes=8192, shard_bytes=10_000, block_bytes=2000
)
ROWS = [
    (3 * n % 1000 - 50, generate_text(5 + n % 40, n)) for n in range(1000)
] + make_edge_case_rows()


def word_vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


@cache
def library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@cache
def by_words() -> WordTokenizer:
    return WordTokenizer(Path(word_vocabulary_path()).read_text(encoding="utf-8"))


def packed_ids(
    text: str | None, *appended: int, vocabulary: str | None = None
) -> bytes:
    encoding = library(vocabulary or word_vocabulary_path()).encode(
        text or "", add_special_tokens=False
    )
    return np.array([*encoding.ids, *appended], "<u4").tobytes()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> TokenArchive:
    base_dir = tmp_path_factory.mktemp("tokens")
    docs = stored(documents(spark, ROWS), f"{base_dir}/documents")
    return write_token_archive(docs, f"{base_dir}/archive", 2, layout=SMALL_LAYOUT)


text_fragments = st.sampled_from(
    [
        *" \t\n\x0b\x0c\r\x1c\x85\xa0\u2003\u0301\u030cΣİÉßÿ×eAJ1.,!'",
        "'s",
        "\u1100\u1161",
    ]
    + ["<|endoftext|>", "<|ENDOFTEXT|>"]
)


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(text_fragments | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_tokenizer_matches_tokenizers_library(texts):
    assert by_words().encode(pa.array(texts)).to_pylist() == list(
        map(packed_ids, texts)
    )


def test_all_rows_round_trip_in_id_order_with_contiguous_offsets(archive):
    actual = sorted(
        collect_sorted_rows(archive.documents(), "start", "doc_id", "n_tokens", "ids")
    )
    starts, doc_ids, token_counts, token_ids = map(list, zip(*actual))
    assert sort_rows(zip(doc_ids, token_ids)) == sort_rows(
        (n, packed_ids(text, 2)) for n, text in ROWS
    )
    assert doc_ids == sorted(doc_ids, key=lambda n: (n is None, n or 0))
    assert token_counts == [len(packed) // 4 for packed in token_ids]
    assert [*starts, archive.n_tokens] == list(accumulate(token_counts, initial=0))
    assert len(list(Path(archive.path).glob("blocks/*.parquet"))) > 2
    assert "hashpartitioning" not in get_physical_plan(archive.documents())


def test_indexed_frames_are_readable_by_standard_zstd_decompressor(archive):
    (manifest,) = pq.read_table(f"{archive.path}/manifest").to_pylist()
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(manifest["dictionary"])
    )
    blocks = dict(
        collect_sorted_rows(pq.read_table(f"{archive.path}/blocks"), "block", "data")
    )
    decoded_rows = []
    for entry in pq.read_table(f"{archive.path}/index").to_pylist():
        frame = blocks[entry["block"]][entry["offset"] :][: entry["size"]]
        token_ids = np.frombuffer(
            decompressor.decompress(frame), f"<u{manifest['id_bytes']}"
        )
        decoded_rows.append(
            (
                entry["doc_id"],
                entry["start"],
                len(token_ids),
                token_ids.astype("<u4").tobytes(),
            )
        )
    assert sort_rows(decoded_rows) == collect_sorted_rows(archive.documents())


def test_dictionary_improves_compression_of_short_documents(archive):
    compressed_size = (
        archive.index().where("doc_id < 1000").groupBy().sum("size").first()[0]
    )
    uncompressed = [
        np.frombuffer(packed_ids(text, 2), "<u4").astype("<u2")
        for _, text in ROWS[:1000]
    ]
    baseline_compressor = zstandard.ZstdCompressor(write_checksum=True)
    assert compressed_size < 0.9 * sum(
        len(baseline_compressor.compress(token_ids.tobytes()))
        for token_ids in uncompressed
    )


def test_fetches_documents_by_id(either, archive):
    ids_df = local_frame(
        either, [(7,), (7,), (9100,), (-50,), (123_456,), (None,)], "id long"
    )
    fetched_df = TokenArchive(either, archive.path).fetch(ids_df)
    assert collect_sorted_rows(fetched_df) == collect_sorted_rows(
        archive.documents().where("doc_id IN (7, 9100, -50)")
    )
    assert fetched_df.count() == 5


def test_fetch_pushes_down_block_predicate(spark, archive):
    plan = get_physical_plan(archive.fetch(local_frame(spark, [(7,)], "id long")))
    assert "EqualTo(block," in plan


@pytest.mark.parametrize("rows", [[], [(1, None)], [(2, "one two"), (1, "")]])
def test_handles_input_too_small_for_dictionary_training(spark, path, rows):
    archive = write_token_archive(documents(spark, rows), path, 2)
    expected = sort_rows((n, packed_ids(text, 2)) for n, text in rows)
    assert collect_sorted_rows(archive.documents(), "doc_id", "ids") == expected


def test_supports_custom_vocabulary_and_32_bit_ids(spark, path):
    rows = ROWS[:40] + make_edge_case_rows()
    archive = write_token_archive(
        documents(spark, rows), path, 70_000, vocabulary_path()
    )
    expected = (
        (n, packed_ids(text, 70_000, vocabulary=vocabulary_path())) for n, text in rows
    )
    assert collect_sorted_rows(archive.documents(), "doc_id", "ids") == sort_rows(
        expected
    )


def test_raises_on_dictionary_mismatch_or_corrupt_frame(archive):
    codec = FrameCodec(archive.dictionary)
    frame = codec.compress(b"some ids")
    with pytest.raises(FailedPrecondition):
        FrameCodec(bytes(64)).restore(frame, codec.sha256)
    with pytest.raises(zstandard.ZstdError):
        # Simulate corruption by flipping a bit in the last byte of the checksum.
        codec.restore(frame[:-1] + bytes([frame[-1] ^ 1]), codec.sha256)


def test_raises_on_existing_output_path_or_incomplete_archive(spark, archive, tmp_path):
    with pytest.raises(AlreadyExists):
        write_token_archive(documents(spark, []), archive.path, 2)
    with pytest.raises(NotFound):
        TokenArchive(spark, str(tmp_path))


def test_report_covers_all_documents(spark, sample_tables):
    rows = sorted(
        collect_sorted_rows(
            pq.read_table(f"{sample_tables}/documents.parquet"), "doc_id", "text"
        )
    )
    token_ids = [packed_ids(text, 2) for _, text in rows]
    token_counts = [len(packed) // 4 for packed in token_ids]
    expected = zip(
        (n for n, _ in rows),
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, token_ids),
    )
    assert collect_sorted_rows(archived_tokens(spark, sample_tables)) == sort_rows(
        expected
    )
