"""BPE encoding and decoding, with passages shared between documents encoded only once.

Texts are split into content-defined chunks. Each duplicate chunk is encoded once and joined back
to the documents that contain it. The remaining text is encoded per document, and the words around
each chunk boundary are re-encoded until they match the token ids on both sides. Documents with no
shared chunks are never shuffled.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, sort_array, struct, xxhash64
from xxhash import xxh3_128_digest

from vicinal.errors import InvalidArgument
from vicinal.llm.buffers import rebatch_by_text_size
from vicinal.llm.chunking import Chunks, build_repeated_chunk_finder
from vicinal.llm.rows import select_id_and_text
from vicinal.llm.tokenizer import ID_TYPE, ByteBpe, broadcast_tokenizer, unpack_ids
from vicinal.plans.joins import salted_join
from vicinal.plans.scratch import resolve_output_dir, stored
from vicinal.plans.sizing import MEBIBYTE

Batches = Iterator[pa.RecordBatch]

_ENCODED_SCHEMA = "doc_id long, ids array<int>, reused_bytes long"
_CHUNK_OCCURRENCES_SCHEMA = "row long, start long, end long, digest binary, text binary"
_DECODE_BATCH_SIZE = 256


def encode_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    chunk_bytes: int = 512,
    filter_bytes: int = 32 * MEBIBYTE,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row and return ``(doc_id, ids, reused_bytes)``.

    The token ids are identical to those produced by encoding the whole text at once.

    ``vocabulary`` is the path to a byte-level BPE file in the ``tokenizers`` format. No special
    tokens are added, but any that appear literally in the text are mapped to their ids.
    ``reused_bytes`` counts the bytes whose ids came from the shared chunk table. ``chunk_bytes``
    is the mean chunk size and ``filter_bytes`` caps the size of the broadcast Bloom filter of
    shared chunks; neither affects the ids. ``round_trip`` adds the ``text`` column that
    :func:`decode_documents` would produce, without needing a second Python worker.

    Null and empty texts produce no token ids. Rows with a null or duplicate ``doc_id`` are encoded
    normally.
    """
    if chunk_bytes < 2:
        raise InvalidArgument("chunk_bytes must be at least 2")
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, vocabulary)
    # Include doc_id in the join key so that duplicate texts are spread across tasks.
    texts_df = select_id_and_text(docs).withColumn("row", xxhash64("doc_id", "text"))
    find_shared_chunks = build_repeated_chunk_finder(
        texts_df, chunk_bytes, filter_bytes
    )

    def has_shared_chunks(batch: pa.RecordBatch) -> np.ndarray:
        return np.isin(np.arange(len(batch)), find_shared_chunks(batch["text"]).row)

    def build_output(
        batch: pa.RecordBatch, packed: pa.Array, reused_bytes: list[int]
    ) -> pa.RecordBatch:
        ids = unpack_ids(packed)
        counts = pa.array(reused_bytes, pa.int64())
        output = pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ids, "reused_bytes": counts}
        )
        return (
            output.append_column("text", get_tokenizer().decode(ids))
            if round_trip
            else output
        )

    def encode_unique_docs(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            unique_docs = batch.filter(~has_shared_chunks(batch))
            yield build_output(
                unique_docs,
                get_tokenizer().encode(unique_docs["text"]),
                [0] * len(unique_docs),
            )

    def filter_overlapping_docs(batches: Batches) -> Batches:
        return (
            batch.filter(has_shared_chunks(batch))
            for batch in rebatch_by_text_size(batches)
        )

    def encode_overlapping_docs(batches: Batches) -> Batches:
        return (
            build_output(batch, *_assemble_documents(batch, get_tokenizer()))
            for batch in rebatch_by_text_size(batches)
        )

    chunks_df = _encode_shared_chunks(texts_df, find_shared_chunks, get_tokenizer)
    overlapping_df = texts_df.mapInArrow(filter_overlapping_docs, texts_df.schema).join(
        chunks_df, "row", "left"
    )
    schema = f"{_ENCODED_SCHEMA}, text string" if round_trip else _ENCODED_SCHEMA
    return texts_df.mapInArrow(encode_unique_docs, schema).union(
        overlapping_df.mapInArrow(encode_overlapping_docs, schema)
    )


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Decode ``ids``, including special tokens, into a new or replaced ``text`` column.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    get_tokenizer = broadcast_tokenizer(encoded.sparkSession, vocabulary)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        batches = (
            ids.slice(start, _DECODE_BATCH_SIZE)
            for start in range(0, len(ids), _DECODE_BATCH_SIZE)
        )
        return pa.concat_arrays([get_tokenizer().decode(batch) for batch in batches])

    return encoded.withColumn("text", decode("ids"))


def merge_chunk_tokens(parts: list[bytes], tokenizer: ByteBpe) -> bytes:
    """Merge the packed ids of consecutive parts of a text into the packed ids of the full text.

    A window of words around each boundary is re-encoded, doubling in size until the ids of its
    first and last words are unchanged. Words are encoded independently, so the result is exact.
    """
    concatenated = np.frombuffer(b"".join(parts), ID_TYPE)
    bounds = tokenizer.word_bounds(concatenated)
    ids = concatenated.tolist()
    num_words = len(bounds) - 1
    next_word = 0
    merged = []
    for boundary in accumulate(len(part) // ID_TYPE.itemsize for part in parts):
        word = bisect_right(bounds, boundary) - 1
        if word < next_word or bounds[word] == boundary:
            continue
        radius, converged = 1, False
        while not converged:
            start = max(next_word, word - radius)
            end = min(num_words, word + 1 + radius)
            new_ids = tokenizer.recode(ids[bounds[start] : bounds[end]])
            head = ids[bounds[start] : bounds[start + 1]] if start > next_word else []
            tail = ids[bounds[end - 1] : bounds[end]] if end < num_words else []
            converged = (
                new_ids[: len(head)] == head
                and new_ids[len(new_ids) - len(tail) :] == tail
            )
            radius *= 2
        merged += ids[bounds[next_word] : bounds[start]] + new_ids
        next_word = end
    return np.array(merged + ids[bounds[next_word] :], ID_TYPE).tobytes()


def _encode_shared_chunks(
    texts_df: DataFrame,
    find_shared_chunks: Callable[[pa.Array], Chunks],
    get_tokenizer: Callable[[], ByteBpe],
) -> DataFrame:
    """Return ``(row, chunks)``: each document's shared chunks and token ids, sorted by offset."""

    def extract_occurrences(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            row, start, end, _ = find_shared_chunks(batch["text"])
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            chunks = [texts[i][left:right] for i, left, right in zip(row, start, end)]
            digests = pa.array(map(xxh3_128_digest, chunks), pa.binary())
            columns = [
                batch["row"].take(row),
                start,
                end,
                digests,
                pa.array(chunks, pa.binary()),
            ]
            yield pa.record_batch(
                columns, names=["row", "start", "end", "digest", "text"]
            )

    def encode_chunks(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            ids = get_tokenizer().encode(batch["text"]).cast(pa.binary())
            yield pa.record_batch({"digest": batch["digest"], "ids": ids})

    occurrences_df = stored(
        texts_df.mapInArrow(extract_occurrences, _CHUNK_OCCURRENCES_SCHEMA),
        resolve_output_dir(texts_df.sparkSession),
    )
    distinct_df = occurrences_df.select("digest", "text").distinct()
    encoded_df = distinct_df.mapInArrow(encode_chunks, "digest binary, ids binary")
    joined_df = salted_join(
        occurrences_df.drop("text").distinct(), encoded_df, "digest", "row"
    )
    sorted_chunks = sort_array(collect_list(struct("start", "end", "digest", "ids")))
    return joined_df.groupBy("row").agg(sorted_chunks.alias("chunks"))


def _assemble_documents(
    batch: pa.RecordBatch, tokenizer: ByteBpe
) -> tuple[pa.Array, list[int]]:
    """Encode the gaps between shared chunks; return packed ids and reused bytes per document."""
    chunks_by_doc, gaps = [], []
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    for text, chunks in zip(texts, batch["chunks"].to_pylist()):
        offset, doc_chunks = 0, []
        for chunk in chunks or ():
            start, end = chunk["start"], chunk["end"]
            # Verify each chunk: a row key collision also joins in chunks from other documents.
            if start >= offset and xxh3_128_digest(text[start:end]) == chunk["digest"]:
                gaps.append(text[offset:start])
                doc_chunks.append(chunk)
                offset = end
        gaps.append(text[offset:])
        chunks_by_doc.append(doc_chunks)

    gap_ids = iter(tokenizer.encode(pa.array(gaps, pa.large_binary())).to_pylist())
    packed = []
    for doc_chunks in chunks_by_doc:
        parts = [part for chunk in doc_chunks for part in (next(gap_ids), chunk["ids"])]
        packed.append(merge_chunk_tokens([*parts, next(gap_ids)], tokenizer))
    reused_bytes = [
        sum(chunk["end"] - chunk["start"] for chunk in doc_chunks)
        for doc_chunks in chunks_by_doc
    ]
    return pa.array(packed, pa.large_binary()), reused_bytes
