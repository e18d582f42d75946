"""Content-defined chunking, with a size-bounded Bloom filter to detect duplicate chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from xxhash import xxh3_64_intdigest

from vicinal.llm.buffers import rebatch_by_text_size, to_byte_buffer
from vicinal.plans.scratch import materialize

_WINDOW_BYTES = 16
_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)
# Each chunk sets four bits in one word of the Bloom filter, selected by these shifts of its hash.
_BIT_SHIFTS = (39, 45, 51, 57)


class Chunks(NamedTuple):
    """Parallel arrays holding each chunk's source row, byte range within its text, and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def split_into_chunks(texts: pa.Array, chunk_bytes: int) -> Chunks:
    """Split texts into chunks of about ``chunk_bytes`` using a 16-byte Gear rolling hash.

    A boundary depends only on the bytes just before it, so identical passages produce identical
    chunks at any offset. Boundaries may fall inside a word, but never inside a UTF-8 character.
    """
    data, offsets = to_byte_buffer(texts)
    rolling_hash = _GEAR_TABLE.take(data)
    for span in (1, 2, 4, 8):
        rolling_hash[span:] += rolling_hash[:-span] << span
    candidates = np.flatnonzero(rolling_hash[:-1] < max(1, 0x10000 // chunk_bytes)) + 1
    offset_in_text = (
        candidates - offsets[np.searchsorted(offsets, candidates, "right") - 1]
    )
    candidates = np.union1d(
        candidates[
            (offset_in_text >= _WINDOW_BYTES) & (data[candidates] & 0xC0 != 0x80)
        ],
        offsets,
    )
    boundaries = np.union1d(
        candidates[1:][np.diff(candidates) >= chunk_bytes // 8], offsets
    )

    view = memoryview(data)
    hashes = [
        xxh3_64_intdigest(view[start:end]) >> 1
        for start, end in pairwise(boundaries.tolist())
    ]
    row = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    return Chunks(
        row,
        boundaries[:-1] - offsets[row],
        boundaries[1:] - offsets[row],
        np.array(hashes, np.int64),
    )


def build_repeated_chunk_finder(
    docs: DataFrame, chunk_bytes: int, filter_bytes: int
) -> Callable[[pa.Array], Chunks]:
    """Count chunks across ``docs`` and return a function that finds repeated chunks in a task.

    The function uses a broadcast Bloom filter of at most ``filter_bytes``. It has no false
    negatives, but its false positive rate grows as the filter fills up.
    """

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield pa.record_batch(
                {"hash": split_into_chunks(batch["text"], chunk_bytes).hash}
            )

    counts_df = (
        docs.select("text").mapInArrow(hash_chunks, "hash long").groupBy("hash").count()
    )
    repeated_df = materialize(counts_df.where("count > 1").select("hash"))
    num_words = max(1, min(repeated_df.count(), filter_bytes // 8))
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    word_masks = (
        repeated_df.groupBy(col("hash") % num_words)
        .agg(expr(f"bit_or({mask_sql})"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(words)

    def find_repeated_chunks(texts: pa.Array) -> Chunks:
        chunks = split_into_chunks(texts, chunk_bytes)
        bits = np.bitwise_or.reduce(
            [1 << (chunks.hash >> shift & 63) for shift in _BIT_SHIFTS]
        )
        maybe_repeated = bloom_filter.value[chunks.hash % num_words] & bits == bits
        return Chunks(*(field[maybe_repeated] for field in chunks))

    return find_repeated_chunks
