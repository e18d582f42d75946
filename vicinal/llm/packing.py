"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Each partition is tokenized and packed as a single stream, which avoids a shuffle. A histogram
tracks the number of open sequences at each fill level, and each piece is placed to minimize the
sum of the squared counts. This keeps a variety of gap sizes for later pieces to fill exactly.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vicinal.errors import InvalidArgument
from vicinal.llm.buffers import rebatch_by_text_size
from vicinal.llm.rows import select_id_and_text
from vicinal.llm.tokenizer import ID_TYPE, broadcast_tokenizer

LOOKAHEAD_TOKENS = 1 << 21

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PLACED_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
)
_PIECES_PER_BATCH = 1024
_SEQUENCE_BITS = 32
_NEVER = 1 << 60


class Piece(NamedTuple):
    """A slice of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> Piece:
        return Piece(
            self.doc_id, self.start + start, self.doc_tokens, self.ids[start:end]
        )


class FillLevelHistogram:
    """Counts of one stream's partially filled sequences by fill level."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.sequences = 0
        self.tokens = 0
        self.counts = np.zeros(capacity + 1, np.int64)
        self._waiting: dict[int, list[int]] = defaultdict(list)

    def free_room(self) -> int:
        return self.sequences * self.capacity - self.tokens

    def widest_gap(self) -> int:
        return self.capacity - int((self.counts > 0).argmax())

    def best_level(self, size: int, may_open: bool = True) -> int:
        """Return the fill level at which adding ``size`` tokens minimizes the sum of squares.

        Level 0 means opening a new sequence. Empty and full sequences are excluded from the sum.
        Ties go to the fullest sequence.
        """
        source_counts = self.counts[: self.capacity + 1 - size]
        target_counts = self.counts[size:]
        removal_cost = np.where(source_counts > 0, 1 - 2 * source_counts, _NEVER)
        removal_cost[0] = 0 if may_open else _NEVER
        insertion_cost = 2 * target_counts + 1
        insertion_cost[-1] = 0
        return (
            self.capacity - size - int((removal_cost + insertion_cost)[::-1].argmin())
        )

    def place(self, size: int, may_open: bool = True) -> tuple[int, int]:
        """Place ``size`` tokens at the best fill level and return their sequence id and offset."""
        level = self.best_level(size, may_open)
        if level:
            sequence_id = self._waiting[level].pop()
            self.counts[level] -= 1
        else:
            sequence_id = self.sequences
            self.sequences += 1
        if level + size < self.capacity:
            self._waiting[level + size].append(sequence_id)
            self.counts[level + size] += 1
        self.tokens += size
        return sequence_id, level


def pack_documents(
    docs: DataFrame,
    separator_id: int,
    capacity: int = 2048,
    max_padding: float | None = 0.002,
    vocabulary: str | None = None,
    streams: int | None = None,
    lookahead: int = LOOKAHEAD_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``separator_id``, and pack into sequences of ``capacity`` tokens.

    Returns one ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)`` row per piece,
    with ``ids`` encoded as little-endian uint32. Every token belongs to exactly one piece, and the
    pieces of a sequence are contiguous.

    A document longer than ``capacity`` is split into full sequences and a remainder. Further
    splits happen only when needed to keep padding within ``max_padding`` as a fraction of the
    tokens, plus one sequence per partition. Pass ``None`` to disable these splits.

    A null or empty text produces only the separator, and rows with null or duplicate ids are
    packed normally. The layout depends on the partitioning of ``docs`` but not on row order, so
    task retries are deterministic. Other columns are ignored. Empty input produces empty output.

    :param streams: if set, repartition the documents by id into this many streams. This requires
        a shuffle but makes the result independent of the cluster and the input file layout.
    :param lookahead: number of tokens to buffer so the end of a stream is detected early enough.
    """
    if capacity < 1:
        raise InvalidArgument("capacity must be at least 1")
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, vocabulary)
    separator = np.array([separator_id], ID_TYPE).tobytes()

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in rebatch_by_text_size(batches):
            encoded = get_tokenizer().encode(batch["text"]).to_pylist()
            for doc_id, token_bytes in zip(batch["doc_id"].to_pylist(), encoded):
                ids = np.frombuffer(token_bytes + separator, ID_TYPE)
                full_doc = Piece(doc_id, 0, len(ids), ids)
                yield from (
                    full_doc.part(start, start + capacity)
                    for start in range(0, len(ids), capacity)
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stream_id, stream_batches in groupby(
            batches, lambda batch: batch["stream"][0].as_py()
        ):
            base_id = stream_id << _SEQUENCE_BITS
            placements = pack_stream(
                tokenize_and_split(stream_batches), capacity, max_padding, lookahead
            )
            rows = (
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    base_id + sequence_id,
                    offset,
                    ids.tobytes(),
                )
                for (doc_id, start, doc_tokens, ids), sequence_id, offset in placements
            )
            for batch_rows in batched(rows, _PIECES_PER_BATCH):
                yield pa.record_batch(
                    list(map(list, zip(*batch_rows))), schema=_PLACED_SCHEMA
                )

    texts = (
        select_id_and_text(docs).repartition(streams, "doc_id")
        if streams
        else select_id_and_text(docs)
    )
    hash_sorted = texts.sortWithinPartitions(xxhash64("doc_id"), "doc_id", "text")
    with_stream_id = hash_sorted.withColumn("stream", spark_partition_id())
    return with_stream_id.mapInArrow(pack_partition, from_arrow_schema(_PLACED_SCHEMA))


def pack_stream(
    pieces: Iterable[Piece],
    capacity: int,
    max_padding: float | None,
    lookahead: int = LOOKAHEAD_TOKENS,
) -> Iterator[tuple[Piece, int, int]]:
    """Assign each piece a sequence id and offset in input order.

    While the open sequences have more free space than the buffered tokens can fill, allowing for
    ``max_padding``, no new sequence is opened. A piece that does not fit in any open sequence is
    then split to fill the largest gap.
    """
    histogram = FillLevelHistogram(capacity)
    for piece, tokens_ahead in _with_lookahead_counts(pieces, lookahead):
        while len(piece.ids):
            projected_padding = histogram.free_room() - len(piece.ids) - tokens_ahead
            over_budget = (
                max_padding is not None
                and projected_padding > max_padding * histogram.tokens
            )
            size = (
                min(len(piece.ids), histogram.widest_gap())
                if over_budget
                else len(piece.ids)
            )
            yield piece.part(0, size), *histogram.place(size, may_open=not over_budget)
            piece = piece.part(size)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate :func:`pack_documents` pieces into ``(sequence_id, n_tokens, starts, ids)``.

    ``starts`` holds the piece offsets, for building an attention mask. ``ids`` is padded to
    ``capacity`` unless the token count is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("parts"),
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    pad_bytes = lit(np.array([pad_id], ID_TYPE).tobytes())
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("starts"),
        rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), pad_bytes).alias(
            "ids"
        ),
    )


def _with_lookahead_counts(
    pieces: Iterable[Piece], lookahead: int
) -> Iterator[tuple[Piece, int]]:
    """Yield each piece with the number of tokens after it in a bounded lookahead buffer."""
    buffer, buffered_tokens = deque(), 0
    for piece in pieces:
        buffer.append(piece)
        buffered_tokens += len(piece.ids)
        while buffered_tokens > lookahead:
            buffered_tokens -= len(buffer[0].ids)
            yield buffer.popleft(), buffered_tokens
    for piece in buffer:
        buffered_tokens -= len(piece.ids)
        yield piece, buffered_tokens
