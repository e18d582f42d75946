"""Access Arrow text columns as flat byte buffers, in small blocks to limit task memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20


def block_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices covering about ``BLOCK_BYTES`` each; an oversized text ends its slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    block_ids = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``BLOCK_BYTES`` in its ``text`` column."""
    return (batch[rows] for batch in batches for rows in block_slices(batch["text"]))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, ending with the total size."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from the slices of ``data`` delimited by ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concatenate_runs(parts: pa.Array, run_offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Concatenate each run of ``parts`` delimited by ``run_offsets`` into a single value."""
    data, byte_offsets = to_byte_buffer(parts)
    return from_bytes(data, byte_offsets[run_offsets])
