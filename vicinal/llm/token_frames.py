"""Compress each document's token ids into one Zstandard frame, using a shared dictionary."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard

from vicinal.errors import FailedPrecondition
from vicinal.llm.buffers import from_bytes, to_byte_buffer
from vicinal.llm.tokenizer import ID_TYPE


@dataclass(frozen=True)
class TokenSerializer:
    """Serializes a document as little-endian unsigned ids of ``id_bytes`` each, then ``end_id``."""

    id_bytes: int
    end_id: int

    def serialize(self, packed_ids: pa.Array) -> list[bytes]:
        """Serialize each document's token ids, which are packed as ``ID_TYPE``."""
        data, offsets = to_byte_buffer(packed_ids)
        offsets = offsets // ID_TYPE.itemsize
        ids = np.insert(data.view(ID_TYPE), offsets[1:], self.end_id).astype(
            f"<u{self.id_bytes}"
        )
        output_offsets = (offsets + np.arange(len(offsets))) * self.id_bytes
        return from_bytes(ids.view(np.uint8), output_offsets).to_pylist()

    def deserialize(self, documents: Sequence[bytes]) -> pa.LargeBinaryArray:
        """Return each document's token ids, including ``end_id``, packed as ``ID_TYPE``."""
        data, offsets = to_byte_buffer(pa.array(documents, pa.large_binary()))
        ids = data.view(f"<u{self.id_bytes}").astype(ID_TYPE)
        return from_bytes(
            ids.view(np.uint8), offsets // self.id_bytes * ID_TYPE.itemsize
        )


def train_dictionary(samples: list[bytes], max_bytes: int, level: int) -> bytes:
    """Train a dictionary of up to ``max_bytes``, using raw content if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            max_bytes, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # The leading zeros prevent raw content from being parsed as a trained dictionary header.
        return (bytes(8) + b"".join(samples))[:max_bytes]


class FrameCodec:
    """Compresses and decompresses single documents. Each frame stores its size and a checksum."""

    def __init__(self, dictionary: bytes, level: int = 3) -> None:
        self.sha256 = hashlib.sha256(dictionary).hexdigest()
        self._dictionary = zstandard.ZstdCompressionDict(dictionary)
        self._level = level

    @cached_property
    def _compressor(self) -> zstandard.ZstdCompressor:
        self._dictionary.precompute_compress(level=self._level)
        options = {"write_checksum": True, "write_dict_id": False}
        return zstandard.ZstdCompressor(self._level, self._dictionary, **options)

    @cached_property
    def _decompressor(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(self._dictionary)

    def compress(self, document: bytes) -> bytes:
        return self._compressor.compress(document)

    def restore(self, frame: bytes | memoryview, dictionary_sha256: str) -> bytes:
        """Decompress a frame after checking that its dictionary digest matches this codec's."""
        if dictionary_sha256 != self.sha256:
            raise FailedPrecondition(
                f"a frame needs the dictionary {dictionary_sha256}"
            )
        return self._decompressor.decompress(frame)
