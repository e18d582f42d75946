"""A byte-level BPE tokenizer for Spark tasks, vectorized over Arrow columns."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tiktoken import Encoding
from tokenizers import Tokenizer

from vicinal.errors import FailedPrecondition, NotSupported
from vicinal.kernels.arrays import lengths, sizes_to_offsets
from vicinal.llm.buffers import concatenate_runs, from_bytes, to_byte_buffer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# The regex that the byte-level pre-tokenizer uses to split text.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PLAIN_WORD_BYTES = 128
# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_WHITESPACE_LAST_BYTES = [
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
]
_IS_WORD_START = np.isin(np.arange(256), list(b" \n"))
_IS_WORD_END = ~np.isin(np.arange(256), _WHITESPACE_LAST_BYTES)


class ByteBpe:
    """Produces the same token ids as the ``tokenizers`` library, without adding special tokens.

    The pre-tokenizer never matches across a boundary where whitespace follows non-whitespace. The
    spans between these boundaries, called words here, can therefore be encoded independently.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokens = _token_bytes(self._tokenizer)
        self._token_column = pa.array([*self._tokens, b""], pa.large_binary())
        self._opens = _IS_WORD_START[
            [token[0] if token else 0 for token in self._tokens]
        ]
        self._closes = _IS_WORD_END[
            [token[-1] if token else 0 for token in self._tokens]
        ]
        self._sizes = np.array([len(token) for token in self._tokens])
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        ranks = {
            token: rank
            for rank, token in enumerate(self._tokens)
            if rank not in added_tokens
        }
        self._merger = Encoding(
            "words",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._unusual = np.arange(256) >= 0xE0
        self._unusual[[self._tokens[token_id][0] for token_id in added_tokens]] = True

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Return the token ids of each text, packed as ``ID_TYPE``."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(_IS_WORD_START.take(data))
        is_boundary[spaces[_IS_WORD_END[data[spaces - 1]]]] = True
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_bytes(data, word_offsets).dictionary_encode()
        encoded_words = self._encode_words(words.dictionary).take(words.indices)
        return concatenate_runs(encoded_words, np.searchsorted(word_offsets, offsets))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._tokens)),
            flat_ids,
            len(self._tokens),
        )
        text_bytes = concatenate_runs(
            self._token_column.take(lookup_ids), sizes_to_offsets(lengths(ids))
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def recode(self, ids: list[int]) -> list[int]:
        """Decode ``ids`` and re-encode the result as a single text."""
        return self._library_ids(b"".join([self._tokens[token_id] for token_id in ids]))

    def word_bounds(self, ids: np.ndarray) -> list[int]:
        """Return the start position of each word in ``ids``, followed by ``len(ids)``."""
        boundaries = np.flatnonzero(self._closes[ids[:-1]] & self._opens[ids[1:]]) + 1
        return [0, *boundaries.tolist(), len(ids)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, batching plain ones into one ``tiktoken`` call (several times faster).

        A word falls back to ``tokenizers`` if it is very long, may contain an added token, or has
        a character above U+07FF, where the Unicode tables of the two libraries can differ.
        """
        data, offsets = to_byte_buffer(words)
        is_plain = (
            _IS_WORD_START[data[offsets[:-1]]] & _IS_WORD_END[data[offsets[1:] - 1]]
        )
        is_plain &= np.diff(offsets) <= _PLAIN_WORD_BYTES
        is_plain[
            np.searchsorted(offsets, np.flatnonzero(self._unusual[data]), "right") - 1
        ] = False

        plain_data, plain_offsets = to_byte_buffer(words.filter(is_plain))
        ids = np.array(
            self._merger.encode_ordinary(plain_data.tobytes().decode()), ID_TYPE
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._sizes[ids]), plain_offsets
        )
        packed_plain = from_bytes(ids.view(np.uint8), token_offsets * ID_TYPE.itemsize)

        fallback_ids = (
            self._library_ids(word) for word in words.filter(~is_plain).to_pylist()
        )
        packed_fallback = pa.array(
            [np.array(word_ids, ID_TYPE).tobytes() for word_ids in fallback_ids],
            packed_plain.type,
        )
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain), len(packed_plain) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([packed_plain, packed_fallback]).take(positions)

    def _library_ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(text.decode(), add_special_tokens=False).ids


def unpack_ids(packed_ids: pa.Array) -> pa.ListArray:
    """Convert packed token ids to lists of integers."""
    data, _ = to_byte_buffer(packed_ids)
    token_counts = pc.binary_length(packed_ids).to_numpy() // ID_TYPE.itemsize
    return pa.ListArray.from_arrays(sizes_to_offsets(token_counts), data.view("<i4"))


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise FailedPrecondition("pass the path of a vocabulary, or set TOKENIZER_DIR")
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Callable[[], ByteBpe]:
    """Broadcast a vocabulary file and return a loader that builds the tokenizer once per worker.

    ``path`` only needs to exist on the driver. It defaults to ``DEFAULT_VOCABULARY`` in the
    directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary_path = resolve_vocabulary_path(path, DEFAULT_VOCABULARY)
    definition = vocabulary_path.read_text(encoding="utf-8")
    if not _is_plain_byte_level(json.loads(definition)):
        raise NotSupported(
            f"{vocabulary_path.name} is not a plain byte-level BPE vocabulary"
        )
    broadcast_vocab = spark.sparkContext.broadcast({"definition": definition})

    def load_tokenizer() -> ByteBpe:
        cache = broadcast_vocab.value
        if "loaded" not in cache:
            cache["loaded"] = ByteBpe(cache["definition"])
        return cache["loaded"]

    return load_tokenizer


def _is_plain_byte_level(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        model["type"] == "BPE"
        and not model.get("dropout")
        and definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            token["content"].split() == [token["content"]] and not token["rstrip"]
            for token in definition["added_tokens"]
        )
        and _ids_match_merge_order(model)
    )


def _ids_match_merge_order(model: dict) -> bool:
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    non_printable = sorted(set(range(256)) - set(_PRINTABLE))
    to_latin1 = {256 + i: byte for i, byte in enumerate(non_printable)}
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        raw_bytes = (
            token.encode()
            if token_id in added_tokens
            else token.translate(to_latin1).encode("latin-1")
        )
        tokens[token_id] = raw_bytes
    return tokens
