"""Run any ``tokenizers`` vocabulary inside Spark tasks, caching token ids per word."""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from vicinal.kernels.arrays import lengths, sizes_to_offsets
from vicinal.llm.buffers import concatenate_runs
from vicinal.llm.tokenizer import resolve_vocabulary_path

WORD_VOCABULARY = "word_bpe_49k.json"

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 64
_PUNCTUATION = ".,;:!?"
# Latin-1 letters, whose composition and lowercasing are the same in every Unicode version.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_ONLY_LETTERS = re.compile(f"[{_LETTERS}]+").fullmatch
# Tokenizer steps that are safe to apply per word: together they drop ASCII whitespace and use no
# context across it, or between a letter and the punctuation that follows it.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class WordTokenizer:
    """Produces the same ids as ``tokenizers``, without added special tokens, truncation or padding.

    If the tokenizer drops whitespace, a text's ids are the concatenated ids of its words, so only
    words missing from this worker's cache are encoded. Otherwise each text is encoded in full.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        config = json.loads(definition)
        self._by_words = _supports_word_level_encoding(config)
        self._lowers = {"type": "Lowercase"} in _get_normalizers(config)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Encode each text as token ids, packed as little-endian unsigned 32-bit integers."""
        if not self._by_words:
            return pa.array(
                map(self._ids_of_text, texts.to_pylist()), pa.large_binary()
            )
        return _encode_by_word(texts, self._ids_of_spellings)

    def _ids_of_spellings(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Encode words, normalizing case and splitting off trailing punctuation for cache reuse."""
        if self._lowers:
            can_lowercase = pc.match_substring_regex(
                words, f"^[{_LETTERS}{_PUNCTUATION}]*$"
            )
            words = pc.if_else(can_lowercase, pc.utf8_lower(words), words)
        separated = pc.replace_substring_regex(
            words, f"([{_LETTERS}])([{_PUNCTUATION}]+)$", r"\1 \2"
        )
        return _encode_by_word(separated, self._ids_of_words)

    def _ids_of_words(self, distinct_words: pa.Array) -> pa.LargeBinaryArray:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, words))
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            encoded[i] = self._ids_of_word(words[i])
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[i]] = encoded[i]
        return pa.array(encoded, pa.large_binary())

    def _ids_of_word(self, word: str) -> bytes:
        """Encode one word, calling the model directly if it contains only letters.

        Normalization and pre-tokenization dominate the cost, and for such a word they reduce to
        a per-character mapping.
        """
        if _ONLY_LETTERS(word):
            return _pack_ids(
                [token.id for token in self._merge(word.translate(self._spelling))]
            )
        return self._ids_of_text(word)

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from each letter to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalize = normalizer.normalize_str if normalizer else str
        letters = filter(_ONLY_LETTERS, map(chr, range(256)))
        return {
            ord(char): pre_tokenizer.pre_tokenize_str(normalize(char))[0][0]
            for char in letters
        }

    def _ids_of_text(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


class BroadcastVocabulary:
    """A broadcast vocabulary file; :attr:`load` builds its tokenizer once per worker.

    ``path`` only needs to exist on the driver. It defaults to ``WORD_VOCABULARY`` in the directory
    given by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        definition = resolve_vocabulary_path(path, WORD_VOCABULARY).read_text(
            encoding="utf-8"
        )
        self.sha256 = hashlib.sha256(definition.encode()).hexdigest()
        self.largest_id = max(Tokenizer.from_str(definition).get_vocab().values())
        broadcast_state = spark.sparkContext.broadcast({"definition": definition})

        def load_tokenizer() -> WordTokenizer:
            state = broadcast_state.value
            if "loaded" not in state:
                state["loaded"] = WordTokenizer(state["definition"])
            return state["loaded"]

        self.load: Callable[[], WordTokenizer] = load_tokenizer


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_by_word(
    texts: pa.Array, encode_fn: Callable[[pa.Array], pa.LargeBinaryArray]
) -> pa.LargeBinaryArray:
    """Split on ASCII whitespace, encode each distinct word once, and concatenate ids per text."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    return concatenate_runs(
        encode_fn(words.dictionary).take(words.indices),
        sizes_to_offsets(lengths(split)),
    )


def _get_normalizers(definition: dict) -> list[dict]:
    normalizer = definition["normalizer"]
    return normalizer.get("normalizers", [normalizer]) if normalizer else []


def _supports_word_level_encoding(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    first, *rest = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    added_tokens = (token["content"] for token in definition["added_tokens"])
    return (
        all(step in _LOCAL_NORMALIZERS for step in _get_normalizers(definition))
        and first in _WORD_PRE_TOKENIZERS
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in rest
        )
        and not definition["model"].get("dropout")
        and all(re.fullmatch(r"<\S+>|\[\S+]", token) for token in added_tokens)
    )
