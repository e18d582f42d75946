"""Hashed word, word bigram and character n-gram features for a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vicinal.kernels.arrays import flatten_lists, sizes_to_offsets, steps
from vicinal.llm.buffers import to_byte_buffer

NGRAM_BYTES = (2, 3, 4)

# The multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class SubwordFeatures(NamedTuple):
    """Hashed features for a batch of texts, with word features stored once per distinct word.

    ``word_buckets`` holds the features of each distinct word, with offsets in ``word_bounds``.
    ``words`` holds the word ids of each text, with offsets in ``text_bounds``. ``pair_buckets``
    holds the bigram feature of each entry in ``words`` and the preceding word.
    """

    word_buckets: np.ndarray
    word_bounds: np.ndarray
    words: np.ndarray
    pair_buckets: np.ndarray
    text_bounds: np.ndarray

    def averages(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``values`` over each text's features, giving 0 if it has none."""
        word_sums = _segment_sums(values[self.word_buckets], self.word_bounds)
        totals = _segment_sums(
            word_sums[self.words] + values[self.pair_buckets], self.text_bounds
        )
        feature_counts = _segment_sums(
            np.diff(self.word_bounds)[self.words] + 1, self.text_bounds
        )
        return totals / np.maximum(feature_counts, 1)

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their relative frequencies."""
        sizes = np.diff(self.word_bounds)
        for start, end in pairwise(self.text_bounds):
            word_ids = self.words[start:end]
            indices = np.repeat(self.word_bounds[word_ids], sizes[word_ids]) + steps(
                sizes[word_ids]
            )
            features = np.concatenate(
                [self.word_buckets[indices], self.pair_buckets[start:end]]
            )
            buckets, counts = np.unique(features, return_counts=True)
            yield buckets, (counts / max(len(features), 1)).astype(np.float32)


def hash_subwords(texts: pa.Array, bucket_bits: int) -> SubwordFeatures:
    """Hash the features of whole texts into ``2 ** bucket_bits`` buckets.

    Words are split on ASCII whitespace, preserving case and punctuation. N-grams are taken over
    the UTF-8 bytes of each word, padded with a space on both sides. A bigram is hashed by the
    difference of its word hashes, so all immediately repeated words map to one feature and
    repetition is detected regardless of the word.
    """
    tokens, text_ids = flatten_lists(pc.ascii_split_whitespace(texts.cast(pa.string())))
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    word_ids = encoded.indices.to_numpy()[non_empty]
    text_bounds = np.searchsorted(text_ids[non_empty], np.arange(len(texts) + 1))

    data, bounds = to_byte_buffer(
        pc.binary_join_element_wise("", encoded.dictionary, "", " ")
    )
    sizes = np.diff(bounds)
    positions = steps(sizes)
    padded = np.concatenate([data, np.zeros(max(NGRAM_BYTES), np.uint8)]).astype(
        np.uint64
    )
    byte_hashes = _mix_hash(padded[: len(data)] | positions.astype(np.uint64) << 8)
    word_hashes = np.diff(np.cumsum(byte_hashes)[bounds[1:] - 1], prepend=np.uint64(0))

    features = np.zeros((len(data), 1 + len(NGRAM_BYTES)), np.int32)
    valid = np.zeros(features.shape, bool)
    features[bounds[:-1], 0], valid[bounds[:-1], 0] = (
        _hash_to_bucket(word_hashes, bucket_bits),
        True,
    )
    remaining = np.repeat(sizes, sizes) - positions
    for column, size in enumerate(NGRAM_BYTES, start=1):
        ngrams = sum(
            padded[offset : offset + len(data)] << 8 * offset for offset in range(size)
        )
        features[:, column] = _hash_to_bucket(ngrams | size << 56, bucket_bits)
        valid[:, column] = remaining >= size
    counts = 1 + sum(np.maximum(sizes - size + 1, 0) for size in NGRAM_BYTES)

    prev_hashes = np.roll(word_hashes[word_ids], 1)
    prev_hashes[text_bounds[text_bounds < len(word_ids)]] = 0
    pair_buckets = _hash_to_bucket(word_hashes[word_ids] - prev_hashes + 1, bucket_bits)
    return SubwordFeatures(
        features[valid], sizes_to_offsets(counts), word_ids, pair_buckets, text_bounds
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for multiplier in _MULTIPLIERS:
        values = (values ^ values >> 30) * multiplier
    return values ^ values >> 31


def _hash_to_bucket(values: np.ndarray, bits: int) -> np.ndarray:
    return (values * _MULTIPLIERS[0] >> 64 - bits).astype(np.int32)


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment between consecutive ``bounds``, independently of the other segments."""
    sums = np.add.reduceat(np.append(values, 0.0), bounds[:-1], dtype=np.float64)
    return np.where(np.diff(bounds) > 0, sums, 0.0)
