"""Tests for the quality classifier: held-out accuracy and scores that depend only on the text."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    table,
)
from vicinal.llm.jobs import quality_scores
from vicinal.llm.quality_classifier import (
    Classifier,
    TrainingConfig,
    filter_by_score,
    score_documents,
    train_classifier,
)
from vicinal.llm.subwords import NGRAM_BYTES, hash_subwords

LABELS = "doc_id long, label int, text string"
TRAINING_CONFIG = TrainingConfig(max_rows=150, shard_rows=70, bucket_bits=16)
# Multipliers from the SplitMix64 finaliser.
HASH_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def example(seed: int) -> str:
    """Generate clean text for odd seeds and deliberately corrupted text for even seeds."""
    words = generate_text(80, seed).split()
    if seed % 2:
        return " ".join(words)
    repeated_words = [word for word in words[:4] for _ in range(20)]
    return " ".join(
        random.Random(seed).choice([repeated_words, [f"{word}$$$" for word in words]])
    )


def trained(spark, parts: int):
    docs = documents(
        spark, [*((n, example(n)) for n in range(200)), *make_edge_case_rows()], parts
    )
    edge_case_labels = [
        (0, 1),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (5000, 0),
        (9000, 0),
        (9100, 1),
    ]
    labels = table(
        spark, [*((n, n % 2) for n in range(200)), *edge_case_labels], LABELS
    )
    return train_classifier(docs, labels, TRAINING_CONFIG)


@pytest.fixture(scope="module")
def classifier(spark):
    return trained(spark, parts=3)


def test_filters_out_unseen_low_quality_documents(spark, classifier):
    rows = [(n, example(n)) for n in range(1000, 1100)] + [(None, example(1))] * 2
    docs = documents(spark, rows)
    filtered_df = filter_by_score(docs, classifier, 0.5)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(
        row for row in rows if (row[0] or 1) % 2
    )


def test_training_does_not_depend_on_partitions(spark, classifier):
    assert all(map(np.array_equal, trained(spark, parts=5), classifier))


def test_scores_match_softmax_of_mean_embedding(spark, classifier):
    texts = [*EDGE_CASE_TEXTS, example(1), example(2), generate_text(500_000, 0)]
    scores = dict(
        collect_sorted_rows(
            score_documents(documents(spark, enumerate(texts)), classifier)
        )
    )
    for doc_id, text in enumerate(texts):
        buckets, frequencies = next(
            hash_subwords(pa.array([text or ""]), TRAINING_CONFIG.bucket_bits).bags()
        )
        mean_embedding = frequencies.astype(float) @ classifier.embeddings[buckets]
        logits = classifier.weights @ mean_embedding + classifier.bias
        assert scores[doc_id] == pytest.approx(
            np.exp(logits[1] - np.logaddexp(*logits)), abs=1e-4
        )


def test_features_include_unigram_bigram_and_byte_ngrams():
    (buckets, frequencies), (empty_buckets, _) = hash_subwords(
        pa.array([" abc\n", ""]), 20
    ).bags()
    assert (
        len(buckets) == 1 + 1 + 4 + 3 + 2
        and frequencies.sum() == pytest.approx(1)
        and not len(empty_buckets)
    )


def reference_features(text: str, bucket_bits: int) -> Counter:
    """Count a text's features per hash bucket, word by word, using plain Python integers."""

    def mix_hash(value: int) -> int:
        for multiplier in HASH_MULTIPLIERS:
            value = (value ^ value >> 30) * multiplier % 2**64
        return value ^ value >> 31

    features, previous_hash = [], 0
    for word in (b" " + token + b" " for token in text.encode().split()):
        word_hash = sum(
            mix_hash(byte | position << 8) for position, byte in enumerate(word)
        )
        ngrams = (
            word[start : start + n]
            for n in NGRAM_BYTES
            for start in range(len(word) - n + 1)
        )
        features += [
            int.from_bytes(ngram, "little") | len(ngram) << 56 for ngram in ngrams
        ]
        features += [word_hash, word_hash - previous_hash + 1]
        previous_hash = word_hash
    return Counter(
        feature * HASH_MULTIPLIERS[0] % 2**64 >> 64 - bucket_bits
        for feature in features
    )


def test_features_match_reference_implementation():
    texts = [text or "" for text in EDGE_CASE_TEXTS[:7]] + [example(1), example(2)]
    for text, (buckets, frequencies) in zip(
        texts, hash_subwords(pa.array(texts), 18).bags()
    ):
        counts = reference_features(text, 18)
        expected = {bucket: count / counts.total() for bucket, count in counts.items()}
        assert dict(zip(buckets.tolist(), frequencies.tolist())) == pytest.approx(
            expected
        )


def test_sgd_step_descends_numerical_gradient():
    rng = np.random.default_rng(0)
    buckets = np.array([0, 2])
    frequencies = np.array([0.25, 0.75])
    model = Classifier(*(rng.normal(size=shape) for shape in ((4, 3), (2, 3), 2)))

    def loss(params: np.ndarray) -> float:
        embeddings, weights, bias = model.with_parameters(params)
        logits = weights @ (frequencies @ embeddings[buckets]) + bias
        return np.logaddexp(*logits) - logits[1]

    initial_params = model.flat()
    loss_deltas = [
        loss(initial_params + step) - loss(initial_params - step)
        for step in 1e-6 * np.eye(len(initial_params))
    ]
    model.learn(buckets, frequencies, 1, 0.01)
    for update, gradient in zip(
        *map(
            model.with_parameters,
            (initial_params - model.flat(), np.array(loss_deltas)),
        )
    ):
        assert np.allclose(
            update / np.linalg.norm(update),
            gradient / np.linalg.norm(gradient),
            atol=1e-6,
        )


def test_untrained_classifier_scores_one_half(spark):
    untrained = train_classifier(
        documents(spark, []), table(spark, [], LABELS), TRAINING_CONFIG
    )
    assert collect_sorted_rows(
        score_documents(documents(spark, [(1, "a")]), untrained)
    ) == [(1, 0.5)]
    assert score_documents(documents(spark, []), untrained).count() == 0


def test_report_is_accurate_without_label_leakage(spark, sample_tables, tmp_path):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    true_labels = dict(
        collect_sorted_rows(
            pq.read_table(f"{sample_tables}/labels.parquet"), "doc_id", "quality"
        )
    )
    report = quality_scores(spark, sample_tables).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in report)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in report
    )
    held_out_rows = [
        row for row in report if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.97
    )

    flipped_labels = [
        label ^ is_held_out(doc_id) for doc_id, label in true_labels.items()
    ]
    labels = pa.table({"doc_id": list(true_labels), "quality": flipped_labels})
    pq.write_table(labels, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_tables}/documents.parquet")
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == sorted(report)
