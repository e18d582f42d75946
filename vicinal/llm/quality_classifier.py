"""A text classifier over learned subword embeddings (Joulin et al., 2017).

Each hashed word, word bigram and character n-gram has an embedding. A document is represented by
the mean of its embeddings, which a softmax layer maps to probabilities for labels 0 and 1. Training
runs stochastic gradient descent on shards of the labelled texts in parallel and averages their
parameters after each round (McDonald et al., 2010).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from vicinal.llm.buffers import block_slices, rebatch_by_text_size
from vicinal.llm.rows import select_id_and_text, or_empty
from vicinal.llm.sampling import sample_by_hash
from vicinal.llm.subwords import hash_subwords
from vicinal.plans.scratch import materialize

_NUM_LABELS = 2
# Mean pooling spreads the gradient over thousands of embeddings, so they use a higher learning rate.
_EMBEDDING_GAIN = 500
# Model replicas are averaged in slices of this many parameters.
_SLICE_SIZE = 4096
_SLICES_SCHEMA = "start long, numbers binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for :func:`train_classifier`.

    Training uses at most ``max_rows`` labelled documents, sampled by hash. They are partitioned
    into at most ``max_shards`` shards of at least ``shard_rows`` each. In each of the ``rounds``, a
    task makes enough passes over its shard to take ``shard_rows`` steps. The learning rate decays
    linearly to 0. The model has ``dims * 2 ** bucket_bits`` float32 parameters.
    """

    max_rows: int = 12_000
    max_shards: int = 6
    shard_rows: int = 500
    rounds: int = 4
    learning_rate: float = 0.3
    dims: int = 8
    bucket_bits: int = 18
    seed: int = 0


class Classifier(NamedTuple):
    """Model parameters: an embedding per hash bucket, and softmax weights and bias per label."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def learn(
        self,
        buckets: np.ndarray,
        feature_weights: np.ndarray,
        label: int,
        learning_rate: float,
    ) -> None:
        """Apply one in-place SGD step on the cross-entropy loss of a single document."""
        vectors = self.embeddings.take(buckets, axis=0)
        pooled = feature_weights @ vectors
        error = _softmax(self.weights @ pooled + self.bias)
        error[label] -= 1
        if len(buckets):
            step_size = (
                learning_rate * _EMBEDDING_GAIN / np.linalg.norm(feature_weights)
            )
            self.embeddings[buckets] = vectors - np.outer(
                step_size * feature_weights, error @ self.weights
            )
        self.weights[:] -= (
            learning_rate * np.outer(error, pooled) / max(1.0, pooled @ pooled)
        )
        self.bias[:] -= learning_rate * error

    def flat(self) -> np.ndarray:
        """Return all parameters as a flat array."""
        return np.concatenate([param.ravel() for param in self])

    def with_parameters(self, flat_params: np.ndarray) -> Classifier:
        """Build a classifier of the same shape from a flat parameter array."""
        params = np.split(flat_params, np.cumsum([param.size for param in self]))
        return Classifier(*(new.reshape(old.shape) for new, old in zip(params, self)))

    def probability(self, spark: SparkSession, text: Column) -> Column:
        """Return a column with the probability of label 1, computed over the full text."""
        # The output layer is linear, so it can be applied to each bucket before averaging.
        weight_diff = self.weights[1] - self.weights[0]
        bucket_margins = spark.sparkContext.broadcast(self.embeddings @ weight_diff)
        bias = float(self.bias[1] - self.bias[0])
        bucket_bits = len(self.embeddings).bit_length() - 1

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            blocks = (
                hash_subwords(texts[row_slice], bucket_bits)
                for row_slice in block_slices(texts)
            )
            margin = (
                np.concatenate(
                    [block.averages(bucket_margins.value) for block in blocks]
                )
                + bias
            )
            return pa.array(_softmax(np.stack([np.zeros_like(margin), margin]))[1])

        return predict_probability(text)


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train a classifier on ``labels (doc_id, label)``, using only the text of ``docs`` as input.

    Labels other than 0 and 1, labels without a document, and documents with conflicting labels are
    skipped. Duplicate ids are deduplicated, keeping the text that sorts first. With no valid
    labels, every text scores 0.5. The result does not depend on how the inputs are partitioned.
    """
    spark = docs.sparkSession
    rng = np.random.default_rng(config.seed)
    model = Classifier(
        np.zeros((1 << config.bucket_bits, config.dims), np.float32),
        rng.normal(0, config.dims**-0.5, (_NUM_LABELS, config.dims)).astype(np.float32),
        np.zeros(_NUM_LABELS, np.float32),
    )
    sampled_labels = materialize(_sample_labels(docs, labels, config))
    num_rows = sampled_labels.count()
    if not num_rows:
        return model

    num_shards = max(1, min(config.max_shards, num_rows // config.shard_rows))
    num_passes = -(-config.shard_rows * num_shards // num_rows)
    labelled = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    deduplicated = labelled.groupBy("doc_id", "draw", "label").agg(
        F.min("text").alias("text")
    )
    sharded = deduplicated.repartitionById(
        num_shards, pmod("draw", lit(num_shards)).cast("int")
    )
    repeated = sharded.withColumn("pass", explode(sequence(lit(1), lit(num_passes))))
    shuffled = repeated.sortWithinPartitions("pass", xxhash64("draw", "pass"), "doc_id")
    examples = materialize(shuffled.select("text", "label"))

    learning_rates = np.linspace(config.learning_rate, 0, config.rounds + 1)
    for start_lr, end_lr in zip(learning_rates, learning_rates[1:]):
        lr_schedule = np.linspace(
            start_lr, end_lr, num_rows * num_passes // num_shards, dtype=np.float32
        )
        model = _train_round(spark, model, examples, lr_schedule)
    return model


def score_documents(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Return ``(doc_id, score)`` for each row: the probability of label 1 given its full text.

    Null, empty and blank texts have no features, so their score depends only on the bias.
    Identical texts get identical scores, regardless of id.
    """
    score = classifier.probability(docs.sparkSession, col("text"))
    return select_id_and_text(docs).select("doc_id", score.alias("score"))


def filter_by_score(
    docs: DataFrame, classifier: Classifier, threshold: float
) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`score_documents` score is at least ``threshold``."""
    return docs.where(
        classifier.probability(docs.sparkSession, or_empty("text")) >= threshold
    )


def _sample_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return ``(doc_id, label, draw)`` for the ``max_rows`` valid labels with the lowest hashes."""
    typed_labels = labels.select(
        col("doc_id").cast("long"), col("label").try_cast("int")
    )
    by_document = typed_labels.where("label IN (0, 1)").groupBy("doc_id")
    resolved_labels = by_document.agg(
        expr("if(min(label) = max(label), min(label), NULL) AS label")
    )
    valid_labels = resolved_labels.dropna().join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    seeded = materialize(valid_labels.withColumn("seed", lit(config.seed)))
    sampled = sample_by_hash(seeded, config.max_rows, "doc_id", "seed")
    return sampled.select("doc_id", "label", xxhash64("doc_id", "seed").alias("draw"))


def _train_round(
    spark: SparkSession, model: Classifier, examples: DataFrame, lr_schedule: np.ndarray
) -> Classifier:
    """Train a replica of ``model`` on each partition of ``examples`` and average the replicas."""
    broadcast_params = spark.sparkContext.broadcast(tuple(model))
    bucket_bits = len(model.embeddings).bit_length() - 1

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = Classifier(*map(np.copy, broadcast_params.value))
        learning_rates = iter(lr_schedule)
        for batch in rebatch_by_text_size(batches):
            for bag, label in zip(
                hash_subwords(batch["text"], bucket_bits).bags(),
                batch["label"].to_pylist(),
            ):
                replica.learn(*bag, label, next(learning_rates, lr_schedule[-1]))
        flat_params = replica.flat()
        offsets = range(0, len(flat_params), _SLICE_SIZE)
        slices = [
            flat_params[offset : offset + _SLICE_SIZE].tobytes() for offset in offsets
        ]
        yield pa.record_batch({"start": list(offsets), "numbers": slices})

    def average_slices(slices: pa.Table) -> pa.Table:
        # A fixed summation order keeps training deterministic.
        sorted_buffers = sorted(slices["numbers"].to_pylist())
        arrays = [np.frombuffer(buffer, np.float32) for buffer in sorted_buffers]
        return pa.table(
            {"start": slices["start"][:1], "numbers": [np.mean(arrays, 0).tobytes()]}
        )

    by_slice = examples.mapInArrow(train_partition, _SLICES_SCHEMA).groupBy("start")
    flat_params = model.flat()
    for offset, buffer in by_slice.applyInArrow(
        average_slices, _SLICES_SCHEMA
    ).collect():
        flat_params[offset : offset + _SLICE_SIZE] = np.frombuffer(buffer, np.float32)
    broadcast_params.destroy()
    return model.with_parameters(flat_params)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
