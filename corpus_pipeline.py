"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is written as Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor
requires recomputing at most part of one stage.

Every stage processes texts of any length without truncation, treats null text as empty, and returns
empty output for empty input. All but the last preserve the input columns, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from vicinal.llm.jobs import QUALITY_THRESHOLD, pack_with_checksums, train_quality_model
from vicinal.llm.pii import DisclosurePolicy, sanitize
from vicinal.llm.quality_classifier import filter_by_score
from vicinal.llm.quality_rules import filter_by_quality
from vicinal.llm.rows import unique_column_name
from vicinal.llm.simhash import keep_one_per_group
from vicinal.llm.tables import read_table
from vicinal.plans.scratch import resolve_output_dir, stored
from vicinal.plans.sizing import spread


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source.

    Null and empty texts count as too short. Thresholds are inclusive, and duplicates get the same
    outcome.
    """
    return filter_by_quality(spread(docs))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the classifier scores as low quality.

    The model is trained on the labelled raw documents, because the rules leave few negative
    examples. A score equal to the threshold passes, and duplicates get the same outcome.
    """
    return filter_by_score(
        spread(docs), train_quality_model(spark, sf_dir), QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose SimHash fingerprints are within a Hamming distance of three.

    The document with the smallest id in each group is kept. Duplicate rows collapse to one, and
    texts without words form a single group.
    """
    return keep_one_per_group(spread(docs), shingle_words=3, max_distance=3)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII, credentials and the terms that disclose them, without dropping any rows.

    Null and empty texts are unchanged. If present, ``n_chars`` is recomputed for redacted texts.
    """
    spans_col = unique_column_name(docs, "spans")
    sanitized_df = sanitize(spread(docs), DisclosurePolicy(credentials=True), spans_col)
    if "n_chars" in docs.columns:
        n_chars = when(size(spans_col) > 0, length("text")).otherwise(col("n_chars"))
        sanitized_df = sanitized_df.withColumn("n_chars", n_chars)
    return sanitized_df.drop(spans_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences, returning one row per piece.

    An empty text yields only the separator token, and duplicate rows are each packed.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in the directory ``sf_dir``."""
    output_dir = resolve_output_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
