"""Readers for the input tables of the training-data jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vicinal.plans.sizing import spread


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``. The jobs use these tables:

    - ``documents (doc_id, text, lang, source, n_chars)``
    - ``labels (doc_id, quality)``: 1 for high quality and 0 for low, for a subset of the documents
    - ``pages (page_id, url, html)``
    - ``conversations (conv_id, turn, role, text)``
    - ``embeddings (vec_id, embedding, label)``
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across cores if it is one unsplittable file."""
    return spread(read_table(spark, data_dir, "documents"))
