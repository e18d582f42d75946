"""Column helpers for operators that evaluate rows separately from their text, then filter them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    transform,
    xxhash64,
)


def or_empty(name: str) -> Column:
    """Cast the column ``name`` to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with the empty string."""
    return docs.select(col("doc_id").cast("long"), or_empty("text"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return transform(array(value), lambda x: func(x))[0]


def row_key(*content_cols: str) -> Column:
    """Build a key from the id and a content hash, to distinguish null and duplicate ids."""
    hash_inputs = (expr for name in content_cols for expr in (isnull(name), col(name)))
    return struct(
        col("doc_id").cast("long").alias("id"), xxhash64(*hash_inputs).alias("digest")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
