"""Resolve the outcome of each row in a bulk insert or upsert.

The winning row for each key is found with an aggregation and joined back on key and sequence
number, so the rows of a hot key are never shuffled to a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    raise_error,
)

from vicinal.errors import ALREADY_EXISTS, INVALID_ARGUMENT, OK
from vicinal.operators.validation import PROBLEMS, validate_rows, rejection_reason
from vicinal.plans.scratch import materialize
from vicinal.schema import KEY, Schema

SEQUENCE = "_sequence"
OP = "_op"
OUTCOME = "_outcome"
REASON = "_reason"
IS_WINNER = "_wins"


def with_sequence(rows: DataFrame, order_by: str | None) -> DataFrame:
    """Add ``_sequence`` from the integer column ``order_by``, or from row order if it is None."""
    if order_by is None:
        return materialize(rows.withColumn(SEQUENCE, monotonically_increasing_id()))
    null_order_error = raise_error(f"the order column {order_by!r} must not be null")
    return rows.withColumn(
        SEQUENCE, coalesce(col(order_by).cast("long"), null_order_error)
    )


def validate_documents(
    rows: DataFrame, schema: Schema, order_by: str | None
) -> DataFrame:
    """Cast full documents to the schema and add ``_sequence`` and a rejection ``_reason``."""
    validated = validate_rows(with_sequence(rows, order_by), schema)
    return validated.withColumn(REASON, rejection_reason(validated)).drop(PROBLEMS)


def find_superseded_documents(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``stored`` documents whose key has a valid row with a lower ``_sequence``."""
    earliest = (
        rows.where(f"{REASON} = ''").groupBy(KEY).agg(F.min(SEQUENCE).alias("_first"))
    )
    return stored.join(earliest, KEY).where(f"_first < {SEQUENCE}").drop("_first")


def resolve_insert_outcomes(rows: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Add ``_outcome`` to validated rows and set ``_wins`` on each new key's first valid row."""
    earliest = (
        rows.where(f"{REASON} = ''").groupBy(KEY).agg(F.min(SEQUENCE).alias(SEQUENCE))
    )
    # The semi join lets a small batch be broadcast; the anti join alone would shuffle all keys.
    existing_keys = stored_keys.join(earliest.select(KEY), KEY, "left_semi")
    return _mark_outcomes(
        rows, earliest.join(existing_keys, KEY, "left_anti"), "insert", ALREADY_EXISTS
    )


def resolve_upsert_outcomes(
    rows: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Add ``_outcome`` to validated rows and set ``_wins`` on each key's last valid row.

    If ``stored`` is given as ``(pk, _sequence)``, a row must also be newer than the stored
    document, so late and duplicate deliveries are no-ops. Superseded rows are not errors.
    """
    latest = (
        rows.where(f"{REASON} = ''").groupBy(KEY).agg(F.max(SEQUENCE).alias(SEQUENCE))
    )
    if stored is not None:
        stored_sequences = stored.join(latest.select(KEY), KEY, "left_semi").toDF(
            KEY, "_stored"
        )
        newer = latest.join(stored_sequences, KEY, "left").where(
            f"_stored IS NULL OR _stored < {SEQUENCE}"
        )
        latest = newer.drop("_stored")
    return _mark_outcomes(rows, latest, "upsert", OK)


def _mark_outcomes(
    rows: DataFrame, winners: DataFrame, op: str, conflict_outcome: str
) -> DataFrame:
    outcome_sql = f"if({REASON} != '', '{INVALID_ARGUMENT}', if({IS_WINNER}, '{OK}', '{conflict_outcome}'))"
    return (
        rows.dropDuplicates([KEY, SEQUENCE])
        .join(winners.withColumn(IS_WINNER, lit(True)), [KEY, SEQUENCE], "left")
        .withColumns(
            {IS_WINNER: isnotnull(IS_WINNER), OP: lit(op), OUTCOME: expr(outcome_sql)}
        )
    )
