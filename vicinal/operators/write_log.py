"""Apply an ordered log of inserts, upserts, updates and deletes without sequential replay.

Whether a valid write succeeds depends only on whether its key exists, which in turn depends only
on the last valid insert, upsert or delete before it. Once the outcomes are known, each field
takes its final value from the last successful write that set it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    col,
    create_map,
    expr,
    lit,
    transform,
    try_element_at,
    when,
)

from vicinal.errors import ALREADY_EXISTS, INVALID_ARGUMENT, NOT_FOUND, OK
from vicinal.operators.validation import validate_rows, rejection_reason
from vicinal.operators.writes import OP, OUTCOME, REASON, SEQUENCE, with_sequence
from vicinal.plans.joins import lookup_join
from vicinal.plans.ordering import with_previous_value
from vicinal.plans.scratch import materialize
from vicinal.schema import KEY, Schema

FULL_DOCUMENT_OPS = ("insert", "upsert")
OPS = (*FULL_DOCUMENT_OPS, "update", "delete")

SETS = "_sets"
PRESENT = "_present"


def validate_writes(
    log: DataFrame,
    schema: Schema,
    order_by: str | None,
    op_column: str = "op",
    set_fields_column: str = "set_fields",
) -> DataFrame:
    """Validate a write log and return ``(pk, _sequence, _op, _sets, _reason, *fields)``.

    Inserts and upserts set all fields, and deletes set none. Updates set the fields listed in
    ``set_fields_column`` that the log has a column for. Only the fields a write sets are validated.
    """
    all_fields = array(*map(lit, schema.names)).cast("array<string>")
    supplied_fields = lit([name for name in schema.names if name in log.columns])
    op = col(op_column)
    updated_fields = array_intersect(set_fields_column, supplied_fields)
    written_fields = when(op.isin(*FULL_DOCUMENT_OPS), all_fields).when(
        op == "update", updated_fields
    )
    validated = validate_rows(with_sequence(log, order_by), schema).withColumns(
        {OP: op, SETS: written_fields}
    )
    reason = when(op.isin(*OPS), rejection_reason(validated, only=SETS)).otherwise(
        "op: unknown"
    )
    return validated.select(
        KEY, SEQUENCE, OP, SETS, reason.alias(REASON), *schema.names
    )


def with_renamed_fields(
    log: DataFrame, renames: Mapping[str, str], set_fields_column: str = "set_fields"
) -> DataFrame:
    """Apply field renames to a log whose producers still use the old names."""
    name_mapping = {name: renames.get(name, name) for name in log.columns}
    return log.withColumn(
        set_fields_column, map_field_names(set_fields_column, name_mapping)
    ).toDF(*name_mapping.values())


def map_field_names(names_column: str, name_mapping: Mapping[str, str]) -> Column:
    """Map an array column of field names through ``name_mapping``, dropping unmapped names."""
    map_args = (lit(name) for pair in name_mapping.items() for name in pair)
    lookup_map = create_map(*map_args).cast("map<string, string>")
    return array_compact(
        transform(names_column, lambda name: try_element_at(lookup_map, name))
    )


def write_outcomes(writes: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Deduplicate validated writes and add the ``_outcome`` of each."""
    present_after_sql = (
        f"if({REASON} = '' AND {OP} != 'update', {OP} != 'delete', NULL)"
    )
    events = writes.withColumn(PRESENT, expr(present_after_sql))
    initial_state = stored_keys.select(KEY, lit(True).alias(PRESENT))
    with_prior_state = with_previous_value(
        events, KEY, SEQUENCE, PRESENT, initial_state, "_was_present"
    )
    outcome_sql = f"""CASE
        WHEN {REASON} != '' THEN '{INVALID_ARGUMENT}'
        WHEN {OP} = 'insert' AND _was_present THEN '{ALREADY_EXISTS}'
        WHEN {OP} = 'update' AND _was_present IS NOT TRUE THEN '{NOT_FOUND}'
        ELSE '{OK}' END"""
    return with_prior_state.withColumn(OUTCOME, expr(outcome_sql)).drop(
        PRESENT, "_was_present"
    )


def compute_final_states(
    outcomes: DataFrame, stored: DataFrame, schema: Schema
) -> DataFrame:
    """Return the final ``(pk, _sequence, _present, *fields)`` of each key with a successful write."""
    # Wrap values in a struct to distinguish a field set to null from one that was never set.
    last_value_exprs = [
        f"max_by(struct(`{name}` AS value), if(array_contains({SETS}, '{name}'), {SEQUENCE}, NULL))"
        f" AS `_set_{name}`"
        for name in schema.names
    ]
    state_exprs = (
        f"max({SEQUENCE}) AS {SEQUENCE}",
        f"max_by({OP} != 'delete', {SEQUENCE}) AS {PRESENT}",
    )
    successful_writes = outcomes.where(col(OUTCOME) == OK)
    aggregated = successful_writes.groupBy(KEY).agg(
        *map(expr, (*state_exprs, *last_value_exprs))
    )
    field_exprs = [
        f"if(`_set_{name}` IS NULL, `{name}`, `_set_{name}`.value) AS `{name}`"
        for name in schema.names
    ]
    merged = aggregated.join(stored.select(KEY, *schema.names), KEY, "left")
    return merged.selectExpr(KEY, SEQUENCE, PRESENT, *field_exprs)


def writes_since_last_reset(writes: DataFrame) -> DataFrame:
    """Compact valid writes by dropping those before their key's last upsert or delete."""
    resets = writes.where(col(OP).isin("upsert", "delete"))
    latest_resets = materialize(
        resets.groupBy(KEY).agg(F.max(SEQUENCE).alias("_reset"))
    )
    joined = lookup_join(writes, latest_resets, KEY, SEQUENCE, "left")
    return joined.where(f"_reset IS NULL OR {SEQUENCE} >= _reset").drop("_reset")


def count_outcomes(outcomes: DataFrame) -> dict[tuple[str, str], int]:
    """Count writes by ``(op, outcome)``. Unknown ops are grouped under ``other``."""
    op = when(col(OP).isin(*OPS), col(OP)).otherwise("other")
    return {
        (row[0], row[1]): row[2]
        for row in outcomes.groupBy(op, OUTCOME).count().collect()
    }
