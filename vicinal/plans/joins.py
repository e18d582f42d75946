"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, pmod, xxhash64

from vicinal.plans.scratch import materialize
from vicinal.plans.seeking import seek_values, sql_literal
from vicinal.plans.sizing import (
    BROADCAST_BYTES,
    PUSHED_VALUES,
    ROWS_PER_SALT,
    collect_if_small,
    estimated_bytes,
    fits_broadcast,
    shuffle_parallelism,
)
from vicinal.schema import KEY

# Any key outside the N most frequent accounts for less than 1/N of the rows and needs no salting.
_MAX_SALTED_KEYS = 10_000
_VALUE_BYTES = 256


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join skewed ``rows`` to ``table``, broadcasting the table if small and salting otherwise.

    ``spread_by`` is the column of ``rows`` hashed to compute the salt. It must vary within a key.
    """
    return lookup(table, key, how)(rows, spread_by)


def lookup(
    table: DataFrame, key: str, how: str = "inner"
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a reusable :func:`lookup_join` function that checks the table's size only once."""
    if fits_broadcast(table):
        return lambda rows, _: rows.join(broadcast(table), key, how)
    return lambda rows, spread_by: salted_join(rows, table, key, spread_by, how)


def fetch_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Enrich ``rows`` from a large ``table``, broadcasting small ``rows`` to avoid a shuffle."""
    return fetch_join_materialized(materialize(rows), table, key, spread_by)


def fetch_join_materialized(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Like :func:`fetch_join`, for ``rows`` that are already materialized and cheap to re-read."""
    if fits_broadcast(rows):
        return broadcast(rows).join(table, key)
    return salted_join(rows, table, key, spread_by)


def semi_join(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join a large ``table`` to ``keys``, broadcasting a small key set to avoid a shuffle."""
    return table.join(prepare_semi_join_keys(keys), keys.columns, "left_semi")


def prepare_semi_join_keys(keys: DataFrame) -> DataFrame:
    """Mark ``keys`` for broadcast if they are small enough, otherwise deduplicate them."""
    return broadcast(keys) if fits_broadcast(keys) else keys.distinct()


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark one side of a join on unique keys for broadcast if it fits the broadcast limit."""
    return broadcast(table) if fits_broadcast(table) else table


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``rows`` in proportion to its row count."""
    add_salt_counts = build_salt_count_lookup(
        rows, col(key), ROWS_PER_SALT.of(rows.sparkSession)
    )
    salted_df = add_salt_counts(rows).withColumn(
        "_salt", pmod(xxhash64(spread_by), col("_salts"))
    )
    replicated_df = add_salt_counts(table).withColumn(
        "_salt", expr("explode(sequence(0L, _salts - 1))")
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt", "_salts")


def build_salt_count_lookup(
    rows: DataFrame, key: Column, rows_per_salt: int
) -> Callable[[DataFrame], DataFrame]:
    """Count ``rows`` per key and return a function that adds each key's salt count, ``_salts``."""
    max_salts = 4 * shuffle_parallelism(rows.sparkSession)
    salt_count = expr(f"least(ceil(count(*) / {rows_per_salt}), {max_salts}) AS _salts")
    counts_df = rows.groupBy(key.alias("_hot")).agg(salt_count).where("_salts > 1")
    hot_keys = broadcast(
        materialize(counts_df.orderBy(desc("_salts")).limit(_MAX_SALTED_KEYS))
    )

    def add_salt_counts(df: DataFrame) -> DataFrame:
        joined_df = df.join(hot_keys, key.eqNullSafe(col("_hot")), "left")
        return joined_df.select(*df.columns, expr("coalesce(_salts, 1) AS _salts"))

    return add_salt_counts


def collect_distinct_if_few(values_df: DataFrame) -> list | None:
    """Return the distinct non-null values of a single-column DataFrame, or None if too many."""
    collected = collect_if_small(values_df.dropna().distinct(), _VALUE_BYTES)
    if collected is None or len(collected) > PUSHED_VALUES.of(values_df.sparkSession):
        return None
    return collected.column(0).to_pylist()


def filter_by_values(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` is in ``values_df``. A short list is pushed down to the scan."""
    values = collect_distinct_if_few(values_df)
    if values is not None and supports_in_list(values):
        return seek_values(df, column, values).where(in_list_sql(column, values))
    keys_df = values_df.toDF(column).distinct()
    spread_by = next((name for name in df.columns if name != column), column)
    return lookup_join(df, keys_df, column, spread_by, "left_semi")


def prune_pages_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Skip pages of a large ``table`` that contain none of a small set of ``keys``.

    The table's files are expected to be sorted by ``pk``.
    """
    if estimated_bytes(table) <= BROADCAST_BYTES.of(table.sparkSession):
        return table
    key_values = collect_distinct_if_few(keys.select(col(KEY).cast("string")))
    return table if key_values is None else seek_values(table, KEY, key_values)


def supports_in_list(values: Iterable) -> bool:
    """Return whether :func:`in_list_sql` can render all these values as SQL literals."""
    return all(isinstance(value, (int, str)) for value in values)


def in_list_sql(column: str, values: list[int | str]) -> str:
    """Build ``column IN (...)`` as SQL text; ``Column.isin`` would make a JVM call per value."""
    return (
        f"`{column}` IN ({', '.join(map(sql_literal, values))})" if values else "false"
    )
