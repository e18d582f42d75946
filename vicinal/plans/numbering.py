"""Document numbers: integer IDs that identify one stored version of a document in all indexes.

Numbers are grouped into *shards*, each the size of one Spark bitmap. Any grouping by shard is
therefore bounded in size, regardless of tag or term frequency. Within a shard, numbers follow
key order, so a task can break ties without reading the keys.

Shards are grouped into *volumes*, the partition directories in which a collection stores its
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from vicinal.plans.scratch import materialize
from vicinal.plans.sizing import ROW_NUMBER_BITS
from vicinal.schema import KEY

_TASKS_PER_VOLUME = 16

NUMBER, VOLUME = "_number", "_volume"
SHARD_SIZE = 32768
TASK_SIZE = 1 << ROW_NUMBER_BITS
VOLUME_SIZE = _TASKS_PER_VOLUME * TASK_SIZE

SHARD_SQL = f"({NUMBER} div {SHARD_SIZE})"
POSITION_SQL = f"smallint({NUMBER} % {SHARD_SIZE})"
NUMBER_SQL = f"shard * {SHARD_SIZE} + position AS {NUMBER}"


def with_document_numbers(df: DataFrame, first_task: int, *sort_cols: str) -> DataFrame:
    """Add ``_number`` and ``_volume`` without a shuffle, giving each task its own number range.

    The ranges are offset by ``first_task``. The result must be materialized before use.
    """
    volume = expr(f"(spark_partition_id() + {first_task}L) div {_TASKS_PER_VOLUME}")
    sorted_df = df.withColumn(VOLUME, volume).sortWithinPartitions(
        *sort_cols, VOLUME, KEY
    )
    return sorted_df.withColumn(
        NUMBER, monotonically_increasing_id() + first_task * TASK_SIZE
    )


def assign_stable_numbers(documents: DataFrame) -> DataFrame:
    """Number documents outside any collection and materialize them to keep the numbers stable."""
    return materialize(with_document_numbers(documents, 0).drop(VOLUME))
