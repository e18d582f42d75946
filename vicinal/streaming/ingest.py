"""Streaming ingestion. Late rows are never dropped: ordering uses row values, not arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vicinal.collection import Collection
from vicinal.operators.validation import validate_rows, rejection_reason
from vicinal.replay import Replay
from vicinal.schema import Schema
from vicinal.sources.store import VersionedStore
from vicinal.streaming.sink import start_transactional_sink

HOURLY_COUNTS_TABLE = "hourly_counts"

_HOURLY_COUNTS_SCHEMA = "hour_start timestamp, success_count bigint, error_count bigint"


def stream_upserts(
    stream: DataFrame,
    collection: Collection,
    order_by: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each key's latest valid row, by ``order_by``, into a collection and its indexes."""

    def upsert_batch(batch_df: DataFrame) -> None:
        collection.upsert(batch_df, order_by, keep_newer=True)

    return start_transactional_sink(
        stream, collection.store, "upserts", upsert_batch, trigger_interval
    )


def stream_writes(
    stream: DataFrame,
    collection: Collection,
    order_by: str,
    trigger_interval: str | None = None,
    name: str = "writes",
) -> StreamingQuery:
    """Apply mixed write operations to a collection as if they had arrived in ``order_by`` order.

    This requires a journal of each key's writes since its last upsert or delete. Streams with
    different ``name`` values track progress separately but share the journal, even across schema
    changes.
    """

    def apply_writes(batch_df: DataFrame) -> None:
        replay = Replay(collection, batch_df, order_by, whole_history=False)
        replay.store(refused=replay.invalid())

    return start_transactional_sink(
        stream, collection.store, name, apply_writes, trigger_interval
    )


def stream_hourly_counts(
    stream: DataFrame,
    schema: Schema,
    id_col: str,
    time_col: str,
    store: VersionedStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the table ``hourly_counts (hour_start, success_count, error_count)`` in ``store``.

    Rows are deduplicated on ``id_col`` and counted in the UTC hour of ``time_col``, however late
    they arrive. That rules out a watermark, so the state grows by one ID per row; use the RocksDB
    state store.
    """
    validated_df = validate_rows(stream, schema)
    status_df = validated_df.select(
        id_col, time_col, (rejection_reason(validated_df) == "").alias("sound")
    )
    store.declare(HOURLY_COUNTS_TABLE, StructType.fromDDL(_HOURLY_COUNTS_SCHEMA))

    def update_counts(batch_df: DataFrame) -> None:
        hour_start = window(time_col, "1 hour").start
        is_valid = col("sound").cast("long")
        counts_df = store.read(HOURLY_COUNTS_TABLE).union(
            batch_df.select(hour_start, is_valid, 1 - is_valid)
        )
        sum_exprs = (
            F.sum(col_name).alias(col_name)
            for col_name in ("success_count", "error_count")
        )
        store.replace(
            HOURLY_COUNTS_TABLE, counts_df.groupBy("hour_start").agg(*sum_exprs)
        )

    return start_transactional_sink(
        status_df.dropDuplicates([id_col]),
        store,
        HOURLY_COUNTS_TABLE,
        update_counts,
        trigger_interval,
    )
