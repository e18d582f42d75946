"""Exactly-once delivery of a stream into a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vicinal.plans.scratch import materialize
from vicinal.sources.store import VersionedStore


def start_transactional_sink(
    stream: DataFrame,
    store: VersionedStore,
    name: str,
    process_batch: Callable[[DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` on each micro-batch in one ``store`` transaction.

    The batch ID is committed with the batch's changes, so a batch that Spark redelivers after a
    failure is skipped. The checkpoint is kept in the store's directory under ``name``, and a
    restarted query resumes from it.

    :param trigger_interval: a processing-time interval such as ``"1 minute"``; by default the
        query processes all available data and then stops.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even a skipped batch, because evaluating it commits the streaming state.
        materialized_df = materialize(batch_df)
        if batch_id <= store.settings.get("streams", {}).get(name, -1):
            return
        with store.transaction():
            process_batch(materialized_df)
            store.settings.setdefault("streams", {})[name] = batch_id

    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.option(
            "checkpointLocation", f"{store.folder.path}/streams/{name}"
        )
        .trigger(**trigger_options)
        .foreachBatch(commit_batch)
        .start()
    )
