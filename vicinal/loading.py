"""Resumable loads that commit their progress in the same transaction as their data.

Progress is a ledger of ingested rows rather than an offset, so rows may arrive out of order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnull,
    lit,
    max_by,
    try_element_at,
    zeroifnull,
)

from vicinal.collection import Collection, WriteReport
from vicinal.errors import OK
from vicinal.operators.batch import QueryBatch
from vicinal.operators.write_log import count_outcomes
from vicinal.operators.writes import OP, OUTCOME, SEQUENCE
from vicinal.plans.concurrency import run_concurrently
from vicinal.plans.scratch import materialize, stored
from vicinal.plans.sizing import MEBIBYTE, spread
from vicinal.replay import Replay
from vicinal.schema import KEY, Schema
from vicinal.sources.json_lines import UNKNOWN_COLLECTION, parse_documents

INSERTED, APPLIED = "inserted", "applied"


def load_and_search(
    source: DataFrame,
    queries: QueryBatch,
    path: str,
    schema: Schema,
    field: str,
    order_by: str,
) -> DataFrame:
    """Load ``source`` into a new collection, build an IVF index on ``field``, and search it."""
    collection = Collection.create(source.sparkSession, path, schema)
    collection.insert(source, order_by)
    collection.create_index(field, "ivf")
    collection.optimize()
    return collection.reopen().search(field, queries)


def resume_insert(
    collection: Collection,
    source: DataFrame,
    order_by: str,
    batch_by: str,
    until: int | None = None,
) -> None:
    """Insert the rows of ``source`` that are not loaded yet, up to position ``until`` if given.

    ``order_by`` uniquely identifies a row. On a key conflict, a late-arriving row replaces a
    stored row with a higher ``order_by``. See :func:`get_batch_counts` for the results.
    """
    store = collection.store
    eligible = source if until is None else source.where(col(order_by) <= until)
    pending = _get_pending_rows(collection, INSERTED, eligible, order_by)
    if pending is None:
        return
    with store.transaction():
        report = collection.insert(pending, order_by, keep_earlier=True)
        rows = pending.select(col(order_by).cast("long").alias(SEQUENCE), batch_by)
        written = report.written().select(SEQUENCE, lit(1).alias("success_count"))
        row_status = rows.dropDuplicates([SEQUENCE]).join(written, SEQUENCE, "left")
        entries = row_status.withColumns(
            {
                "success_count": zeroifnull("success_count"),
                "error_count": isnull("success_count").cast("int"),
            }
        )
        if store.parts(INSERTED):
            existing_entries = _read_ledger_since(
                collection, INSERTED, pending, order_by
            )
            superseded = existing_entries.join(report.refused(), SEQUENCE, "left_semi")
            entries = entries.union(
                superseded.select(SEQUENCE, batch_by, lit(-1), lit(1))
            )
        store.append(INSERTED, entries)


def get_batch_counts(collection: Collection) -> DataFrame:
    """Return success and error counts per batch, across all runs of :func:`resume_insert`."""
    ledger = collection.store.read(INSERTED)
    _, batch_col, *count_cols = ledger.columns
    return ledger.groupBy(batch_col).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def resume_log(
    collection: Collection, log: DataFrame, order_by: str
) -> WriteReport | None:
    """Apply the pending writes of a growing log; return None if there are none.

    The final state is the same as if all writes had arrived in order. The report covers only the
    new writes; see :func:`get_log_outcomes` for outcomes revised by late-arriving writes.
    """
    pending = _get_pending_rows(collection, APPLIED, log, order_by)
    if pending is None:
        return None
    with collection.store.transaction():
        replay = Replay(collection, pending, order_by, whole_history=True)
        outcomes = new_outcomes = replay.outcomes()
        if collection.store.parts(APPLIED):
            new_outcomes = outcomes.join(replay.arrived, SEQUENCE, "left_semi")
        part = replay.store(new_outcomes.where(col(OUTCOME) != OK))
        run_id = lit(part).cast("long").alias("_run")
        collection.store.append(
            APPLIED, outcomes.select(SEQUENCE, OP, KEY, OUTCOME, run_id)
        )
        return collection.report(count_outcomes(new_outcomes), part)


def get_log_outcomes(collection: Collection) -> DataFrame:
    """Return the latest ``(_sequence, _op, pk, _outcome)`` of each :func:`resume_log` write."""
    by_write = collection.store.read(APPLIED).groupBy(SEQUENCE, OP, KEY)
    return by_write.agg(max_by(OUTCOME, "_run").alias(OUTCOME))


def migrate(
    collection: Collection, name: str, steps: Sequence[Callable[[Collection], object]]
) -> None:
    """Run the pending ``steps`` of a named migration, such as a schema change.

    Each step is committed atomically with the count of completed steps.
    """
    for index in range(count_completed_steps(collection, name), len(steps)):
        with collection.store.transaction():
            steps[index](collection)
            collection.store.settings.setdefault("migrations", {})[name] = index + 1


def count_completed_steps(collection: Collection, name: str) -> int:
    """Return the number of steps that :func:`migrate` has committed for a migration."""
    return collection.store.settings.get("migrations", {}).get(name, 0)


def import_json_lines(
    lines: DataFrame, collections: Mapping[str, Collection], staging_path: str
) -> dict[str, WriteReport]:
    """Insert ``lines (line_id, collection_name, json_text)`` into their target collections.

    A single pass partitions the lines by collection under ``staging_path``, which must be unused,
    so each import reads only its own partition. Lines for unknown collections remain in the
    ``target=unknown_collection`` partition.
    """
    spark = lines.sparkSession
    targets = {name: f"collection_{index}" for index, name in enumerate(collections)}
    target_map = create_map(*(lit(text) for pair in targets.items() for text in pair))
    target = try_element_at(
        target_map.cast("map<string, string>"), col("collection_name")
    )
    routed = lines.withColumn("target", coalesce(target, lit(UNKNOWN_COLLECTION)))
    staged = stored(routed, staging_path, partition_by=["target"])

    def load_collection(name: str) -> WriteReport:
        partition = staged.where(col("target") == targets[name])
        json_lines = spread(
            partition.selectExpr("line_id AS _line", "json_text"), 4 * MEBIBYTE
        )
        documents = parse_documents(json_lines, "json_text", collections[name].schema)
        return collections[name].insert(materialize(documents), "_line")

    return dict(zip(collections, run_concurrently(spark, load_collection, collections)))


def _get_pending_rows(
    collection: Collection, ledger: str, df: DataFrame, order_by: str
) -> DataFrame | None:
    """Return the rows missing from the ledger, or None if it exists and contains them all."""
    if not collection.store.parts(ledger):
        return df
    processed = (
        _read_ledger_since(collection, ledger, df, order_by)
        .select(SEQUENCE)
        .toDF(order_by)
    )
    pending = materialize(df.join(processed, order_by, "left_anti"))
    return None if pending.isEmpty() else pending


def _read_ledger_since(
    collection: Collection, ledger: str, df: DataFrame, order_by: str
) -> DataFrame:
    """Read the ledger from the lowest sequence in ``df`` on, so the scan skips older entries."""
    min_sequence = df.agg(F.min(col(order_by).cast("long"))).first()[0]
    return collection.store.read(ledger).where(col(SEQUENCE) >= lit(min_sequence))
