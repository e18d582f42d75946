"""Apply mixed write operations that may arrive out of order.

A late write can change the outcome of later ones: an insert may make previously unmatched updates
succeed. A journal therefore stores each key's writes, which are replayed for every affected key.
If a late write precedes a column addition, that column's default is recomputed as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, lit, when

from vicinal.collection import Collection
from vicinal.errors import INVALID_ARGUMENT
from vicinal.operators import write_log
from vicinal.operators.writes import OP, OUTCOME, REASON, SEQUENCE
from vicinal.plans.joins import prepare_semi_join_keys, prune_pages_by_keys, semi_join
from vicinal.plans.scratch import materialize
from vicinal.schema import INTEGER_RANGES, KEY
from vicinal.sources.journal import AddedColumn, backfill_values

_MIN_SEQUENCE = INTEGER_RANGES["int64"][0]


class Replay:
    """Evaluate new ``writes`` to a collection together with the journal history of their keys.

    :param whole_history: also retain writes superseded by a later upsert or delete. They do not
        affect the documents, but can affect the outcome of a late write that has yet to arrive.
    """

    def __init__(
        self,
        collection: Collection,
        writes: DataFrame,
        order_by: str,
        whole_history: bool,
    ) -> None:
        schema = collection.schema
        additions = collection.journal.additions()
        prepared = _ignore_errors_before_column_added(writes, order_by, additions)
        validated = write_log.validate_writes(prepared, schema, order_by)
        self.arrived = materialize(validated.dropDuplicates([KEY, SEQUENCE]))
        min_sequence, self._highest = self.arrived.agg(
            F.min(SEQUENCE), F.max(SEQUENCE)
        ).first()
        valid_writes = self.arrived.where(col(REASON) == "")
        affected_keys = prepare_semi_join_keys(valid_writes.select(KEY))
        prior_writes = prune_pages_by_keys(
            collection.journal.writes(), valid_writes
        ).join(affected_keys, KEY, "left_semi")
        # Seed the journal with each stored document that has no history, as its oldest upsert.
        stored_docs = collection.documents_near(valid_writes).join(
            affected_keys, KEY, "left_semi"
        )
        seed_upserts = stored_docs.join(
            prior_writes.select(KEY).distinct(), KEY, "left_anti"
        ).withColumns(
            {
                SEQUENCE: lit(_MIN_SEQUENCE),
                OP: lit("upsert"),
                write_log.SETS: lit(schema.names),
                REASON: lit(""),
            }
        )
        history = materialize(
            valid_writes.unionByName(prior_writes).unionByName(seed_upserts)
        )
        writes_to_replay = (
            history if whole_history else write_log.writes_since_last_reset(history)
        )
        self._collection = collection
        self._nothing = collection.documents().limit(0)
        self._judged = materialize(
            write_log.write_outcomes(writes_to_replay, self._nothing)
        )
        for addition in additions:
            if min_sequence is not None and min_sequence <= addition.after:
                self._refill(addition, valid_writes)

    def invalid(self) -> DataFrame:
        """Return the new writes that failed validation, with their ``_outcome``."""
        return self.arrived.where(col(REASON) != "").withColumn(
            OUTCOME, lit(INVALID_ARGUMENT)
        )

    def outcomes(self) -> DataFrame:
        """Return all evaluated writes, new or journalled, with their current ``_outcome``."""
        return self._judged.where(col(SEQUENCE) > _MIN_SEQUENCE).unionByName(
            self.invalid()
        )

    def store(self, refused: DataFrame) -> int:
        """Commit the changed documents, ``refused`` writes and journal, and return the part id."""
        collection = self._collection
        states = write_log.compute_final_states(
            self._judged, self._nothing, collection.schema
        )
        changed = states.where(col(SEQUENCE) > _MIN_SEQUENCE)
        with collection.store.transaction():
            part = collection.set_states(changed, refused)
            collection.journal.append(self._judged, self._highest)
        return part

    def _refill(self, addition: AddedColumn, new_writes: DataFrame) -> None:
        """Recompute a column's default for keys with a new write that precedes its addition."""
        precedes_addition = col(SEQUENCE) <= addition.after
        prior_writes = semi_join(
            self._judged.where(precedes_addition),
            new_writes.where(precedes_addition).select(KEY),
        )
        states = write_log.compute_final_states(
            prior_writes, self._nothing, self._collection.schema
        )
        written_docs = states.where(
            col(write_log.PRESENT) & (col(SEQUENCE) > _MIN_SEQUENCE)
        )
        defaults = materialize(addition.values(written_docs))
        self._judged = materialize(
            backfill_values(self._judged, defaults, addition.after)
        )


def _ignore_errors_before_column_added(
    writes: DataFrame, order_by: str, additions: list[AddedColumn]
) -> DataFrame:
    """Set a valid placeholder in writes that predate a column; its default is backfilled later."""
    for added_after, column, _ in additions:
        name = column.name
        if name not in writes.columns:
            remaining_fields = array_remove("set_fields", name)
            writes = writes.withColumns(
                {name: lit(None), "set_fields": remaining_fields}
            )
        placeholder = "0" if dict(writes.dtypes)[name] == "string" else 0
        placeholder_expr = when(col(order_by) <= added_after, placeholder)
        writes = writes.withColumn(name, placeholder_expr.otherwise(col(name)))
    return writes
