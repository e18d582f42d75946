"""Jobs that migrate the article schema while writes continue to arrive.

Producers are unaware of the migration and keep sending ``release_year`` under its old name.
Rerunning a job with the same ``out_dir`` resumes it from wherever it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vicinal.collection import Collection
from vicinal.errors import NotFound
from vicinal.jobs.maintenance import open_or_create_article_collection
from vicinal.jobs.tables import ARTICLE, read_table, stream_table
from vicinal.loading import migrate, resume_log, count_completed_steps
from vicinal.operators.write_log import with_renamed_fields
from vicinal.plans.scratch import resolve_output_dir
from vicinal.schema import KEY
from vicinal.streaming.ingest import stream_writes

CHANGE = "release_year"
CHANGED_AT = "timestamp'2026-03-08 00:00:00 UTC'"
BEFORE_CHANGE = ARTICLE.select("title", "pub_year", "view_count", "content_vec")
NEW_NAMES = {"pub_year": "release_year"}

_RENAME_AND_RECOUNT = (
    lambda collection: collection.rename_column("pub_year", "release_year"),
    lambda collection: collection.drop_column("view_count"),
    lambda collection: collection.add_column("view_count", "int64", default="0"),
)


def write_log_schema_change(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the writes issued before a schema migration, run it, then apply the remaining writes.

    The migration copies ``pub_year`` to ``first_year``, renames ``pub_year`` to ``release_year``
    and resets the view counts. Post-migration writes are applied after all pre-migration writes,
    regardless of their sequence numbers.

    :return: ``(pk, title, release_year, first_year, view_count, content_vec)``.
    """
    collection = _open_or_create_articles(spark, data_dir, out_dir)
    log = read_table(spark, data_dir, "write_log")
    if not count_completed_steps(collection, CHANGE):
        resume_log(collection, log.where(f"issued_at < {CHANGED_AT}"), "seq")
    initial_steps = (
        lambda target: target.journal.settle(),
        lambda target: target.add_column("first_year", "int32", default="pub_year"),
    )
    migrate(collection, CHANGE, initial_steps + _RENAME_AND_RECOUNT)
    resume_log(collection.reopen(), with_renamed_fields(log, NEW_NAMES), "seq")
    output_cols = "title", "release_year", "first_year", "view_count", "content_vec"
    return collection.reopen().documents().select(KEY, *output_cols)


def stream_schema_change(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rename ``pub_year`` and reset the view counts while ingesting a stream of writes.

    The migration is ordered after the highest sequence number that arrived before it. Writes with
    lower sequence numbers are still ordered before the migration, however late they arrive.

    :return: ``(pk, title, release_year, view_count, content_vec)``.
    """
    collection = _open_or_create_articles(spark, data_dir, out_dir)
    writes = stream_table(spark, data_dir, "write_log")
    writes_before, writes_after = (
        writes.where(f"arrived_at {op} {CHANGED_AT}") for op in ("<", ">=")
    )

    def ingest(name: str, stream: DataFrame) -> None:
        current = collection.reopen()
        renamed = with_renamed_fields(
            stream, NEW_NAMES if count_completed_steps(current, CHANGE) else {}
        )
        stream_writes(renamed, current, "seq", name=name).awaitTermination()

    ingest("before_change", writes_before)
    migrate(collection.reopen(), CHANGE, _RENAME_AND_RECOUNT)
    ingest("after_change", writes_after)
    output_cols = "title", "release_year", "view_count", "content_vec"
    return collection.reopen().documents().select(KEY, *output_cols)


def _open_or_create_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Collection:
    """Open the collection at its current migration step, or create it from the articles table."""
    path = resolve_output_dir(spark, out_dir)
    try:
        return Collection.open(spark, path)
    except NotFound:
        return open_or_create_article_collection(spark, data_dir, path, BEFORE_CHANGE)
