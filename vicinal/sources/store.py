"""Versioned Parquet tables in a single directory, with atomic multi-table commits.

Spark writes each change as new Parquet *parts*. A numbered JSON manifest then lists the parts of
every table, and readers load the latest manifest::

    commits/0000000002.json
    data/_part=<id>/_table=<name>/*.parquet
    streams/<name>/              checkpoints of the streaming queries that write here

Files are never overwritten or deleted, so an interrupted job leaves the last commit intact.
"""

from __future__ import annotations

import copy
import json
import secrets
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType, StructField, StructType

from vicinal.errors import AlreadyExists, FailedPrecondition, NotFound
from vicinal.plans.scratch import empty_frame
from vicinal.schema import KEY
from vicinal.sources.files import StorageDirectory, write_parquet

PART_COLUMN = "_part"
TABLE_COLUMN = "_table"
RETIRED = "retired"

_COMMITS_GLOB = "commits/*.json"
_MANAGED_DIRECTORIES = {"commits", "data", "streams"}
# Part ids increase monotonically; random low bits stop a retry from reusing a failed write's path.
_RANDOM_BITS = 30


class VersionedStore:
    """A snapshot of a directory's tables and ``settings``, updated through transactions."""

    def __init__(
        self, spark: SparkSession, folder: StorageDirectory, version: int, state: dict
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.version = version
        self._state = state
        self._changing = False
        self._numbering = threading.Lock()

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> VersionedStore:
        """Create a store. Nothing is written to disk until its first transaction."""
        folder = StorageDirectory(spark, path)
        if folder.exists():
            raise AlreadyExists(f"the path {folder.path} already exists")
        return cls._blank(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VersionedStore:
        folder = StorageDirectory(spark, path)
        latest_commit = folder.last_match(_COMMITS_GLOB)
        if latest_commit is None:
            raise NotFound(f"nothing is stored at {folder.path}")
        state = json.loads(folder.read_text(f"commits/{latest_commit}"))
        return cls(spark, folder, int(latest_commit.removesuffix(".json")), state)

    @classmethod
    def open_or_create(cls, spark: SparkSession, path: str) -> VersionedStore:
        """Open or create a store, tolerating files left by a job that failed before any commit."""
        folder = StorageDirectory(spark, path)
        if folder.last_match(_COMMITS_GLOB):
            return cls.open(spark, path)
        if set(folder.matches("*")) <= _MANAGED_DIRECTORIES:
            return cls._blank(spark, folder)
        raise AlreadyExists(f"the path {folder.path} holds something else")

    @classmethod
    def _blank(cls, spark: SparkSession, folder: StorageDirectory) -> VersionedStore:
        return cls(spark, folder, 0, {"counter": 0, "tables": {}, "settings": {}})

    @property
    def settings(self) -> dict:
        """Small JSON metadata values that are committed along with the tables."""
        return self._state["settings"]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically. A nested transaction joins the outer one."""
        previous_state = copy.deepcopy(self._state)
        is_outermost = not self._changing
        self._changing = True
        try:
            yield
            if is_outermost and self._state != previous_state:
                self._commit()
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._changing = not is_outermost

    def next_number(self) -> int:
        """Allocate a number greater than any used by this store's committed transactions."""
        if not self._changing:
            raise FailedPrecondition("a store can only be changed inside a transaction")
        with self._numbering:
            self._state["counter"] += 1
            return self._state["counter"]

    def declare(self, table: str, schema: StructType, purged: bool = False) -> None:
        """Register a table so it is readable before any write; see :meth:`purge` for ``purged``."""
        entry = {"schema": schema.jsonValue(), "parts": [], "purged": purged}
        with self.transaction():
            self._state["tables"].setdefault(table, entry)

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        page_rows: int | None = None,
    ) -> int:
        """Write ``rows`` as a new part of a table and return the part's id."""
        part = self._next_part()
        path = f"{self.folder.path}/{self._subfolder(table, part)}"
        write_parquet(rows, path, partition_by, page_rows)
        self._list(table, part, schema=rows.schema.jsonValue())
        return part

    def append_split(
        self,
        tables: Sequence[str],
        rows: DataFrame,
        partition_by: Sequence[str],
        page_rows: int,
    ) -> int:
        """Append each row to the table named in its ``_table`` column, in a single pass.

        No schema is recorded for these tables, so readers must supply one.
        """
        part = self._next_part()
        path = f"{self.folder.path}/data/{PART_COLUMN}={part}"
        write_parquet(rows, path, [TABLE_COLUMN, *partition_by], page_rows)
        written_folders = set(self.folder.matches(self._subfolder("*", part)))
        for table in tables:
            if self._subfolder(table, part) in written_folders:
                self._list(table, part)
        return part

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        page_rows: int | None = None,
    ) -> None:
        """Replace a table's contents with ``rows``, which may be read from the same table."""
        part = self.append(table, rows, partition_by, page_rows)
        self._state["tables"][table]["parts"] = [part]

    def forget(self, *tables: str) -> None:
        """Drop tables from the manifest. Their files remain for readers of older versions."""
        for table in tables:
            self._state["tables"].pop(table, None)

    def retire(self, keys: DataFrame, before: int | None = None) -> None:
        """Tombstone ``keys`` in parts older than ``before``, by default in all existing parts."""
        before = self._next_part() if before is None else before
        self.append(RETIRED, keys.selectExpr(f"{KEY} AS _key", f"{before}L AS _before"))

    def purge(self) -> None:
        """Drop all tombstones. The caller must first rewrite the tables it reads with :meth:`live`.

        Tables declared with ``purged=True`` are compacted automatically.
        """
        for table, entry in list(self._state["tables"].items()):
            if entry.get("purged") and self.is_fragmented(table):
                self.replace(table, self.live(table).hint("rebalance"))
        self.forget(RETIRED)

    def tables(self) -> list[str]:
        return list(self._state["tables"])

    def parts(self, table: str) -> list[int]:
        return list(self._state["tables"].get(table, {}).get("parts", ()))

    def read(
        self, table: str, schema: StructType | None = None, part: int | None = None
    ) -> DataFrame:
        """Read all rows of a table, or of one part. Columns missing from a part are null."""
        parts = [part_id for part_id in self.parts(table) if part in (None, part_id)]
        folders = [self._subfolder(table, part_id) for part_id in parts]
        return self._scan(table, schema, folders).drop(PART_COLUMN)

    def live(
        self,
        table: str,
        schema: StructType | None = None,
        partitions: list[str] | None = None,
    ) -> DataFrame:
        """Read a table that has a ``pk`` column, excluding tombstoned rows.

        Pass ``partitions``, such as ``cell=7``, to avoid listing the files of other partitions.
        """
        folders = [self._subfolder(table, part) for part in self.parts(table)]
        if partitions is not None:
            partition_folders = (
                f"{folder}/{partition}"
                for folder in folders
                for partition in partitions
            )
            folders = list(filter(self.folder.exists, partition_folders))
        rows = self._scan(table, schema, folders)
        if self.has_retired_rows(table):
            is_tombstoned = expr(f"{KEY} = _key AND {PART_COLUMN} < _before")
            rows = rows.join(self.read(RETIRED), is_tombstoned, "left_anti")
        return rows.drop(PART_COLUMN)

    def is_fragmented(self, table: str) -> bool:
        """Return whether compacting the table would merge parts or remove tombstoned rows."""
        return len(self.parts(table)) > 1 or self.has_retired_rows(table)

    def has_retired_rows(self, table: str) -> bool:
        """Return whether any tombstones were written after the table's oldest part."""
        parts = self.parts(table)
        tombstone_parts = self.parts(RETIRED)
        return bool(parts and tombstone_parts) and max(tombstone_parts) > min(parts)

    def size(self, table: str) -> int:
        """Return the table's size on disk in bytes."""
        return sum(
            self.folder.size(self._subfolder(table, part)) for part in self.parts(table)
        )

    def unused_folders(self) -> list[str]:
        """Return data directories left over from older versions or incomplete writes.

        They are safe to delete when no write is in progress and no reader holds an older version.
        """
        referenced = {
            self._subfolder(name, part)
            for name in self.tables()
            for part in self.parts(name)
        }
        existing = self.folder.matches(f"data/{PART_COLUMN}=*/{TABLE_COLUMN}=*")
        return [
            f"{self.folder.path}/{name}" for name in existing if name not in referenced
        ]

    def _scan(
        self, table: str, schema: StructType | None, folders: list[str]
    ) -> DataFrame:
        if schema is None:
            schema = StructType.fromJson(self._state["tables"][table]["schema"])
        schema = StructType([*schema, StructField(PART_COLUMN, LongType())])
        if not folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder.path}/data"
        )
        paths = (f"{self.folder.path}/{folder}" for folder in folders)
        return reader.parquet(*paths).select(schema.names)

    def _next_part(self) -> int:
        return self.next_number() << _RANDOM_BITS | secrets.randbits(_RANDOM_BITS)

    def _list(self, table: str, part: int, **metadata) -> None:
        entry = self._state["tables"].setdefault(table, {})
        entry.update(metadata, parts=[*self.parts(table), part])

    def _subfolder(self, table: str, part: int) -> str:
        return f"data/{PART_COLUMN}={part}/{TABLE_COLUMN}={table}"

    def _commit(self) -> None:
        commit_file = f"commits/{self.version + 1:010d}.json"
        if not self.folder.publish_text(commit_file, json.dumps(self._state)):
            raise FailedPrecondition(
                f"another writer changed {self.folder.path}; open it again"
            )
        self.version += 1
