"""Base class for indexes, managing their backing tables and persisted options."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields
from typing import ClassVar, Self

from pyspark.sql import DataFrame

from vicinal.errors import NotSupported
from vicinal.schema import Field
from vicinal.sources.store import VersionedStore

# Rows per index page, the smallest unit that a lookup reads.
PAGE_ROWS = 1024


@dataclass
class Index(ABC):
    """An index on a single field. Subclasses declare their options as extra dataclass fields."""

    kind: ClassVar[str]
    # Whether the index implements ranked search via ``search(batch, scope=...)``.
    ranks: ClassVar[bool] = False
    collection_defaults: ClassVar[Mapping[str, object]] = {}
    unrecorded: ClassVar[tuple[str, ...]] = ("store", "field")

    store: VersionedStore
    field: Field

    def __post_init__(self) -> None:
        if not self.accepts(self.field):
            raise NotSupported(
                f"{self.field.data_type} fields cannot have a {self.kind} index"
            )

    @classmethod
    def create(cls, documents: DataFrame, field: Field, path: str, **options) -> Self:
        """Build a standalone index at a new path from any DataFrame with a unique ``pk``."""
        index = cls(
            VersionedStore.create(documents.sparkSession, path), field, **options
        )
        with index.store.transaction():
            index.build(documents)
        return index

    @staticmethod
    @abstractmethod
    def accepts(field: Field) -> bool:
        """Return whether this index type supports the field's data type."""

    @abstractmethod
    def update(self, added: DataFrame | None, removed: DataFrame | None = None) -> None:
        """Apply a write to the index. Called before the store tombstones the ``removed`` keys.

        Tombstoned keys are automatically filtered out of per-document tables, so only
        aggregates need adjusting.
        """

    @classmethod
    def in_collection(cls, store: VersionedStore, field: Field, **options) -> Self:
        """Instantiate the index with the defaults for an index stored alongside its documents."""
        return cls(store, field, **{**cls.collection_defaults, **options})

    @property
    def source_fields(self) -> set[str]:
        """The document fields that the index depends on."""
        return {self.field.name}

    def follow_column(self, name: str, new_name: str | None) -> None:
        """Handle the rename or drop of a column that is not in :attr:`source_fields`."""

    def build(self, documents: DataFrame) -> None:
        """Build the index from ``documents``, replacing any existing index on the field."""
        self.drop()
        self.update(documents)
        self._record()

    @property
    def is_fragmented(self) -> bool:
        """Whether the index has received writes since it was last built or compacted."""
        return any(map(self.store.is_fragmented, self._tables()))

    def compact(self, documents: DataFrame) -> None:
        """Rewrite the index as one part, using all live ``documents`` and their document numbers."""
        self.build(documents)

    def drop(self) -> None:
        self.store.forget(*self._tables())
        self.store.settings.setdefault("indexes", {}).pop(self.field.name, None)

    def size(self) -> int:
        """Return the on-disk size of the index in bytes."""
        return sum(map(self.store.size, self._tables()))

    def _table(self, suffix: str) -> str:
        return f"{self.field.name}.{suffix}"

    def _tables(self) -> list[str]:
        return [
            table for table in self.store.tables() if table.startswith(self._table(""))
        ]

    def _record(self) -> None:
        option_names = [
            option.name for option in fields(self) if option.name not in self.unrecorded
        ]
        self.store.settings["indexes"][self.field.name] = {
            "kind": self.kind,
            "field": asdict(self.field),
            "options": {name: getattr(self, name) for name in option_names},
        }
