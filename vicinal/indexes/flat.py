"""Flat index: brute-force search over packed dense vectors."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit, octet_length, struct, when
from pyspark.sql.types import BooleanType, NumericType, StringType

from vicinal.errors import InvalidArgument
from vicinal.functions.quantization import QUANTIZATIONS, pack
from vicinal.functions.vectors import squared_length
from vicinal.indexes.base import PAGE_ROWS, Index
from vicinal.indexes.lookups import SearchFilters, SearchContext
from vicinal.kernels.codecs import make_decoder
from vicinal.operators.batch import QueryBatch
from vicinal.operators.knn import get_searchable_points, rescore
from vicinal.operators.top_k import Scoring, top_k_join
from vicinal.plans.numbering import NUMBER
from vicinal.schema import INTEGER_RANGES, KEY, METRICS, Field

# A string field is stored in the index if its sampled values average less than this size.
_SHORT_TEXT_BYTES = 32
_TEXT_SAMPLE_SIZE = 1000
_FIXED_WIDTH_TYPES = (NumericType, BooleanType)


@dataclass
class VectorIndex(Index):
    """Base class for dense indexes, which store one packed vector per document.

    :param quantization: ``fp16``, ``int8`` or ``int4``. Scores are then computed from the decoded
        vectors; use :meth:`search_and_rescore` for exact scores.
    :param include: additional fields to store with the vectors for filtering.
    :param include_scalars: also store all numeric, boolean and short string fields (the default
        in a collection). A search reads only those it filters on, and they can still be dropped
        or renamed.
    """

    ranks = True
    collection_defaults = {"include_scalars": True}

    quantization: str | None = None
    include: Sequence[str] = ()
    include_scalars: bool = False
    # Maps each included field to its stored name in the index files.
    carried: Mapping[str, str] | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.field.metric not in METRICS:
            raise InvalidArgument(f"unknown metric {self.field.metric!r}")
        if self.quantization not in (None, *QUANTIZATIONS):
            raise InvalidArgument(f"unknown quantization {self.quantization!r}")

    @staticmethod
    def accepts(field: Field) -> bool:
        return field.is_dense

    @property
    def codec(self) -> str:
        return self.quantization or self.exact_codec

    @property
    def exact_codec(self) -> str:
        return "fp64" if self.field.element_type == "fp64" else "fp32"

    @property
    def source_fields(self) -> set[str]:
        return {self.field.name, *self.include}

    def follow_column(self, name: str, new_name: str | None) -> None:
        renamed = {
            new_name if col == name else col: stored
            for col, stored in self.carried.items()
        }
        self.carried = {col: stored for col, stored in renamed.items() if col}
        self._record()

    def entries(self) -> DataFrame:
        """Return one row per indexed document, with its packed ``vector``."""
        return self.store.live(self._table("entries"))

    def search(
        self, batch: QueryBatch, scope: SearchContext = SearchContext(), **options
    ) -> DataFrame:
        """Return ``(id, rank, pk, score)``, scored using only the vectors stored in the index."""
        return self._search(batch, KEY, scope, **options)

    def search_and_rescore(
        self,
        batch: QueryBatch,
        documents: DataFrame,
        refine: int | None = None,
        scope: SearchContext = SearchContext(),
        **options,
    ) -> DataFrame:
        """Retrieve ``refine * k`` candidates, then rescore them with the original vectors.

        For a collection's numbered ``documents``, only pages containing candidates are read.
        """
        refine = refine or self._usual_refine
        candidate_k = least(
            lit(batch.k).cast("long") * refine, lit(INTEGER_RANGES["int32"][1])
        )
        candidate_batch = batch.but(k=when(lit(batch.k) > 0, candidate_k))
        by_number = NUMBER in documents.columns and scope.documents is not None
        candidates = (self._numbered_hits if by_number else self.search)(
            candidate_batch, scope, **options
        )
        return rescore(candidates, documents, self.field, batch, self._ceiling())

    @property
    def _usual_refine(self) -> int:
        return 4 if self.quantization == "int4" else 2

    @abstractmethod
    def _search(self, batch: QueryBatch, key: str, scope: SearchContext) -> DataFrame:
        """Return hits, using the SQL expression ``key`` as each entry's ``pk`` and tiebreaker."""

    def _numbered_hits(
        self, batch: QueryBatch, scope: SearchContext, **options
    ) -> DataFrame:
        """Return hits identified by ``_number``, which also breaks ties so no keys are read."""
        return self._search(batch, NUMBER, scope, **options).withColumnRenamed(
            KEY, NUMBER
        )

    def _choose_fields(self, documents: DataFrame) -> DataFrame:
        """Choose the fields to include and select only the columns the index needs."""
        names = [
            *self.include,
            *(_find_small_scalar_columns(documents) if self.include_scalars else ()),
        ]
        self.carried = {name: name for name in names}
        required_cols = {KEY, NUMBER, self.field.name, *names}
        return documents.select(
            [name for name in documents.columns if name in required_cols]
        )

    def _points(self, documents: DataFrame) -> DataFrame:
        extra_cols = [NUMBER] if NUMBER in documents.columns else []
        if self.carried:
            fields = (
                F.col(name).alias(stored) for name, stored in self.carried.items()
            )
            extra_cols.append(struct(*fields).alias("fields"))
        points = get_searchable_points(documents, self.field, *extra_cols)
        if self.field.metric == "mips_l2":
            points = points.withColumn("squared_length", squared_length("vector"))
        return points

    def _ceiling(self) -> float | None:
        """Return the maximum squared norm, or None if the metric does not need it."""
        if self.field.metric != "mips_l2":
            return None
        return self.entries().agg(F.max("squared_length")).first()[0] or 0.0

    def _queries(self, batch: QueryBatch) -> DataFrame:
        queries = batch.vectors(self.field)
        max_squared_norm = self._ceiling()
        return (
            queries
            if max_squared_norm is None
            else queries.withColumn("ceiling", lit(max_squared_norm))
        )

    def _filtered(
        self, entries: DataFrame, filters: SearchFilters, **columns: str
    ) -> DataFrame:
        """Filter entries, then select the aliased ``columns`` and those the conditions compare."""
        # The prefix keeps the index's own columns from colliding with field names.
        prefixed_cols = [
            expr(column).alias(f"_own_{name}") for name, column in columns.items()
        ]
        fields = (
            F.col("fields")[stored].alias(name) for name, stored in self.carried.items()
        )
        id_cols = (name for name in (KEY, NUMBER) if name in entries.columns)
        filtered = filters.applied(entries.select(*prefixed_cols, *id_cols, *fields))
        output_cols = (F.col(f"_own_{name}").alias(name) for name in columns)
        return filtered.select(*output_cols, *filters.batch.stored_columns())


@dataclass
class FlatIndex(VectorIndex):
    """Brute-force index: exact unless quantized, and faster to scan than the source arrays."""

    kind = "flat"

    def build(self, documents: DataFrame) -> None:
        super().build(self._choose_fields(documents))

    def update(self, added: DataFrame | None, removed: DataFrame | None = None) -> None:
        if added is not None:
            packed = self._points(added).withColumn(
                "vector", pack("vector", self.codec)
            )
            self.store.append(self._table("entries"), packed, page_rows=PAGE_ROWS)

    def _search(self, batch: QueryBatch, key: str, scope: SearchContext) -> DataFrame:
        filters = SearchFilters(batch, scope)
        scoring = Scoring.of(
            self.field, filters.batch.masks(), make_decoder(self.codec)
        )
        documents = self._filtered(
            filters.pruned(self.entries()), filters, pk=key, vector="vector"
        )
        return batch.named(top_k_join(documents, self._queries(filters.batch), scoring))

    def _numbered_hits(self, batch: QueryBatch, scope: SearchContext) -> DataFrame:
        """Return hits by ``_number``, breaking ties by key so write order does not affect them."""
        hits = self._search(batch, f"struct({KEY}, {NUMBER})", scope)
        return hits.select(batch.id, f"{KEY}.{NUMBER}")


def _find_small_scalar_columns(documents: DataFrame) -> list[str]:
    fields = [field for field in documents.schema if field.name not in (KEY, NUMBER)]
    fixed_width_cols = [
        field.name for field in fields if isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    string_cols = [
        field.name for field in fields if isinstance(field.dataType, StringType)
    ]
    if not string_cols:
        return fixed_width_cols
    sizes = documents.select(*(octet_length(name).alias(name) for name in string_cols))
    sample = sizes.take(_TEXT_SAMPLE_SIZE)
    limit = _SHORT_TEXT_BYTES * len(sample)
    return fixed_width_cols + [
        name for name in string_cols if sum(row[name] or 0 for row in sample) < limit
    ]
