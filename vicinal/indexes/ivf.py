"""IVF index: vectors are clustered by nearest centroid, and searches probe the nearest cells.

The index has these tables: ``entries`` (vectors by cell), ``centres`` (centroids), ``changes``
(cell size deltas), ``summaries`` (per-cell statistics of the included fields) and ``places``
(document number to cell).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit

from vicinal.errors import InvalidArgument
from vicinal.functions.quantization import pack
from vicinal.indexes.base import PAGE_ROWS
from vicinal.indexes.flat import VectorIndex
from vicinal.indexes.lookups import SearchFilters, SearchContext
from vicinal.kernels.codecs import BITS, Decoder, make_decoder
from vicinal.operators import cell_summaries, cell_walk, probing, training
from vicinal.operators.batch import QueryBatch
from vicinal.operators.cell_summaries import SelectivityContext
from vicinal.operators.centre_table import CentreTable, learn_centre_table
from vicinal.operators.centres import (
    BroadcastCentres,
    Centres,
    LearnedCentres,
    apply_member_deltas,
)
from vicinal.operators.counting import count_matches_by_label
from vicinal.operators.top_k import Scoring, top_k_join
from vicinal.plans.concurrency import together
from vicinal.plans.joins import (
    collect_distinct_if_few,
    in_list_sql,
    lookup_join,
    semi_join,
)
from vicinal.plans.numbering import NUMBER, TASK_SIZE
from vicinal.plans.scratch import materialize
from vicinal.plans.seeking import page_rows_for, seek_values
from vicinal.plans.sizing import MEBIBYTE, SEEK_BYTES, spread, spread_for_reuse
from vicinal.schema import KEY

# Cells smaller than this share files, sorted by cell, instead of getting a partition each.
_TARGET_PARTITION_BYTES = 8 * MEBIBYTE
# Read up to this many probed partitions by path; beyond that, rely on partition pruning.
_MAX_LISTED_PARTITIONS = 1024
# Below this many ``seekBytes`` ranges, reading them is faster than an extra job to skip them.
_MIN_RANGES = 256


@dataclass
class IvfIndex(VectorIndex):
    """An inverted file index (Jégou et al., 2011). When quantized, it stores encoded residuals.

    :param cells: number of centroids to train; defaults to the square root of the vector count.
        Fewer are trained only if there are not enough distinct vectors.
    :param iterations: number of k-means passes over all vectors.
    :param recall: target fraction of true neighbours to find. The build measures how many probes
        this requires on the data and records the result in ``calibration``.
    :param least_rows: keep probing until a query has scanned this many rows, and at least ``k``.
    :param retrain_after: compaction retrains the centroids once the added and removed vectors
        exceed this fraction of the vector count at training time.
    :param centres: use these centroids instead of training. They stay fixed, even on a rebuild.
    :param probes: probe exactly this many cells, regardless of recall. Required with ``centres``.
    :param folder_per_cell: whether to partition by cell; by default only large trained cells get
        their own partition.
    :param centre_table: keep the centroids distributed even if they are small enough to broadcast.
    :param keep_vectors: store the original vectors alongside their codes. If rescoring a batch
        would read about as much as the codes save, it is answered from the originals in one scan.
    """

    kind = "ivf"
    unrecorded = (*VectorIndex.unrecorded, "centres")

    cells: int | None = None
    iterations: int = training.DEFAULT_ITERATIONS
    recall: float = 0.99
    least_rows: int = 0
    retrain_after: float = 0.5
    centres: Centres | None = None
    probes: int | None = None
    folder_per_cell: bool | None = None
    centre_table: bool = False
    keep_vectors: bool = False
    calibration: dict[str, int] | None = None
    reach: int | None = None
    fixed_centres: bool = False
    partitioned: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        self.fixed_centres |= self.centres is not None
        if self.fixed_centres and self.probes is None:
            raise InvalidArgument(
                "an index with given centres needs a number of probes"
            )
        if not 0 < self.recall <= 1:
            raise InvalidArgument("recall must be above 0 and at most 1")
        if self.cells is not None and self.cells < 1:
            raise InvalidArgument("an index needs at least one cell")

    def build(self, documents: DataFrame) -> None:
        if self.fixed_centres:
            self._build_around_given_centres(self._choose_fields(documents))
        else:
            self._train_and_build(self._choose_fields(documents))

    def update(self, added: DataFrame | None, removed: DataFrame | None = None) -> None:
        if removed is not None:
            self._append_changes(semi_join(self.entries(), removed), -1)
        if added is not None:
            new_entries = self._append(
                self.stored_centres().assign(self._points(added))
            )
            together(
                self.store.spark,
                lambda: self._describe(new_entries),
                lambda: self._append_changes(new_entries, 1),
            )

    def compact(self, documents: DataFrame) -> None:
        """Rewrite the entries in their current cells, or rebuild if too many vectors changed."""
        changes = self._table("changes")
        if self.store.parts(changes):
            sums = (F.sum(name).alias(name) for name in ("members", "turnover"))
            self.store.replace(
                changes, self.store.read(changes).groupBy("cell").agg(*sums)
            )
            turnover = self.store.read(changes).agg(F.sum("turnover")).first()[0] or 0
            if turnover > self.retrain_after * self.stored_centres().total_members:
                self.build(documents)
                return
        assignments = self.entries().select(KEY, "cell", "distance")
        self.store.forget(*map(self._table, ("entries", "summaries", "places")))
        points = self._points(self._choose_fields(documents))
        self._describe(self._append(points.join(assignments, KEY)))
        self._record()

    def stored_centres(self) -> Centres:
        if self.centres is None:
            centres_df = self.store.read(self._table("centres"))
            if self.fixed_centres:
                self.centres = Centres.of(centres_df, self.field)
            elif self.reach:
                self.centres = CentreTable(
                    centres_df, self._broadcast_centres("guides"), self.reach
                )
            else:
                self.centres = self._broadcast_centres("centres")
        return self.centres

    def current_centres(self) -> LearnedCentres:
        """Return the trained centroids with up-to-date cell sizes, without scanning any cell."""
        centres = self.stored_centres()
        changes = self._table("changes")
        return (
            centres.adjusted(self.store.read(changes))
            if self.store.parts(changes)
            else centres
        )

    def scanned_share(
        self, batch: QueryBatch, scope: SearchContext = SearchContext()
    ) -> float | None:
        """Return the fraction of all query-vector pairs that fall in the query's probed cells."""
        routed = self._routed(self._filters(batch, scope), self.probes)
        probed_cells = routed.select("query_id", explode("groups").alias("cell"))
        cell_sizes = materialize(self._cells().select("cell", "members"))
        scanned_pairs = (
            lookup_join(probed_cells, cell_sizes, "cell", "query_id")
            .agg(F.sum("members"))
            .first()[0]
        )
        total_pairs = (
            batch.vectors(self.field).count() * self.current_centres().total_members
        )
        return (scanned_pairs or 0) / total_pairs if total_pairs else None

    # Searching

    def search_and_rescore(
        self,
        batch: QueryBatch,
        documents: DataFrame,
        refine: int | None = None,
        scope: SearchContext = SearchContext(),
        **options,
    ) -> DataFrame:
        if (
            self.quantization
            and self.keep_vectors
            and not self._codes_pay(batch, refine)
        ):
            return self._search(batch, KEY, scope, by_originals=True, **options)
        return super().search_and_rescore(batch, documents, refine, scope, **options)

    def _codes_pay(self, batch: QueryBatch, refine: int | None) -> bool:
        """Return whether scanning codes and rescoring reads much less than scanning originals."""
        if self.fixed_centres:
            return True
        centres = self.stored_centres()
        queries = batch.rows()
        probes = (
            lit(self.probes)
            if self.probes
            else probing.num_probes_for_k(self.calibration)
        )
        total_probes, total_k = (
            total or 0 for total in queries.agg(F.sum(probes), F.sum("k")).first()
        )
        num_rows = max(1, centres.total_members)
        num_candidates = total_k * (refine or self._usual_refine)
        # Assume probes and candidates are randomly distributed over cells and pages, respectively.
        probed_fraction = -math.expm1(-total_probes / len(centres))
        fetched_fraction = -math.expm1(
            -num_candidates * page_rows_for(self.field.dims) / num_rows
        )
        saved_fraction = (
            probed_fraction * (1 - BITS[self.codec] / BITS[self.exact_codec])
            - fetched_fraction
        )
        return (
            saved_fraction * num_rows * self.field.dims * BITS[self.exact_codec] / 8
            > self._least_saving()
        )

    def _least_saving(self) -> int:
        return _MIN_RANGES * SEEK_BYTES.of(self.store.spark)

    def _search(
        self,
        batch: QueryBatch,
        key: str,
        scope: SearchContext,
        probes: int | None = None,
        by_originals: bool = False,
    ) -> DataFrame:
        filters = self._filters(batch, scope)
        queries = self._routed(filters, probes or self.probes)
        entries_table = self._table("entries")
        if (
            self.partitioned
            or filters
            or self.store.size(entries_table) > self._least_saving()
        ):
            queries = materialize(queries)
            entries = self._probed_entries(queries)
        else:
            entries = self.entries()
        vector_col = "original" if by_originals else "vector"
        decoder = make_decoder(self.exact_codec)
        documents = self._filtered(
            entries, filters, cell="cell", pk=key, vector=vector_col
        )
        if not by_originals:
            documents, decoder = self._restorable(documents)
        scoring = Scoring.of(self.field, filters.batch.masks(), decoder)
        grouped = documents.withColumnRenamed("cell", "group")
        return batch.named(top_k_join(grouped, queries, scoring))

    def _filters(self, batch: QueryBatch, scope: SearchContext) -> SearchFilters:
        return SearchFilters(*scope.spelled_out(batch.without_groups(), self.carried))

    def _probed_entries(self, queries: DataFrame) -> DataFrame:
        """Read only the entries of cells listed in any query's ``groups``."""
        probed_cells = queries.select(explode("groups").alias("cell"))
        cells = collect_distinct_if_few(probed_cells)
        if cells is None:
            return lookup_join(
                self.entries(), materialize(probed_cells.distinct()), "cell", KEY
            )
        if self.partitioned and len(cells) <= _MAX_LISTED_PARTITIONS:
            partitions = [f"cell={cell}" for cell in cells]
            return self.store.live(self._table("entries"), partitions=partitions)
        return seek_values(self.entries(), "cell", cells).where(
            in_list_sql("cell", cells)
        )

    def _restorable(self, entries: DataFrame) -> tuple[DataFrame, Decoder]:
        """Return rows with a ``cell`` and packed ``vector``, and the decoder for tasks to use."""
        if self.quantization:
            return self.stored_centres().restoring(entries, self.codec)
        return entries, make_decoder(self.codec)

    def _routed(self, filters: SearchFilters, probes: int | None) -> DataFrame:
        """Return the queries with a ``groups`` column listing the cells to probe."""
        queries = self._queries(filters.batch)
        if probes:
            return self.stored_centres().route(queries, probes)
        centres = self.current_centres()
        if isinstance(centres, BroadcastCentres) and not filters:
            return probing.route_by_recall(
                queries, centres, self.calibration, 1, self.least_rows
            )
        mean_size = max(1.0, centres.total_members / len(centres))
        # Cap cell sizes so a cell skewed by duplicates cannot exhaust a query's row budget.
        size_cap = math.ceil(2 * mean_size)
        cells = self._cells().selectExpr(
            "cell", "centre", f"least(members, {size_cap}) AS members"
        )
        # A filtered query must scan as many matching rows as an unfiltered query scans in total.
        min_probes = probing.num_probes_for_k(self.calibration)
        rows_per_probe = mean_size if filters else 0.0
        min_rows = greatest("k", lit(self.least_rows), min_probes * rows_per_probe)
        selectivity = SelectivityContext(
            queries.withColumns({"least": min_probes, "enough": min_rows}), cells
        )
        if not filters:
            return cell_walk.route(selectivity, centres.metric, self.field.dims)

        def count_matches(routed_queries: DataFrame) -> DataFrame:
            masks = filters.batch.masks()
            entries = self._probed_entries(routed_queries)
            filter_values = self._filtered(entries, filters, label="cell", group="cell")
            counts = count_matches_by_label(
                filter_values,
                routed_queries.select("query_id", "groups", *masks),
                masks,
            )
            rows_expr = f"least(match_count, {size_cap}) AS rows"
            return counts.selectExpr("query_id", "label AS cell", rows_expr)

        with_estimators = self._judged(selectivity, filters, centres)
        routed = cell_walk.route_filtered_queries(
            with_estimators, centres.metric, self.field.dims, count_matches
        )
        return routed.select(*queries.columns, "groups")

    def _judged(
        self,
        selectivity: SelectivityContext,
        filters: SearchFilters,
        centres: LearnedCentres,
    ) -> SelectivityContext:
        """Add a selectivity estimator for each condition covered by value sets or summaries."""
        summaries = self._table("summaries")
        places = self._table("places")
        for name, condition in filters.batch.named_conditions():
            if name in filters.sets:
                size_args = filters.sets[name], centres.total_members
                # A set with more documents than there are cells would span nearly every cell.
                location_args = self.store.read(places), len(centres)
                selectivity = cell_summaries.add_value_set_estimator(
                    selectivity, name, condition, *size_args, *location_args
                )
            elif condition.field in self.carried and self.store.parts(summaries):
                summary_args = self.store.read(summaries), self.carried[condition.field]
                selectivity = cell_summaries.add_histogram_estimator(
                    selectivity, name, condition, *summary_args
                )
        return selectivity

    def _cells(self) -> DataFrame:
        cells = self.store.read(self._table("centres"))
        changes = self._table("changes")
        return (
            apply_member_deltas(cells, self.store.read(changes))
            if self.store.parts(changes)
            else cells
        )

    def _broadcast_centres(self, table_name: str) -> BroadcastCentres:
        # Safe to collect to the driver: training bounds the size of this table.
        table = self.store.read(self._table(table_name)).toArrow().sort_by("cell")
        return BroadcastCentres(
            self.store.spark, table, training.clustering_metric(self.field), True
        )

    # Writing

    def _build_around_given_centres(self, documents: DataFrame) -> None:
        self.centres, self.partitioned = self.stored_centres(), bool(
            self.folder_per_cell
        )
        super().build(spread(documents, MEBIBYTE))
        self._store_centres("centres", self.centres)

    def _train_and_build(self, documents: DataFrame) -> None:
        spark = self.store.spark
        points = self._points(spread_for_reuse(documents))
        num_rows, num_distinct = training.PointCounts.of(points)
        num_cells = self.cells or max(1, math.isqrt(num_distinct))
        distributed = self.centre_table or num_cells > training.max_broadcast_cells(
            spark, self.field
        )
        train_fn = learn_centre_table if distributed else training.learn_centres
        trained = train_fn(points, self.field, num_cells, num_distinct, self.iterations)
        self.centres, self.reach = trained.centres, (
            trained.centres.reach if distributed else None
        )
        has_large_cells = (
            4 * self.field.dims * num_rows / len(trained.centres)
            >= _TARGET_PARTITION_BYTES
        )
        self.partitioned = (
            has_large_cells if self.folder_per_cell is None else self.folder_per_cell
        )
        self.drop()
        entries = self._append(trained.centres.assign(points))
        decodable_entries, decoder = self._restorable(entries)

        def calibrate() -> None:
            scoring = probing.leave_one_out_scoring(trained, self.field, decoder)
            self.calibration = probing.calibrate_probes(
                decodable_entries, trained, self.recall, scoring
            )

        def write_cell_metadata() -> None:
            self._describe(entries)
            self._store_centres("centres", self._counted(trained.centres, entries))
            if distributed:
                self._store_centres("guides", trained.centres.guides)

        together(spark, calibrate, write_cell_metadata)
        self.centres = None
        self._record()

    def _counted(self, centres: LearnedCentres, entries: DataFrame) -> LearnedCentres:
        """Return the centroids with cell sizes, reusing the summaries' row counts if available."""
        if self.store.parts(summaries := self._table("summaries")):
            return centres.counted(self.store.read(summaries), col("rows"))
        return centres.counted(entries)

    def _store_centres(self, table_name: str, centres: Centres) -> None:
        self.store.append(self._table(table_name), centres.frame().hint("rebalance"))

    def _append(self, points: DataFrame) -> DataFrame:
        """Pack and append points assigned to a ``cell``, and return them read back from storage."""
        if self.quantization and self.keep_vectors:
            points = points.withColumn("original", pack("vector", self.exact_codec))
        if self.quantization:
            packed = self.stored_centres().with_residuals(
                points, self.field.metric, self.codec
            )
        else:
            packed = points.withColumn("vector", pack("vector", self.codec))
        # Rebalancing splits oversized cells.
        by_cell = packed.hint("rebalance", "cell").sortWithinPartitions("cell")
        table = self._table("entries")
        partition_cols = ["cell"] if self.partitioned else []
        return self.store.read(
            table, part=self.store.append(table, by_cell, partition_cols, PAGE_ROWS)
        )

    def _describe(self, entries: DataFrame) -> None:
        """Write the summaries and number-to-cell mapping that filtered searches use to pick cells."""
        if self.fixed_centres:
            return
        if (summaries := cell_summaries.build_cell_summaries(entries)) is not None:
            self.store.append(self._table("summaries"), summaries)
        if NUMBER in entries.columns:
            # Each task's numbers already form a range; a global sort would need a sampling scan.
            with_task = entries.selectExpr(
                NUMBER, "cell", f"{NUMBER} div {TASK_SIZE} AS task"
            )
            assignments = (
                with_task.hint("rebalance", "task")
                .drop("task")
                .sortWithinPartitions(NUMBER)
            )
            self.store.append(self._table("places"), assignments, page_rows=PAGE_ROWS)

    def _append_changes(self, entries: DataFrame, sign: int) -> None:
        if not self.fixed_centres:
            counts = map(
                expr, (f"{sign} * count(*) AS members", "count(*) AS turnover")
            )
            self.store.append(
                self._table("changes"), entries.groupBy("cell").agg(*counts)
            )
