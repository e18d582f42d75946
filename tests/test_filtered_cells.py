"""Tests that filtered IVF searches maintain recall and scan only the cells they probe."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import (
    generate_clustered_vectors,
    key_of,
    make_query_df,
    check_hits_and_get_recall,
    compute_exact_distances,
    to_sorted_tuples,
    make_vector_df,
)
from vicinal import (
    Collection,
    QueryBatch,
    Schema,
    array_field,
    scalar_field,
    text_field,
    vector_field,
)
from vicinal.indexes import IvfIndex
from vicinal.kernels.summaries import (
    NUM_BINS,
    build_histograms,
    rows_among,
    rows_reaching,
)
from vicinal.operators.conditions import at_most, has_all_terms

COUNT, CELLS = 20_000, 200
ROW_NUMBERS = np.arange(COUNT)
STORED = generate_clustered_vectors(COUNT, 16, seed=1, clusters=100)
ASKED = generate_clustered_vectors(3, 16, seed=2, clusters=100)
DISTANCES = compute_exact_distances("cosine", ASKED, STORED)
# The 2% of vectors farthest from the first query, so its nearest cells contain none of them.
FAR_MASK = DISTANCES[0] > np.quantile(DISTANCES[0], 0.98)
SCHEMA = Schema(
    [
        vector_field("vec", 16),
        scalar_field("year", "int64"),
        scalar_field("side", "string"),
        array_field("tags", "string", indexed=True),
        text_field("body"),
        array_field("sections", "int64"),
    ]
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    tokens = [[f"half{n % 2}", f"rare{n % 4000}"] for n in ROW_NUMBERS]
    documents_df = make_vector_df(
        spark,
        STORED,
        year=ROW_NUMBERS,
        side=np.where(FAR_MASK, "far", "near"),
        tags=tokens,
        body=list(map(" ".join, tokens)),
        sections=[[n % 3] for n in ROW_NUMBERS],
    )
    path = str(tmp_path_factory.mktemp("cells") / "stored")
    collection = Collection.create(spark, path, SCHEMA, documents_df)
    collection.create_index("vec", cells=CELLS, quantization="int8")
    return path


@pytest.fixture
def opened(monkeypatch) -> set[int]:
    """Record the IDs of the cells whose entries a search scans to evaluate its filter."""
    scanned_cells = set()
    original_filtered = IvfIndex._filtered

    def spy_filtered(index, entries, *args, **kwargs):
        scanned_cells.update(
            cell for (cell,) in entries.select("cell").distinct().collect()
        )
        return original_filtered(index, entries, *args, **kwargs)

    monkeypatch.setattr(IvfIndex, "_filtered", spy_filtered)
    return scanned_cells


cell_values = st.lists(
    st.tuples(st.integers(0, 2), st.none() | st.integers(-99, 99)), max_size=400
)


@settings(deadline=None)
@given(cell_values, st.lists(st.integers(-100, 100), min_size=1, max_size=5))
def test_cardinality_estimate_is_zero_only_when_no_rows_match(rows, query_values):
    rows = rows + [(2, value) for value in range(-90, 90, 2)]
    cells, values = zip(*rows)
    histograms = build_histograms(np.array(cells), 3, pa.array(values))
    range_estimates = rows_reaching(pa.array(query_values), histograms)
    equality_estimates = rows_among(
        pa.array([[target, None] for target in query_values]), histograms
    )
    for cell in range(3):
        values_in_cell = [
            value for row_cell, value in rows if row_cell == cell and value is not None
        ]
        assert len(histograms[cell]) <= NUM_BINS
        for query_idx, target in enumerate(query_values):
            estimated = (
                range_estimates[query_idx, cell],
                equality_estimates[query_idx, cell],
            )
            exact = sum(
                value >= target for value in values_in_cell
            ), values_in_cell.count(target)
            assert estimated == exact or len(set(values_in_cell)) > NUM_BINS
            assert (estimated[0] > 0) == (exact[0] > 0) and (
                estimated[1] > 0 or not exact[1]
            )


@pytest.mark.parametrize(
    ("condition", "visible"),
    [
        ("year >= 10000", ROW_NUMBERS >= 10_000),
        ("year > 19990", ROW_NUMBERS > 19_990),
        ("side = 'far'", FAR_MASK),
        ("tags CONTAIN_ANY ('half1')", ROW_NUMBERS % 2 == 1),
        (
            "tags CONTAIN_ANY ('rare7', 'rare8') AND year > 6",
            np.isin(ROW_NUMBERS % 4000, [7, 8]),
        ),
        ("year % 3 != 0 OR NOT tags CONTAIN_ANY ('half1')", ROW_NUMBERS % 6 != 3),
    ],
)
def test_filtered_search_prunes_cells(spark, folder, opened, condition, visible):
    batch = QueryBatch(make_query_df(spark, ASKED), "id")
    hits_df = Collection.open(spark, folder).search("vec", batch, condition)
    assert (
        check_hits_and_get_recall(hits_df, np.where(visible, DISTANCES, np.inf), 10)
        > 0.95
    )
    assert 0 < len(opened) < CELLS / 3


def test_text_filters_prune_cells(either, folder, opened):
    texts = ["half1", "rare9 AND half1", "rare8 AND half1"]
    queries_df = make_query_df(either, ASKED, text=texts, until=[None, 15_000, None])
    batch = QueryBatch(
        queries_df,
        "id",
        where=[has_all_terms("body", "text"), at_most("year", "until")],
    )
    hits_df = Collection.open(either, folder).search("vec", batch)
    match_masks = [
        ROW_NUMBERS % 2 == 1,
        (ROW_NUMBERS % 4000 == 9) & (ROW_NUMBERS <= 15_000),
        ROW_NUMBERS < 0,
    ]
    assert (
        check_hits_and_get_recall(hits_df, np.where(match_masks, DISTANCES, np.inf), 10)
        > 0.95
    )
    assert 0 < len(opened) < CELLS / 3


@pytest.mark.parametrize(
    "condition", ["side = 'other'", "tags CONTAIN_ANY ('unknown')"]
)
def test_filter_with_no_matches_scans_no_cells(spark, folder, opened, condition):
    batch = QueryBatch(make_query_df(spark, ASKED), "id")
    assert Collection.open(spark, folder).search("vec", batch, condition).isEmpty()
    assert not opened


def test_query_with_too_few_hits_probes_more_cells(spark, folder):
    batch = QueryBatch(make_query_df(spark, ASKED), "id")
    condition = "year % 1000 = 5 AND array_contains(sections, 1)"
    hits_df = Collection.open(spark, folder).search("vec", batch, condition)
    match_mask = (ROW_NUMBERS % 1000 == 5) & (ROW_NUMBERS % 3 == 1)
    assert (
        check_hits_and_get_recall(hits_df, np.where(match_mask, DISTANCES, np.inf), 10)
        == 1
    )


def test_falls_back_to_min_max_pruning_above_summary_limit(
    spark, folder, opened, monkeypatch
):
    monkeypatch.setattr("vicinal.operators.cell_summaries._MOST_SUMMARIES", 0)
    batch = QueryBatch(make_query_df(spark, ASKED), "id")
    hits_df = Collection.open(spark, folder).search(
        "vec", batch, "year > 19990 AND side = 'near'"
    )
    assert (
        check_hits_and_get_recall(
            hits_df, np.where((ROW_NUMBERS > 19_990) & ~FAR_MASK, DISTANCES, np.inf), 10
        )
        == 1
    )
    assert len(opened) < 10


def test_cell_summaries_reflect_writes_and_schema_changes(spark, path):
    schema = Schema([SCHEMA["vec"], SCHEMA["year"], scalar_field("views", "int64")])
    documents_df = make_vector_df(
        spark, STORED[:300], year=ROW_NUMBERS[:300], views=ROW_NUMBERS[:300]
    )
    collection = Collection.create(spark, path, schema, documents_df)
    collection.create_index("vec", "ivf")
    collection.rename_column("year", "released")
    collection.drop_column("views")
    collection.add_column("views", "int64", default="-released")
    collection.upsert({"pk": "new", "vec": -ASKED[0], "released": 5000, "views": 1})
    batch = QueryBatch(make_query_df(spark, ASKED[:1]), "id")
    for condition, row_number in ("released > 298", 299), (col("views") >= 0, 0):
        hits_df = collection.reopen().search("vec", batch, condition)
        assert to_sorted_tuples(hits_df.select("pk")) == [
            (key_of(row_number),),
            ("new",),
        ]
