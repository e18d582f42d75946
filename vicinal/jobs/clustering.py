"""Jobs that build and tune IVF indexes using trained or per-category centroids."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    try_divide,
    zip_with,
)

from vicinal.functions.checks import is_non_zero, searchable
from vicinal.functions.vectors import squared_length
from vicinal.indexes import IvfIndex, open_index
from vicinal.jobs.tables import CONTENT_VEC, read_table, search_requests
from vicinal.operators.centres import Centres
from vicinal.operators.knn import knn_join, get_searchable_points
from vicinal.operators.quality import settings_frame, sum_per_setting
from vicinal.operators.training import PointCounts, compute_cell_stats, learn_centres
from vicinal.plans.joins import fetch_join, lookup_join
from vicinal.plans.scratch import materialize, resolve_output_dir, stored
from vicinal.plans.sizing import spread_for_reuse
from vicinal.schema import KEY

TRAINED_CELLS = 32
TRAINING_ITERATIONS = 10
REFINING_ITERATIONS = 10
PROBE_COUNTS = (1, 2, 4, 8)
ARTICLES_PER_CELL = 50


def compute_category_centroids(articles: DataFrame) -> Centres:
    """Compute each category's centroid as the mean content vector of its articles."""
    return Centres.of_groups(
        get_searchable_points(articles, CONTENT_VEC, "category"),
        "category",
        CONTENT_VEC,
    )


def ivf_train_centroids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and write up to 32 unit-norm cosine centroids, with each cell's size and mean distance.

    :return: ``(cell, centre, members, mean_distance)``.
    """
    points = get_searchable_points(read_table(spark, data_dir, "articles"), CONTENT_VEC)
    nonzero_points = spread_for_reuse(points.where(is_non_zero("vector")))
    distinct_count = PointCounts.of(nonzero_points).distinct
    training_result = learn_centres(
        nonzero_points, CONTENT_VEC, TRAINED_CELLS, distinct_count, TRAINING_ITERATIONS
    )
    cell_stats = compute_cell_stats(training_result.centres, nonzero_points)
    output_df = cell_stats.withColumns(
        {"metric": lit(CONTENT_VEC.metric), "dims": size("centre")}
    )
    return stored(output_df, resolve_output_dir(spark, out_dir)).select(
        cell_stats.columns
    )


def ivf_many_cells_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an IVF index with one cell per 50 articles, storing its centroids in a table.

    :return: ``(cell, centre, pks)``, with L2-normalized centroids and sorted article keys.
    """
    articles = read_table(spark, data_dir, "articles").where(searchable(CONTENT_VEC))
    nonzero_articles = articles.where(is_non_zero("content_vec"))
    path = resolve_output_dir(spark, out_dir)
    num_cells = math.ceil(nonzero_articles.count() / ARTICLES_PER_CELL)
    IvfIndex.create(
        nonzero_articles, CONTENT_VEC, path, cells=max(1, num_cells), centre_table=True
    )
    index = open_index(spark, path, "content_vec")
    cell_members = (
        index.entries().groupBy("cell").agg(sort_array(collect_list(KEY)).alias("pks"))
    )
    centroids = index.stored_centres().frame().where(col("cell") < num_cells)
    norms = array_repeat(sqrt(squared_length("centre")), CONTENT_VEC.dims)
    return centroids.join(cell_members, "cell", "left").select(
        "cell",
        zip_with("centre", norms, lambda coordinate, norm: coordinate / norm).alias(
            "centre"
        ),
        coalesce("pks", array()).alias("pks"),
    )


def ivf_refine_centroids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refine the category centroids with 10 k-means iterations and write the result.

    :return: ``(cell, dim, coordinate, members)``, one row per centroid coordinate.
    """
    points = get_searchable_points(
        read_table(spark, data_dir, "articles"), CONTENT_VEC, "category"
    )
    points = spread_for_reuse(points)
    centroids = Centres.of_groups(points, "category", CONTENT_VEC)
    for _ in range(REFINING_ITERATIONS):
        centroids = centroids.moved(points)
    return (
        stored(centroids.frame(), resolve_output_dir(spark, out_dir))
        .select("name", posexplode("centre"), "members")
        .selectExpr("name AS cell", "pos + 1 AS dim", "col AS coordinate", "members")
    )


def ivf_assign_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each article to its nearest category centroid and write them partitioned by cell.

    :return: ``(pk, cell, distance)``.
    """
    index = _build_category_index(spark, data_dir, out_dir, folder_per_cell=True)
    return index.stored_centres().named(index.entries().select(KEY, "cell", "distance"))


def ivf_probe_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each request's 10 nearest articles, probing its two nearest category cells."""
    return _build_category_index(spark, data_dir, out_dir).search(
        search_requests(spark, data_dir)
    )


def ivf_probe_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall and articles scanned per number of category cells probed, to tune ``nprobe``.

    :return: ``(nprobe, expected, hits, scanned, recall)``.
    """
    articles = read_table(spark, data_dir, "articles")
    requests = search_requests(spark, data_dir)
    centroids = compute_category_centroids(articles)
    assignments = materialize(
        centroids.assign(get_searchable_points(articles, CONTENT_VEC)).select(
            KEY, "cell"
        )
    )
    routed_queries = centroids.route(requests.vectors(CONTENT_VEC), max(PROBE_COUNTS))
    probes = requests.named(
        routed_queries.select("query_id", posexplode("groups").alias("turn", "cell"))
    )
    probes = materialize(probes)
    ground_truth = materialize(
        knn_join(articles, CONTENT_VEC, requests).select("request_id", KEY)
    )
    recalled_hits = fetch_join(ground_truth, assignments, KEY, "request_id").join(
        probes, ["request_id", "cell"]
    )
    probed_cell_sizes = lookup_join(
        probes, assignments.groupBy("cell").count(), "cell", "request_id"
    )

    def explode_by_nprobe(df: DataFrame, metric_expr: str) -> DataFrame:
        nprobe_col = explode(lit(list(PROBE_COUNTS)))
        return df.withColumn("nprobe", nprobe_col).selectExpr("nprobe", metric_expr)

    totals = sum_per_setting(
        settings_frame(spark, nprobe=PROBE_COUNTS),
        explode_by_nprobe(ground_truth, "1 AS expected"),
        explode_by_nprobe(recalled_hits, "turn < nprobe AS hits"),
        explode_by_nprobe(probed_cell_sizes, "if(turn < nprobe, count, 0) AS scanned"),
    )
    return totals.withColumn("recall", try_divide("hits", "expected"))


def _build_category_index(
    spark: SparkSession, data_dir: str, out_dir: str | None, **options
) -> IvfIndex:
    articles = read_table(spark, data_dir, "articles")
    path = resolve_output_dir(spark, out_dir)
    centroids = compute_category_centroids(articles)
    return IvfIndex.create(
        articles, CONTENT_VEC, path, centres=centroids, probes=2, **options
    )
