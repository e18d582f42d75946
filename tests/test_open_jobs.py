"""Compare jobs with approximate results against exact ground truth."""

import numpy as np
import pyarrow.compute as pc
import pytest

from tests.support import run_sql, running, get_selected_jobs, to_sorted_tuples
from vicinal.jobs import sql_parts as sql
from vicinal.jobs.filtered_search_sql import FILTER_MATCH_CTES
from vicinal.jobs.tables import search_requests
from vicinal.kernels.arrays import to_matrix
from vicinal.kernels.measures import normalize_rows

_LOADABLE_PREDICATE = (
    f"title IS NOT NULL AND pub_year IS NOT NULL AND {sql.sound('content_vec')}"
)
_LIVE_ARTICLES = sql.exclude_deleted(sql.upserted(sql.sound("content_vec")))
_SEARCHES = "(SELECT DISTINCT search_id AS request_id, content_vec FROM search_log)"
_SAMPLE_ARTICLES = (
    "(SELECT pk AS request_id, content_vec FROM articles ORDER BY pk LIMIT 1000)"
)

_ARTICLES_WITH_TERMS = f"""(
    SELECT *, list_distinct({sql.terms("body")}) AS terms
    FROM {sql.deduplicated_feed(sql.sound("content_vec"), "ASC")})"""
_MATCH_MODES = {
    "all": (
        sql.terms("fts_expr", "AND"),
        "len(q.terms) > 0 AND list_has_all(a.terms, q.terms)",
    ),
    "any": (sql.terms("match_text"), "list_has_any(a.terms, q.terms)"),
}
_FILTERED_DISTANCES = (
    f"({FILTER_MATCH_CTES} FROM {sql.distances()} JOIN passing USING (request_id, pk))"
)


@pytest.fixture(scope="module", params=["large_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    with running(spark, tables, get_selected_jobs(request)) as futures:
        yield futures


@pytest.fixture
def found(job, results):
    return results[job].result()


def check_hits_and_get_recall(
    hits, ground_truth_sql: str, tables: str, k: int = 10
) -> float:
    """Check the hit count, ranking and scores against ``ground_truth_sql`` and return recall@k."""
    comparison_sql = f"""
        WITH scored AS MATERIALIZED {ground_truth_sql},
        cutoffs AS (SELECT request_id, min(score, {k}) AS best FROM scored GROUP BY request_id),
        answers AS (
            SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score, pk) AS due
            FROM found),
        compared AS (
            SELECT count(DISTINCT pk) = any_value(len(best)) AND count(*) = count(DISTINCT pk)
                    AND bool_and(a.score IS NOT DISTINCT FROM s.score AND rank = due) AS sound,
                count(*) FILTER (a.score <= best[-1]) AS hits, count(*) AS returned
            FROM cutoffs LEFT JOIN answers a USING (request_id)
            LEFT JOIN scored s USING (request_id, pk) GROUP BY request_id)
        SELECT bool_and(sound), sum(hits) / sum(returned) FROM compared"""
    renamed_hits = hits.rename_columns(["request_id", "rank", "pk", "score"])
    ((is_valid, recall),) = to_sorted_tuples(
        run_sql(comparison_sql, tables, found=renamed_hits)
    )
    assert is_valid
    return recall


@pytest.mark.parametrize("mode", _MATCH_MODES)
@pytest.mark.parametrize("job", ["fulltext_load_search"])
def test_recall_with_full_text_filter(job, mode, found, tables):
    terms_expr, match_predicate = _MATCH_MODES[mode]
    requests_sql = f"(SELECT *, {terms_expr} AS terms FROM search_requests)"
    ground_truth_sql = sql.distances(
        where=match_predicate, documents=_ARTICLES_WITH_TERMS, requests=requests_sql
    )
    hits = found.filter(pc.field("mode") == mode).drop_columns("mode")
    assert check_hits_and_get_recall(hits, ground_truth_sql, tables) > 0.95
    assert len(hits) == len(run_sql(sql.hits(ground_truth_sql), tables))


@pytest.mark.parametrize("job", ["ivf_train_centroids"])
def test_trained_centroids_are_comparable_to_k_means_baseline(job, found, tables):
    def l2_normalize(matrix):
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    articles_sql = f"SELECT content_vec FROM {sql.filter_valid_vectors('articles', 'content_vec')} ORDER BY pk"
    vectors = to_matrix(run_sql(articles_sql, tables)["content_vec"])
    vectors = l2_normalize(vectors[vectors.any(axis=1)])
    baseline_centroids = vectors[:32].copy()
    for _ in range(10):
        cells = (vectors @ l2_normalize(baseline_centroids).T).argmax(axis=1)
        for cell in set(cells):
            baseline_centroids[cell] = vectors[cells == cell].mean(axis=0)
    found = found.sort_by("cell")
    centroids = to_matrix(found["centre"])
    distances = 1 - vectors @ centroids.T
    cell_sizes = np.bincount(distances.argmin(axis=1))
    assert found["cell"].to_pylist() == list(range(len(found))) and len(found) <= 32
    assert np.allclose(centroids, l2_normalize(centroids))
    assert found["members"].to_pylist() == cell_sizes.tolist()
    mean_distances = (
        np.bincount(distances.argmin(axis=1), distances.min(axis=1)) / cell_sizes
    )
    assert np.allclose(found["mean_distance"], mean_distances)
    assert (
        distances.min(axis=1).mean()
        <= 1.08 * (1 - vectors @ l2_normalize(baseline_centroids).T).min(axis=1).mean()
    )


@pytest.mark.parametrize("job", ["ivf_many_cells_build"])
def test_many_cells_build_assigns_every_article_to_nearby_centroid(job, found, tables):
    valid_sql = sql.filter_valid_vectors("articles", "content_vec")
    nonzero_sql = f"SELECT pk, content_vec FROM {valid_sql} WHERE {sql.max_abs('content_vec')} > 0"
    articles = run_sql(f"{nonzero_sql} ORDER BY pk", tables)
    vectors = normalize_rows(to_matrix(articles["content_vec"]))
    found = found.sort_by("cell")
    assert found["cell"].to_pylist() == list(range(-(-len(vectors) // 50)))
    centroids = to_matrix(found["centre"])
    keys_by_cell = found["pks"].to_pylist()
    assert np.allclose(np.linalg.norm(centroids, axis=1), 1)
    assert all(keys == sorted(keys) for keys in keys_by_cell)
    keys, cells = zip(
        *sorted(
            (key, cell)
            for cell, cell_keys in enumerate(keys_by_cell)
            for key in cell_keys
        )
    )
    assert list(keys) == articles["pk"].to_pylist()
    distances = 1 - vectors @ centroids.T
    assigned_distances = distances[np.arange(len(vectors)), cells]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-6) > 0.95
    baseline_cells = (vectors @ vectors[: len(centroids)].T).argmax(axis=1)
    cell_sums = np.zeros_like(centroids)
    np.add.at(cell_sums, baseline_cells, vectors)
    assert (
        assigned_distances.mean()
        <= 1.03
        * (1 - (vectors * normalize_rows(cell_sums)[baseline_cells]).sum(axis=1)).mean()
    )


@pytest.mark.parametrize("job", ["fusion_weights_fit"])
def test_fusion_weights_match_logistic_regression_optimum(job, found, tables):
    fields = "content_vec", "title_vec", "sparse_vec"
    training_sql = f"""
        SELECT 1 - {sql.cosine("q.content_vec", "a.content_vec")} / 2,
            1 - {sql.cosine("q.title_vec", "a.title_vec")} / 2,
            0.5 + atan(coalesce(score, 0)) / pi(), 1::DOUBLE, (grade > 0)::DOUBLE
        FROM judgments JOIN {sql.filter_valid_vectors("search_requests", *fields)} q USING (request_id)
        JOIN {sql.filter_valid_vectors("articles", *fields)} a USING (pk)
        LEFT JOIN {sql.sparse_inner_products()} USING (request_id, pk) WHERE grade IS NOT NULL"""
    *features, labels = (
        column.to_numpy() for column in run_sql(training_sql, tables).columns
    )
    features = np.stack(features, axis=1)
    weights = np.zeros(4)
    l2_penalty = np.diag([1e-3] * 3 + [0])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (probabilities - labels) / len(labels) + l2_penalty @ weights
        )
        hessian = (features.T * probabilities * (1 - probabilities)) @ features / len(
            labels
        ) + l2_penalty
        weights -= np.linalg.solve(hessian, gradient)
    expected = dict(zip([*fields, "intercept"], weights))
    assert dict(to_sorted_tuples(found)) == pytest.approx(expected, rel=1e-3)
