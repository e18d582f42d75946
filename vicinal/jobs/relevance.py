"""Jobs that score request-article pairs and tune search against relevance judgments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from vicinal.functions import checks, vectors
from vicinal.jobs.tables import (
    CONTENT_VEC,
    SPARSE_VEC,
    TITLE_VEC,
    read_table,
    search_requests,
)
from vicinal.operators import quality
from vicinal.operators.fusion import RankFusion, fuse
from vicinal.operators.hybrid import search_arms
from vicinal.operators.knn import knn_join
from vicinal.plans.concurrency import run_concurrently
from vicinal.plans.scratch import materialize, resolve_output_dir, stored
from vicinal.schema import KEY, Field

COMPARED_METRICS = ("cosine", "l2", "ip")
RANK_CONSTANTS = (1, 10, 60, 100)
TITLE_PERCENTS = range(0, 101, 10)
WEIGHT_PENALTY = 0.0005

_PAIR = ["request_id", KEY]


def score_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every judged pair with four metrics, as a reranker would.

    A score is null if either vector is invalid.

    :return: ``(request_id, pk, cosine_distance, l2_distance, ip_distance, sparse_dot)``.
    """
    pairs = read_table(spark, data_dir, "judgments").select(_PAIR).distinct()
    metrics = {
        "cosine_distance": (CONTENT_VEC, vectors.cosine_distance),
        "l2_distance": (CONTENT_VEC, vectors.l2_distance),
        "ip_distance": (CONTENT_VEC, vectors.ip_distance),
        "sparse_dot": (SPARSE_VEC, vectors.sparse_dot),
    }
    scores = [
        when(
            _both_vectors_valid(field),
            vectors.round_score(score_fn(*_pair_columns(field))),
        ).alias(name)
        for name, (field, score_fn) in metrics.items()
    ]
    return _join_vectors(spark, data_dir, pairs, [CONTENT_VEC, SPARSE_VEC]).select(
        *_PAIR, *scores
    )


def fusion_weights_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression of relevance on per-field similarities and save the weights.

    :return: ``(feature, weight)``.
    """
    judgments = read_table(spark, data_dir, "judgments").where("grade IS NOT NULL")
    pairs = judgments.groupBy(_PAIR).agg(
        expr("count_if(grade > 0) AS positives"),
        expr("count_if(grade <= 0) AS negatives"),
    )
    fields = [CONTENT_VEC, TITLE_VEC, SPARSE_VEC]
    examples = _join_vectors(spark, data_dir, pairs, fields, only_sound=True)
    features = {field.name: _pair_similarity(field) for field in fields}
    weights = quality.fit_logistic_weights(examples, features, WEIGHT_PENALTY)
    return stored(weights, resolve_output_dir(spark, out_dir))


def fusion_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean NDCG@10 on judged articles for 11 weightings of title and content similarity.

    :return: ``(title_percent, request_count, mean_ndcg)``.
    """
    judgments = read_table(spark, data_dir, "judgments").where("grade BETWEEN 0 AND 2")
    pairs = judgments.groupBy(_PAIR).agg(F.max("grade").alias("grade"))
    graded = _join_vectors(
        spark, data_dir, pairs, [TITLE_VEC, CONTENT_VEC], only_sound=True
    )
    similarities = {
        "title": _pair_similarity(TITLE_VEC),
        "content": _pair_similarity(CONTENT_VEC),
    }
    fused_scores = {
        percent: expr(
            f"round(({percent} * title + {100 - percent} * content) / 100, 9)"
        )
        for percent in TITLE_PERCENTS
    }
    ndcg = quality.ndcg_by_ranking(
        graded.withColumns(similarities), "request_id", fused_scores
    )
    mean_ndcg = ndcg.groupBy(col("ranking").alias("title_percent")).agg(
        count("*").alias("request_count"), avg("ndcg").alias("mean_ndcg")
    )
    param_grid = quality.settings_frame(spark, title_percent=TITLE_PERCENTS)
    return param_grid.join(mean_ndcg, "title_percent", "left").fillna(
        {"request_count": 0}
    )


def search_quality_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the judged and relevant hits among the top 10 results for each distance metric.

    :return: ``(metric, returned, judged, relevant, judged_precision)``.
    """
    articles = read_table(spark, data_dir, "articles")
    requests = search_requests(spark, data_dir)

    def search(metric: str) -> DataFrame:
        return knn_join(articles, CONTENT_VEC.with_metric(metric), requests)

    results = dict(
        zip(COMPARED_METRICS, run_concurrently(spark, search, COMPARED_METRICS))
    )
    judgments = read_table(spark, data_dir, "judgments")
    return quality.judged_precision(results, "metric", judgments, "request_id")


def rank_constant_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the judged precision of title and content rank fusion across four rank constants.

    :return: ``(rank_constant, returned, judged, relevant, judged_precision)``.
    """
    search = partial(knn_join, read_table(spark, data_dir, "articles"))
    arms = search_arms(
        search, [TITLE_VEC, CONTENT_VEC], search_requests(spark, data_dir)
    )
    arms = [arm._replace(hits=materialize(arm.hits)) for arm in arms]
    results = {
        constant: fuse(arms, "request_id", RankFusion(constant))
        for constant in RANK_CONSTANTS
    }
    judgments = read_table(spark, data_dir, "judgments")
    return quality.judged_precision(results, "rank_constant", judgments, "request_id")


def _join_vectors(
    spark: SparkSession,
    data_dir: str,
    pairs: DataFrame,
    fields: list[Field],
    only_sound: bool = False,
) -> DataFrame:
    dfs = [
        read_table(spark, data_dir, table) for table in ("search_requests", "articles")
    ]
    for field in fields if only_sound else ():
        dfs = [df.where(checks.searchable(field)) for df in dfs]
    return quality.with_both_sides(
        pairs, "request_id", *dfs, [field.name for field in fields]
    )


def _pair_columns(field: Field) -> tuple[str, str]:
    return f"asked.{field.name}", f"stored.{field.name}"


def _both_vectors_valid(field: Field) -> Column:
    return expr(
        " AND ".join(
            checks.searchable(field, column) for column in _pair_columns(field)
        )
    )


def _pair_similarity(field: Field) -> Column:
    score_fn = vectors.sparse_dot if field.is_sparse else vectors.cosine_distance
    return vectors.score_to_similarity(field, score_fn(*_pair_columns(field)))
