"""Fuse multiple ranked result lists per query, by reciprocal rank or weighted similarity."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, map_from_arrays

from vicinal.errors import InvalidArgument
from vicinal.functions.vectors import score_to_similarity
from vicinal.operators.batch import DEFAULT_TOP_K
from vicinal.plans.ranking import top_per_key
from vicinal.schema import KEY, Field

DEFAULT_CANDIDATES = 100
DEFAULT_RANK_CONSTANT = 60
FUSED_DECIMALS = 9


class SearchArm(NamedTuple):
    """One sub-query's hits as ``(id, rank, pk, score)``. Weighted fusion requires the scored ``field``."""

    hits: DataFrame
    field: Field | None = None


@dataclass(frozen=True)
class RankFusion:
    """Reciprocal rank fusion (Cormack et al., 2009): each arm contributes ``1 / (constant + rank)``."""

    rank_constant: int = DEFAULT_RANK_CONSTANT

    def contributions(self, arms: Sequence[SearchArm]) -> list[Column]:
        if self.rank_constant < 0:
            raise InvalidArgument("the rank constant must not be negative")
        return [reciprocal_rank(lit(self.rank_constant))] * len(arms)


@dataclass(frozen=True)
class WeightedFusion:
    """Weighted sum of each arm's score, normalized to a similarity between 0 and 1."""

    weights: Sequence[float]

    def contributions(self, arms: Sequence[SearchArm]) -> list[Column]:
        if len(self.weights) != len(arms) or not all(map(math.isfinite, self.weights)):
            raise InvalidArgument(
                "weighted fusion needs one finite weight per sub-query"
            )
        if any(arm.field is None for arm in arms):
            raise InvalidArgument(
                "weighted fusion needs the vector field of every sub-query"
            )
        score = col("score")
        return [
            weight * score_to_similarity(arm.field, score)
            for weight, arm in zip(self.weights, arms)
        ]


Fusion = RankFusion | WeightedFusion


def reciprocal_rank(constant: Column) -> Column:
    return 1.0 / (constant.cast("double") + col("rank"))


def fuse(
    arms: Sequence[SearchArm],
    id_col: str,
    fusion: Fusion = RankFusion(),
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each query's top ``k`` as ``(id, rank, pk, fused_score, positions)``, highest score first.

    ``positions`` maps the zero-based index of each arm that returned the document to its rank there.
    """
    if len(arms) < 2:
        raise InvalidArgument(f"fusion needs at least 2 sub-queries, got {len(arms)}")
    arm_dfs = [
        arm.hits.select(
            id_col,
            KEY,
            lit(arm_idx).alias("arm"),
            "rank",
            contribution.alias("contribution"),
        )
        for arm_idx, (arm, contribution) in enumerate(
            zip(arms, fusion.contributions(arms))
        )
    ]
    return fuse_contributions(reduce(DataFrame.union, arm_dfs), [id_col], k)


def fuse_contributions(
    contributions: DataFrame, keys: Sequence[str], k: int | Column
) -> DataFrame:
    """Sum ``(*keys, pk, arm, rank, contribution)`` per document and rank within ``keys``.

    Per-query result lists are short, so one shuffle by query serves both the sum and the ranking.
    Summing in arm order keeps the floating-point result independent of input row order.
    """
    sorted_hits = expr(
        "sort_array(collect_list(struct(arm, rank, contribution))) AS listings"
    )
    sum_expr = "aggregate(listings.contribution, 0D, (total, share) -> total + share)"
    fused = (
        contributions.repartition(*keys)
        .groupBy(*keys, KEY)
        .agg(sorted_hits)
        .withColumn("fused_score", F.round(expr(sum_expr), FUSED_DECIMALS))
        .withColumn("positions", map_from_arrays("listings.arm", "listings.rank"))
    )
    top_hits = top_per_key(fused, keys, [desc("fused_score"), KEY], k)
    return top_hits.select(*keys, "rank", KEY, "fused_score", "positions")
