"""Point-in-time search over document versions, as of each query's timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    sequence,
    split,
    struct,
    unhex,
    unix_micros,
)

from vicinal.operators.batch import QueryBatch
from vicinal.operators.conditions import at_least, at_most
from vicinal.operators.knn import knn_join
from vicinal.plans.joins import lookup
from vicinal.plans.ordering import (
    compute_quantile_boundaries,
    slice_by_boundaries,
    with_previous_value,
)
from vicinal.plans.scratch import materialize
from vicinal.plans.sizing import TILE_QUERIES
from vicinal.schema import INTEGER_RANGES, KEY, Field

SINCE, UNTIL = "_since", "_until"
# Timestamps are in microseconds; these sentinels are outside the range of real timestamps.
MAX_TIMESTAMP = INTEGER_RANGES["int64"][1]
MIN_TIMESTAMP = -MAX_TIMESTAMP

_MAX_TIME_BUCKETS = 16_384


def with_validity_intervals(
    versions: DataFrame, deletes: DataFrame, version: str
) -> DataFrame:
    """Return the versions that were ever current, with their end timestamp in ``_until``.

    ``versions`` holds full documents and ``deletes`` holds keys, both timestamped by ``_since``.
    If a key has several changes at one timestamp, a delete takes precedence, then the highest
    ``version``. Duplicate rows and rows with a null timestamp are dropped.
    """
    changes = versions.select(
        KEY, SINCE, lit(False).alias("_deletes"), version
    ).unionByName(
        deletes.select(KEY, SINCE, lit(True).alias("_deletes")),
        allowMissingColumns=True,
    )
    by_timestamp = changes.dropna(subset=[KEY, SINCE]).groupBy(KEY, SINCE)
    latest = by_timestamp.agg(
        F.max("_deletes").alias("_deletes"), F.max(version).alias(version)
    )
    newest_first = materialize(latest.withColumn("_order", -col(SINCE)))
    empty_seed = newest_first.select(KEY, SINCE).limit(0)
    intervals = with_previous_value(
        newest_first, KEY, "_order", SINCE, empty_seed, UNTIL
    )
    change_key = struct(KEY, SINCE, version).alias("_change")
    end_times = intervals.where("NOT _deletes").select(
        change_key, coalesce(UNTIL, lit(MAX_TIMESTAMP))
    )
    deduplicated = versions.select("*", change_key).dropDuplicates(["_change"])
    return deduplicated.join(end_times.toDF("_change", UNTIL), "_change").drop(
        "_change"
    )


def bucket_by_time(
    history: DataFrame, batch: QueryBatch, moment: str
) -> tuple[DataFrame, QueryBatch]:
    """Bucket both sides by time, so queries join only the versions valid during their bucket.

    Each group in the batch gets one bucket per tile of queries. A version that spans all buckets
    is therefore replicated no more often than tiling would replicate it anyway.
    """
    group_key = col(batch.within) if batch.within else lit(0)
    spark = history.sparkSession
    requests = batch.frame.withColumns(
        {"_owner": group_key, "_asked": unix_micros(moment)}
    )
    num_buckets = expr(
        f"least(ceil(count(*) / {TILE_QUERIES.of(spark)}), {_MAX_TIME_BUCKETS}) AS _slabs"
    )
    bucket_counts = materialize(
        requests.dropna(subset="_owner").groupBy("_owner").agg(num_buckets)
    )
    max_buckets = bucket_counts.agg(F.max("_slabs")).first()[0] or 1
    if max_buckets == 1:
        return history, batch
    boundaries = compute_quantile_boundaries(requests, "_asked", max_buckets)
    join_counts = lookup(bucket_counts, "_owner")

    def assign_buckets(
        df: DataFrame, id_col: str, start_col: str, end_col: str
    ) -> DataFrame:
        df = slice_by_boundaries(
            join_counts(df, id_col), start_col, boundaries, "_from"
        )
        df = slice_by_boundaries(df, end_col, boundaries, "_to")
        range_exprs = (
            f"{name} * _slabs div {len(boundaries) + 1}" for name in ("_from", "_to")
        )
        exploded = df.withColumn("_slab", explode(sequence(*map(expr, range_exprs))))
        return exploded.withColumn("_slab", concat_ws(" ", "_slab", "_owner"))

    versions = assign_buckets(
        materialize(history.withColumn("_owner", group_key)), KEY, SINCE, UNTIL
    )
    queries = assign_buckets(requests, batch.id, "_asked", "_asked")
    return versions, batch.but(frame=queries, within="_slab")


def knn_as_of(
    history: DataFrame, field: Field, batch: QueryBatch, moment: str, version: str
) -> DataFrame:
    """Find each query's exact nearest neighbours as of its timestamp in the ``moment`` column.

    Changes made at exactly that timestamp are visible. Queries with a null timestamp return no
    rows. ``version`` names an integer column. Returns ``(id, rank, pk, version, score)``.
    """
    query_time = unix_micros(moment)
    validity_filters = [at_most(SINCE, query_time), at_least(UNTIL, query_time + 1)]
    as_of_batch = batch.but(
        frame=batch.frame.dropna(subset=moment), where=[*batch.where, *validity_filters]
    )
    history, as_of_batch = bucket_by_time(history, as_of_batch, moment)
    # A query sees at most one version per key, and composite keys sort like the original keys.
    composite_key = concat_ws(" ", F.hex(KEY), version)
    hits = knn_join(history.withColumn(KEY, composite_key), field, as_of_batch)
    hex_key, version_str = (get(split(KEY, " "), i) for i in (0, 1))
    typed_version = version_str.cast(history.schema[version].dataType).alias(version)
    return hits.select(
        batch.id,
        "rank",
        unhex(hex_key).cast("string").alias(KEY),
        typed_version,
        "score",
    )
