"""Size limits and the size checks that guard every broadcast."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from vicinal.plans.scratch import materialize
from vicinal.sources.files import count_row_groups

MEBIBYTE = 1 << 20
ROW_GROUP_BYTES = 128 * MEBIBYTE
# monotonically_increasing_id stores the row number within a partition in its lower bits.
ROW_NUMBER_BITS = 33
_ROW_OVERHEAD_BYTES = 32
_WORD_BYTES = 8
_COUNT_INTERVAL = 1024


class ConfigLimit(NamedTuple):
    """A tunable limit read from the Spark session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_BYTES = ConfigLimit("spark.vicinal.broadcastBytes", 32 * MEBIBYTE)
TILE_QUERIES = ConfigLimit("spark.vicinal.tileQueries", 4096)
TILE_DOCUMENTS = ConfigLimit("spark.vicinal.tileDocuments", 32768)
TILE_COPIES = ConfigLimit("spark.vicinal.tileCopies", 500_000)
ROWS_PER_SALT = ConfigLimit("spark.vicinal.rowsPerSalt", 200_000)
PUSHED_VALUES = ConfigLimit("spark.vicinal.pushedValues", 20_000)
MERGED_HITS = ConfigLimit("spark.vicinal.mergedHits", 16384)
MERGED_LISTS = ConfigLimit("spark.vicinal.mergedLists", 2048)
SEEK_BYTES = ConfigLimit("spark.vicinal.seekBytes", MEBIBYTE // 16)
CENTRE_BYTES = ConfigLimit("spark.vicinal.centreBytes", 128 * MEBIBYTE)


def num_cores(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions for a large shuffle."""
    return max(num_cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def collect_if_small(df: DataFrame, row_bytes: int) -> pa.Table | None:
    """Collect all of ``df`` if its measured size fits the broadcast limit, otherwise return None.

    The result is never partial. A single bounded job both measures and fetches: it stops after
    as many rows as would fit at the typical ``row_bytes``, and returns only the size of any row
    much wider than that. If there are such rows and the total fits, ``df`` is collected again.
    """
    max_bytes = BROADCAST_BYTES.of(df.sparkSession)
    max_rows = max_bytes // row_bytes
    if _definitely_exceeds_rows(df, max_rows):
        return None
    # The cast makes nested fields nullable, which Arrow requires when a struct is nulled out.
    masked_cols = (
        f"CAST(if(_bytes <= {4 * row_bytes}, `{name}`, NULL) AS {dtype}) AS `{name}`"
        for name, dtype in df.dtypes
    )
    sized_df = df.selectExpr("*", _row_bytes_sql(df)).selectExpr(*masked_cols, "_bytes")
    probe = sized_df.limit(max_rows + 1).toArrow()
    row_sizes = probe["_bytes"].to_numpy()
    if len(probe) > max_rows or row_sizes.sum() > max_bytes:
        return None
    table = (
        df.toArrow()
        if (row_sizes > 4 * row_bytes).any()
        else probe.drop_columns("_bytes")
    )
    return table.combine_chunks()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the broadcast limit."""
    max_bytes = BROADCAST_BYTES.of(df.sparkSession)
    # Above this row count, per-row overhead alone exceeds the limit.
    if _definitely_exceeds_rows(df, max_bytes // _ROW_OVERHEAD_BYTES):
        return False
    return (
        df.selectExpr(_row_bytes_sql(df)).agg(F.sum("_bytes")).first()[0] or 0
    ) <= max_bytes


def _definitely_exceeds_rows(df: DataFrame, max_rows: int) -> bool:
    """Return whether ``df`` reads large files and a partial scan finds more than ``max_rows``.

    This is cheap: ``take`` launches tasks only until it has enough rows, and no column is read.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    file_stats = (
        node.computeStats() for node in nodes if node.nodeName() == "LogicalRelation"
    )
    if sum(int(stats.sizeInBytes()) for stats in file_stats) <= BROADCAST_BYTES.of(
        df.sparkSession
    ):
        return False
    stride = min(max_rows + 1, _COUNT_INTERVAL)
    position = monotonically_increasing_id().bitwiseAND((1 << ROW_NUMBER_BITS) - 1)
    sampled_df = df.select(position.alias("position")).where(
        f"position % {stride} = {stride - 1}"
    )
    return len(sampled_df.take(max_rows // stride + 1)) * stride > max_rows


def _row_bytes_sql(df: DataFrame) -> str:
    size_exprs = (_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema)
    return f"{' + '.join(size_exprs)} + {_ROW_OVERHEAD_BYTES} AS _bytes"


def _bytes_sql(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}), 0) + {_WORD_BYTES}L"
    if isinstance(dtype, StructType):
        return " + ".join(
            _bytes_sql(f"{expr}.`{field.name}`", field.dataType) for field in dtype
        )
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _bytes_sql(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(dtype, ArrayType):
        if isinstance(dtype.elementType, NumericType):
            item_bytes = (
                4
                if isinstance(dtype.elementType, (FloatType, IntegerType))
                else _WORD_BYTES
            )
            return f"coalesce(array_size({expr}), 0) * {item_bytes}L + {_WORD_BYTES}"
        item_sql = _bytes_sql("item", dtype.elementType)
        return f"coalesce(aggregate({expr}, {_WORD_BYTES}L, (total, item) -> total + {item_sql}), 0)"
    return f"{_WORD_BYTES}L"


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. Use it for tuning, not safety checks."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(df: DataFrame, bytes_per_task: int = MEBIBYTE // 4) -> DataFrame:
    """Repartition an unsplittable input so that expensive per-row work can use idle cores.

    An input that Spark can already read in parallel is returned unchanged, so large tables are
    never shuffled.
    """
    spark = df.sparkSession
    size_bytes = estimated_bytes(df)
    num_tasks = min(num_cores(spark), size_bytes // bytes_per_task)
    if num_tasks < 2 or size_bytes > num_cores(spark) * ROW_GROUP_BYTES:
        return df
    num_splits = sum(
        count_row_groups(spark, file) for file in df.inputFiles()[:num_tasks]
    )
    return df.repartition(num_tasks) if 0 < 2 * num_splits <= num_tasks else df


def spread_for_reuse(df: DataFrame) -> DataFrame:
    """Like :func:`spread`, but materialize any repartitioning so repeated reads shuffle once."""
    repartitioned_df = spread(df, MEBIBYTE)
    return df if repartitioned_df is df else materialize(repartitioned_df)
