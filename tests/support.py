"""Test helpers for comparing results against reference SQL and brute-force search."""

from __future__ import annotations

import importlib
import importlib.util
import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vicinal.jobs.catalog import JOBS
from vicinal.kernels.arrays import to_list_array


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's DuckDB reference SQL, or None if its result is not exactly defined."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    module_spec = importlib.util.find_spec(module_name)
    return (
        getattr(importlib.import_module(module_name), job_name.upper(), None)
        if module_spec
        else None
    )


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.sql(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return all rows as tuples, in a sort order that ignores floating-point values."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = [tuple(map(_strip_timezone, row.values())) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(value) -> tuple:
    return (
        (0,) if value is None or isinstance(value, (float, list, dict)) else (1, value)
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-12, abs_tol=2e-12)
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return found == wanted


def assert_same_rows(found: pa.Table | DataFrame, wanted: pa.Table | DataFrame) -> None:
    assert found.schema.names == wanted.schema.names
    actual_rows = to_sorted_tuples(found)
    expected_rows = to_sorted_tuples(wanted)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_reference_sql(
    found: pa.Table | DataFrame, job_name: str, data_dir: str
) -> None:
    assert_same_rows(found, run_sql(get_reference_sql(job_name), data_dir))


@contextmanager
def running(
    spark: SparkSession, data_dir: str, jobs: Iterable[str]
) -> Iterator[dict[str, Future]]:
    """Run jobs concurrently in one session; on small tables a single job leaves most cores idle."""

    def run_job(job_name: str) -> pa.Table:
        return JOBS[job_name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(8)
    try:
        yield {job_name: pool.submit(run_job, job_name) for job_name in jobs}
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_jobs(request) -> list[str]:
    """Return the ``job`` parameters of the selected tests that use the requesting fixture."""
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    dependent_tests = (
        item for item in module_tests if request.fixturename in item.fixturenames
    )
    return list(dict.fromkeys(item.callspec.params["job"] for item in dependent_tests))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def measure_bytes_read(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[object, int]:
    """Run an action and return its result and the bytes Spark read from files (local mode only)."""

    def get_total_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    bytes_before = get_total_bytes_read()
    return action(), get_total_bytes_read() - bytes_before


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached data, as if every executor had been lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def key_of(number: int) -> str:
    return f"doc_{number:06d}"


def make_vector_df(
    spark: SparkSession, vectors: np.ndarray, **columns: Sequence
) -> DataFrame:
    """Build a ``(pk, vec, ...)`` DataFrame of documents whose keys sort in row order."""
    keys = list(map(key_of, range(len(vectors))))
    table = pa.table(
        {"pk": keys, "vec": to_list_array(vectors.astype(np.float32)), **columns}
    )
    return spark.createDataFrame(table)


def make_query_df(
    spark: SparkSession, vectors: np.ndarray, **columns: Sequence
) -> DataFrame:
    """Build an ``(id, vec, ...)`` DataFrame of queries with sequential IDs starting at 0."""
    ids = np.arange(len(vectors))
    table = pa.table(
        {"id": ids, "vec": to_list_array(vectors.astype(np.float32)), **columns}
    )
    return spark.createDataFrame(table)


def uniform(num_rows: int, dims: int, seed: int) -> np.ndarray:
    return (
        np.random.default_rng(seed).uniform(-1, 1, (num_rows, dims)).astype(np.float32)
    )


def generate_clustered_vectors(
    num_rows: int, dims: int, seed: int, clusters: int = 40
) -> np.ndarray:
    """Generate vectors with varying norms around centroids that are the same for every seed."""
    rng = np.random.default_rng(seed)
    centroids = uniform(clusters, dims, seed=0)[rng.integers(clusters, size=num_rows)]
    vectors = centroids + rng.normal(0, 0.25, (num_rows, dims))
    return (vectors * rng.uniform(0.7, 1.4, (num_rows, 1))).astype(np.float32)


def compute_exact_distances(
    metric: str, queries: np.ndarray, documents: np.ndarray
) -> np.ndarray:
    """Compute the query-document distance matrix by brute force, rounded to 6 decimals."""
    queries, documents = queries.astype(float), documents.astype(float)
    dot_products = queries @ documents.T
    query_norms, doc_norms = (
        np.linalg.norm(matrix, axis=1) for matrix in (queries, documents)
    )
    if metric == "cosine":
        norm_products = np.outer(query_norms, doc_norms)
        distances = 1 - np.divide(
            dot_products,
            norm_products,
            np.zeros_like(dot_products),
            where=norm_products > 0,
        )
    elif metric == "l2":
        distances = np.array(
            [np.linalg.norm(documents - query, axis=1) for query in queries]
        )
    elif metric == "ip":
        distances = 1 - dot_products
    else:
        distances = np.sqrt(
            np.maximum(
                query_norms[:, None] ** 2 + doc_norms.max() ** 2 - 2 * dot_products, 0
            )
        )
    return distances.round(6)


def brute_force_top_k(distances: np.ndarray, k: int) -> list[tuple]:
    """Return each query's top ``k`` as ``(id, rank, pk, score)``, excluding infinite distances."""
    return [
        (query_id, rank, key_of(doc_index), row[doc_index])
        for query_id, row in enumerate(distances)
        for rank, doc_index in enumerate(np.argsort(row, kind="stable")[:k], start=1)
        if np.isfinite(row[doc_index])
    ]


def check_hits_and_get_recall(hits: DataFrame, distances: np.ndarray, k: int) -> float:
    """Validate hit counts and scores, then return recall against the exact top ``k``."""
    rows = to_sorted_tuples(hits)
    assert [row[:2] for row in rows] == [
        row[:2] for row in brute_force_top_k(distances, k)
    ]
    assert len({(query_id, key) for query_id, _, key, _ in rows}) == len(rows)
    for query_id, _, key, score in rows:
        assert math.isclose(score, distances[query_id, int(key[4:])], abs_tol=2e-6)
    cutoffs = np.sort(distances, axis=1)[:, min(k, distances.shape[1]) - 1]
    return np.mean(
        [score <= cutoffs[query_id] + 1e-9 for query_id, _, _, score in rows]
    )
