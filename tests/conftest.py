"""Spark session and input table fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from vicinal import build_session
from vicinal.plans import sizing


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """A session with size limits low enough that small inputs take the large-input code paths."""
    session = spark.newSession()
    limits = {
        sizing.BROADCAST_BYTES: 0,
        sizing.TILE_QUERIES: 7,
        sizing.TILE_DOCUMENTS: 40,
        sizing.ROWS_PER_SALT: 5,
        sizing.PUSHED_VALUES: 1,
        sizing.MERGED_HITS: 30,
        sizing.MERGED_LISTS: 1,
        sizing.SEEK_BYTES: 100,
    }
    for limit, value in limits.items():
        session.conf.set(limit.key, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def metered(spark) -> SparkSession:
    """An isolated session configured so that ``measure_bytes_read`` counts all of its reads."""
    session = spark.newSession()
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    # Vectored reads fetch exact byte ranges but are not counted. A small buffer makes regular
    # reads nearly as precise.
    session.conf.set("fs.file.impl.disable.cache", "true")
    session.conf.set("io.file.buffer.size", 4096)
    return session


@pytest.fixture(params=["broadcast", "shuffled"])
def either(request) -> SparkSession:
    """Parametrize a test over the broadcast and shuffle code paths."""
    return request.getfixturevalue(
        "spark" if request.param == "broadcast" else "cramped"
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def path(tmp_path) -> str:
    """A temporary output path that does not exist yet."""
    return str(tmp_path / "stored")
