"""Build a Spark session with the recommended settings. Any other session works too."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from vicinal.functions.json_values import ALLOW_DUPLICATE_KEYS_CONF

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up checkpoints of intermediate results once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries keep state for every id they have seen, which is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # JSON objects may contain duplicate keys.
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    # Jobs reuse more small plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for each column expression slows planning severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("vicinal")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
