"""Create a Spark session tuned for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

CONTEXT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column slows down the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch with several writes overflows the default codegen cache, forcing recompilation on
    # every batch. Queries share generated classes only if their sessions share a class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Chat and JSON compress so well that even a small file is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "128k",
    # Keep streaming state on disk so that the number of keys is not limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_session(
    app_name: str = "emotally", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a Spark session. ``conf`` and the cluster configuration override ``SQL_DEFAULTS``.

    The library also works in any other session: no result depends on these settings.
    """
    settings = {"spark.app.name": app_name, **CONTEXT_SETTINGS, **(conf or {})}
    context_conf = SparkContext.getOrCreate(
        SparkConf().setAll(list(settings.items()))
    ).getConf()
    defaults = {
        key: value
        for key, value in SQL_DEFAULTS.items()
        if not context_conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()
