"""Spark session configuration and concurrent job execution. Neither affects results."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These can only be set before the application starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Training keeps writing new checkpoints, so let Spark clean up the old ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The application is single-user. Isolation would add a remote lookup for every generated class.
    "spark.sql.artifact.isolation.enabled": "false",
    # A run generates several hundred classes; the default cache size of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Cluster and ``spark-submit`` settings take precedence over these defaults.
DEFAULT_SETTINGS = {
    # Lookups salt their own hot keys; adaptive execution handles skew in the remaining joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep whole-stage codegen enabled for input sheets with many extra columns.
    "spark.sql.codegen.maxFields": "400",
    # Lower-cased text is only compared with ASCII words, and ICU's case tables are slow to load.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Streams accept arbitrarily late claims, so keep their state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

MAX_CONCURRENT_STEPS = 6


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("claimcast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs, and return their results in order.

    This keeps executors busy during low-parallelism stages. Each step gets its own copy of the
    caller's job group and scheduler pool. A failure is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
