"""SparkSession configuration and job execution helpers."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import civicline

# These can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.app.name": "civicline",
    "spark.ui.enabled": "false",
    # One load or micro-batch overflows the default cache of 100 classes, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording Python call sites costs a dozen calls into the JVM for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if not already set on the session.
DEFAULT_SETTINGS = {
    # The default, INT96, has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use the JVM's Unicode case mapping; building ICU tables takes seconds per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Streams accept arbitrarily late updates, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from `settings` or spark-submit."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    return configure(SparkSession.builder.config(map=options).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply defaults to an existing session and force UTC, which this library assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = dict(DEFAULT_SETTINGS)
    if is_local(spark):
        num_cores = str(spark.sparkContext.defaultParallelism)
        defaults["spark.sql.shuffle.partitions"] = num_cores
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = num_cores
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    # Pickle task functions by value so that executors do not need the package installed.
    cloudpickle.register_pickle_by_value(civicline)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which also sets bucket counts and write parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first error is raised, so no writes are still in progress
    when the caller handles the failure.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` until the context exits. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config option, unless it is already set on the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
