"""Spark session setup and helpers for scoped settings, concurrent actions and caching."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Static settings, which can't be changed after the session is created.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # The jobs run many stages that share generated code; the default cache holds 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults that the caller or the cluster configuration can override.
TUNING_DEFAULTS = {
    # Let adaptive query execution (AQE) coalesce the partitions of small cached results too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Window functions and parsing are CPU-intensive, so even a few megabytes should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "1m",
}
# Streaming state grows with the number of addresses and symbols, so store it off-heap in RocksDB.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_CONCURRENT_ACTIONS = 8

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS_LOCK = threading.RLock()


def build_session(
    app_name: str = "barlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for these jobs.

    Any other session gives the same results, regardless of its time zone. Keep AQE enabled (the
    default), as the jobs rely on it to split skewed partitions.
    """
    options = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in TUNING_DEFAULTS.items():
        if name not in options and not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the given settings that aren't already set on the session."""
    with _SETTINGS_LOCK:
        missing = [name for name in settings if spark.conf.get(name, None) is None]
        for name in missing:
            spark.conf.set(name, settings[name])
        try:
            yield
        finally:
            for name in missing:
                spark.conf.unset(name)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files as soon as each write finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps straggler tasks from leaving the cluster idle. The actions inherit the caller's job
    group and tags. If one fails, its exception is raised after the others have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it on exit.

    Materializing the cache first lets Spark plan later actions using its partitioning and size.
    Lineage is preserved, so partitions can be recomputed if an executor is lost.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
