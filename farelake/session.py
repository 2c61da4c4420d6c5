"""Spark session configuration and concurrent job execution."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These do not affect results: dates and hours are computed in UTC regardless of session time zone.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = threading.Lock()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session: local if `local_cores` is set, else on the spark-submit master."""
    builder = SparkSession.builder.appName("farelake").config(map=RECOMMENDED_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def storage_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply tuned table I/O defaults without overriding explicit session settings."""
    parallelism = spark.sparkContext.defaultParallelism
    defaults = {
        # Enable Parquet statistics for timestamp columns.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Push down IN filters so that key lookups can skip pages as well as row groups.
        "spark.sql.parquet.pushdown.inFilterThreshold": "256",
        # Keep streaming state off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        # Wide rows can generate methods that exceed the JVM's JIT compilation limit.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Reduce the task count for small cached results and for partition discovery.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
    }
    with _settings_lock:
        managed_keys = [
            key
            for key in defaults
            if _setting_ref_counts[spark, key] or not spark.conf.get(key, None)
        ]
        for key in managed_keys:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently, waiting for all of them before raising any error."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(wrap_target(job)) for job in jobs]
    return [future.result() for future in futures]
