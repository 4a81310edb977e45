"""SparkSession configuration and concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Required for correctness: business dates are in UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

CONCURRENT_JOBS = 8

_STORED_BYTES_PER_TASK = 16 * 2**20


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for these jobs. Omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("tallyward").config(
        map={
            "spark.ui.enabled": "false",
            # Recording the Python call site of every column doubles the time it takes to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Iterations and micro-batches reuse more generated classes than the default codegen cache holds.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Configure an existing session for these jobs. Called automatically when a ledger or store is opened."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    _set_missing_settings(
        spark, _preferred_settings(spark.sparkContext.defaultParallelism)
    )
    return spark


def tune_for_reports(spark: SparkSession, stored_bytes: int) -> list[str]:
    """Tune partition sizes for joining tables totaling ``stored_bytes`` on disk and return the config keys added.

    Join keys compress so well that a default-sized partition holds millions of them, and IDs with a common prefix
    are slow to sort. Small partitions allow a shuffled hash join instead. AQE decides from runtime statistics and
    still uses a sort-merge join for large partitions. Existing session settings are not overridden.
    """
    settings = {
        "spark.sql.files.maxPartitionBytes": str(_STORED_BYTES_PER_TASK),
        # Lowered along with the partition size, so small files from low-volume dates are still packed into one task.
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "8m",
    }
    if (num_partitions := stored_bytes // _STORED_BYTES_PER_TASK) > shuffle_partitions(
        spark
    ):
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            num_partitions
        )
    return _set_missing_settings(spark, settings)


@contextmanager
def sized_for_reports(spark: SparkSession, stored_bytes: int) -> Iterator[None]:
    """Apply ``tune_for_reports`` for the duration of the block."""
    added_keys = tune_for_reports(spark, stored_bytes)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def _set_missing_settings(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def _preferred_settings(num_cores: int) -> dict[str, str]:
    """Return defaults that only affect performance and therefore should not override existing session settings."""
    state_store = "spark.sql.streaming.stateStore"
    return {
        # Split skewed join partitions even if that adds a shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # A small dataset can still span hundreds of date partitions, which a single task would write sequentially.
        # With 256 or more cores, this equals Spark's default.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": f"{min(4 * num_cores, 1024)}k",
        # List multiple partition directories per task instead of one.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(2 * num_cores, 16)
        ),
        # The JVM does not JIT-compile a generated method above this size.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Streaming state grows with the data, so keep it on disk in RocksDB.
        f"{state_store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{state_store}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{state_store}.rocksdb.trackTotalNumberOfRows": "false",
    }


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
