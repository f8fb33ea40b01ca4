"""Spark session configuration, and helpers for sizing tasks and running jobs concurrently."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions Spark reports average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column expression takes seconds for plans this wide.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One feature build generates more classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams accept arbitrarily late data, so state never expires. Keep it on disk, off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

MAX_CONCURRENT_JOBS = 8
MAX_ROWS_PER_TASK = 1_000_000


def build_session(
    app_name: str = "secondsale", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Master, memory and shuffle partitions are left to the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def choose_task_count(spark: SparkSession, n_rows: int, min_rows: int) -> int:
    """Choose a task count for work with high per-row cost and per-task overhead.

    Spark sizes tasks by bytes, which would leave cores idle. Instead, give each core a task as long as
    each task has ``min_rows`` rows to amortize its overhead. The work's result must not depend on partitioning.
    """
    usable_cores = min(spark.sparkContext.defaultParallelism, n_rows // min_rows)
    return max(usable_cores, math.ceil(n_rows / MAX_ROWS_PER_TASK), 1)


def choose_core_aligned_task_count(
    spark: SparkSession, n_rows: int, min_rows: int
) -> int:
    """Like ``choose_task_count``, but round up to a multiple of the core count when tasks outnumber cores.

    This avoids idle cores during the last wave of tasks.
    """
    n_tasks = choose_task_count(spark, n_rows, min_rows)
    n_cores = spark.sparkContext.defaultParallelism
    return n_tasks if n_tasks <= n_cores else math.ceil(n_tasks / n_cores) * n_cores


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run one Spark job per item concurrently, so that straggler tasks don't leave the cluster idle.

    Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
