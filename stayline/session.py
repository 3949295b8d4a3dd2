"""Spark session defaults, task sizing, and concurrent execution of independent Spark actions."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only reduce runtime and disk usage; they do not affect results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("stayline").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def compute_task_count(
    spark: SparkSession, work_units: int, min_per_task: int, max_per_task: int
) -> int:
    """Return the number of tasks to use for `work_units`.

    Use every core if each task gets at least `min_per_task` units, and add tasks so that none exceeds `max_per_task`.
    """
    return max(
        min(spark.sparkContext.defaultParallelism, work_units // min_per_task),
        math.ceil(work_units / max_per_task),
        1,
    )


def compute_partition_count(
    n_rows: int, min_per_partition: int, max_per_partition: int
) -> int:
    """Return a partition count based on the row count, independent of the number of cores.

    Use this instead of `compute_task_count` when partitioning affects the result.
    """
    return max(
        min(
            math.ceil(math.sqrt(n_rows / min_per_partition)),
            n_rows // min_per_partition,
        ),
        math.ceil(n_rows / max_per_partition),
        1,
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item using a thread pool and return the results in input order.

    Independent writes and model fits leave executors idle between stages; submitting them concurrently
    improves utilisation. The threads inherit the caller's job group, so cancelling it cancels their jobs.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> tuple[Any, ...]:
    """Run the given actions with `map_concurrently` and return their results in input order."""
    return tuple(map_concurrently(spark, lambda action: action(), actions))
