"""Concurrent submission of independent Spark jobs.

Tree training runs many short stages in sequence, so a single fit leaves most of a cluster idle.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6
# Each fit caches its own copy of the training data, at a few hundred bytes per row.
CACHED_ROWS_PER_CORE = 400_000


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    rows_each: int = 0,
) -> list[Result]:
    """Apply `func` to each item concurrently and return the results in input order.

    Jobs inherit the caller's job group and scheduler pool. If each call caches `rows_each` rows,
    concurrency is limited to what fits in memory. Jobs too large to share the cluster run one at a
    time, since each can saturate it.
    """
    job_capacity = (
        CACHED_ROWS_PER_CORE
        * spark.sparkContext.defaultParallelism
        // max(rows_each, 1)
    )
    with ThreadPoolExecutor(min(max(job_capacity, 1), MAX_CONCURRENT_JOBS)) as pool:
        # Wrapping per item gives each thread its own copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
