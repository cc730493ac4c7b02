"""Test that job concurrency is limited by the cluster's cache capacity."""

import threading
import time

from flowcast.concurrency import CACHED_ROWS_PER_CORE, run_concurrently


def test_large_jobs_run_sequentially_and_small_jobs_concurrently(spark):
    def worker(_):
        time.sleep(0.1)
        return threading.get_ident()

    capacity = CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    assert (
        len(set(run_concurrently(spark, worker, range(4), rows_each=2 * capacity))) == 1
    )
    barrier = threading.Barrier(4, timeout=30)
    arrivals = run_concurrently(
        spark, lambda _: barrier.wait(), range(4), rows_each=capacity // 4
    )
    assert sorted(arrivals) == [0, 1, 2, 3]
