"""Submit independent Spark jobs concurrently to improve cluster utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16


def parallel_map(
    func: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``func`` to each item using up to ``limit`` threads, and return the results in input order.

    The threads inherit the caller's scratch space, scheduler pool and job group, so cancelling the
    caller also cancels their jobs. If a call fails, pending calls are cancelled.
    """
    spark = SparkSession.active()
    pool = ThreadPoolExecutor(max_workers=limit)
    try:
        # Wrap once per call so that each thread gets its own copy of Spark's local properties to modify.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        for completed in as_completed(futures):
            completed.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(*steps: Callable[[], Any]) -> list[Any]:
    """Run ``steps`` concurrently and return their results in input order."""
    return parallel_map(lambda step: step(), steps)
