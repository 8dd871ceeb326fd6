"""Submit independent Spark jobs concurrently from a thread pool."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item concurrently and return the results in input order.

    Threads inherit the caller's job group and scheduler pool. On failure, pending calls are cancelled and the
    exception is raised once the running calls have finished.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
