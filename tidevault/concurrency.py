"""Submit independent Spark jobs concurrently, so that small jobs can use idle executors."""

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_WORKERS = 8


def run_in_parallel[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    *,
    workers: int = DEFAULT_WORKERS,
    keep_going: bool = False,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Running tasks always finish before the first exception, in input order, is raised. After a
    failure, pending items are skipped unless ``keep_going`` is set. The threads inherit the
    caller's job group and scheduler pool.
    """
    failed = threading.Event()

    def run_task(item: Item) -> Result | None:
        if failed.is_set() and not keep_going:
            return None
        try:
            return func(item)
        except BaseException:
            failed.set()
            raise

    # Wrapping per item gives each thread its own copy of Spark's local properties.
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_task), item)
            for item in items
        ]
    return [future.result() for future in futures]
