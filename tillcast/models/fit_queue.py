"""Concurrent scheduling of model fits, so that they do not block each other."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SCHEDULER_POOL_PROPERTY = "spark.scheduler.pool"
# Oversubscribe the cores, because a fit leaves them idle between its jobs.
TASKS_PER_CORE = 4
# Every running fit holds a thread and a connection to the JVM.
MAX_CONCURRENT_FITS = 64


def run_fits_concurrently(
    spark: SparkSession, fits: Iterable[tuple[int, Callable[[], object]]]
) -> None:
    """Run each fit, given as a (tasks per job, callable) pair, as soon as the cluster has capacity for it.

    Capacity is rechecked for every fit to account for executors being added or removed, and a fit that exceeds it runs
    alone. Each thread uses its own scheduler pool, so under the FAIR scheduler a small fit's short jobs do not queue
    behind a large fit's. ``fits`` is consumed lazily. If a fit fails, running fits finish before the error is raised.
    """
    sc = spark.sparkContext
    running = dict[Future, int]()

    def run_in_scheduler_pool(fit: Callable[[], object]) -> None:
        sc.setLocalProperty(SCHEDULER_POOL_PROPERTY, threading.current_thread().name)
        fit()

    def has_capacity(num_tasks: int) -> bool:
        return (
            len(running) < MAX_CONCURRENT_FITS
            and sum(running.values()) + num_tasks
            <= TASKS_PER_CORE * sc.defaultParallelism
        )

    def wait_for_any() -> None:
        for future in wait(running, return_when=FIRST_COMPLETED).done:
            del running[future]
            future.result()

    with ThreadPoolExecutor(
        MAX_CONCURRENT_FITS, thread_name_prefix="fit"
    ) as thread_pool:
        for num_tasks, fit in fits:
            while running and not has_capacity(num_tasks):
                wait_for_any()
            running[
                thread_pool.submit(
                    copy_context().run,
                    inheritable_thread_target(spark)(run_in_scheduler_pool),
                    fit,
                )
            ] = num_tasks
        while running:
            wait_for_any()
