"""Spark session defaults and helpers for running independent Spark jobs concurrently."""

import logging
import operator
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Let AQE coalesce the partitions of a small cached table, so it is written as fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Spark checks an Arrow batch's size after every row unless the limit is exactly this value. The
# check is unnecessary for narrow rows, since batches are also capped by row count.
UNLIMITED_ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}

_OVERRIDE_LOCK = threading.RLock()


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving master, memory and shuffle partitions to ``spark-submit``."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("ebbwatch").config(map=options).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings.

    Keep the block short: it holds a lock so that each thread restores the correct values.
    """
    with _OVERRIDE_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def configure_logging() -> None:
    """Enable INFO-level console logging for the CLI entry points."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ebbwatch").setLevel(logging.INFO)


def map_concurrently[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Boosting runs many short Spark jobs in sequence, so a single fit leaves the cluster idle between
    them. The threads inherit the caller's job group, and the first failure cancels pending tasks.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_parallel_steps(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results."""
    return map_concurrently(spark, operator.call, steps, len(steps))
