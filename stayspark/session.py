"""Helpers for creating a Spark session and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; ``settings`` take precedence.

    Omit ``master`` when running under ``spark-submit``, which supplies it.
    """
    builder = SparkSession.builder.appName("stayspark")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_in_parallel(spark: SparkSession, funcs: Iterable[Callable[[], T]]) -> list[T]:
    """Concurrently run functions that trigger Spark jobs and return results in input order."""
    funcs = list(funcs)
    if len(funcs) <= 1:
        return [func() for func in funcs]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]


def prefetch(spark: SparkSession, items: Iterator[T]) -> Iterator[T]:
    """Yield items produced by Spark jobs, prefetching the next one in a background thread."""
    fetch_next = inheritable_thread_target(spark)(lambda: next(items, None))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(fetch_next)
        while (item := future.result()) is not None:
            future = pool.submit(fetch_next)
            yield item
