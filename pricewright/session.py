"""Helpers for creating a Spark session and running independent actions concurrently."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results, so the jobs also run on an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when the lookup table's partitions fit this limit, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Small Arrow batches transfer training examples to Python faster because their buffers can be reused.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the package defaults. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("pricewright").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def background(
    spark: SparkSession, threads: int = 1
) -> Iterator[Callable[..., Future]]:
    """Yield `submit(action, *args)`, which runs Spark actions asynchronously in a thread pool.

    With one thread, actions run in submission order. Exiting the context waits for all of
    them and raises the first failure. The threads inherit job groups and tags.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(threads) as pool:

        def submit(action: Callable[..., Any], *args: Any) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with background(spark, threads=max(len(actions), 1)) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]


@contextmanager
def prefetched(
    spark: SparkSession, items: Iterator[Any], most: int
) -> Iterator[Iterator[Any]]:
    """Yield an iterator over `items` that prefetches up to `most` items in a background thread.

    An error is raised when its item is consumed. Exiting waits for the in-flight fetch and cancels the rest.
    """
    sentinel = object()
    fetch = inheritable_thread_target(spark)(next)
    pool, pending = ThreadPoolExecutor(1), deque()

    def get_next_item() -> Any:
        while len(pending) <= most:
            pending.append(pool.submit(fetch, items, sentinel))
        return pending.popleft().result()

    try:
        yield iter(get_next_item, sentinel)
    finally:
        pool.shutdown(cancel_futures=True)
