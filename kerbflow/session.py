"""Utilities for creating a Spark session and sharing it between jobs."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, wraps
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import get_active_spark_context

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Reports share most of their generated code, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active contexts using each config value applied by `setting`.
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = Lock()


def start_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. Jobs also work with any other session."""
    builder = SparkSession.builder.appName("kerbflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def built_once(build: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize a column expression builder per Spark application.

    Each operator in an expression takes several JVM calls. Rebuilding the expressions shared by
    all queries would account for a significant part of a small query's runtime.
    """

    @lru_cache
    def build_for_context(_context: object, *args: object, **kwargs: object) -> Result:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: object, **kwargs: object) -> Result:
        return build_for_context(get_active_spark_context(), *args, **kwargs)

    return wrapper


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily set a Spark tuning config, unless it is already set.

    The value is visible to other threads using the session, so it must not affect query results.
    When contexts overlap, the first value stays in effect until the last context exits.
    """
    ref_key = (spark, key)
    with _ref_counts_lock:
        is_unset = spark.conf.get(key, None) is None
        if is_unset:
            spark.conf.set(key, str(value))
        if is_managed := is_unset or ref_key in _ref_counts:
            _ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _ref_counts_lock:
                _ref_counts[ref_key] -= 1
                if not _ref_counts[ref_key]:
                    del _ref_counts[ref_key]
                    spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def in_order(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Iterator[Result]]:
    """Run independent Spark jobs concurrently and yield an iterator of results in input order.

    If the ``with`` block raises, running jobs finish and pending jobs are cancelled.
    """
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        yield (future.result() for future in futures)
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently to keep the cluster busy and return their results."""
    with in_order(spark, job, items) as results:
        return list(results)
