"""Spark session helpers and the default settings the jobs are tuned for."""

from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Nested rows have a high fan-out, so even a small shuffle is worth spreading across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Tables are partitioned by billing code; avoid launching one listing task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Recording a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_defaults_in_use = Counter()
_defaults_lock = Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("ratelake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily set a Spark config value unless it is already set on the session.

    Settings are session-wide, so overlapping contexts are reference-counted across threads. The last to exit unsets it.
    """
    key = (spark, name)
    with _defaults_lock:
        if is_unset := spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
        if is_default := is_unset or key in _defaults_in_use:
            _defaults_in_use[key] += 1
    try:
        yield
    finally:
        if is_default:
            with _defaults_lock:
                _defaults_in_use[key] -= 1
                if not _defaults_in_use[key]:
                    del _defaults_in_use[key]
                    spark.conf.unset(name)


def run_together(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
