"""Spark session builder for the CLI, plus helpers for config overrides and concurrent jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "versegate",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Job results do not depend on the default settings."""
    builder = SparkSession.builder.appName(name).config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a new session with the same SparkContext and a copy of the SQL settings."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a SQL setting and restore its previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def bulk_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of Spark's one per path."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return temporary_setting(spark, key, str(spark.sparkContext.defaultParallelism))


def concurrent_partition_writes(
    spark: SparkSession, n_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily let each task write to ``n_partitions`` output partitions concurrently.

    By default Spark sorts each task's rows by partition, which spills wide rows to disk. It falls
    back to sorting as soon as the writer limit is reached, so the limit is ``n_partitions + 1``.
    """
    return temporary_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(n_partitions + 1)
    )


@contextmanager
def labelled(spark: SparkSession, label: str) -> Iterator[None]:
    """Set the Spark job description for a block. Nested labels are joined as ``outer | inner``."""
    sc = spark.sparkContext
    parent_label = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(f"{parent_label} | {label}" if parent_label else label)
    try:
        yield
    finally:
        sc.setJobDescription(parent_label)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[str], T],
    names: Sequence[str],
    max_workers: int | None = None,
) -> dict[str, T]:
    """Call ``func`` for each name in a thread pool and return the results keyed by name.

    Uses one thread per name unless ``max_workers`` is set. Iterative training leaves the cluster
    idle between iterations, so running jobs concurrently improves utilization.
    """

    def run_with_label(name: str) -> T:
        with labelled(spark, name):
            return func(name)

    with ThreadPoolExecutor(max_workers or len(names)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_with_label), name)
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}
