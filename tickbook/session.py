"""SparkSession setup and helpers for jobs that run multiple Spark actions."""

import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job generates more classes than the default codegen cache holds, so loops would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Tasks are small in local mode, so limit their number and avoid zeroing a 64 MB memory page at the start of each.
LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "4g",
}
CONCURRENT_JOBS = 8


def is_local(master: str) -> bool:
    """Return whether the Spark master runs all tasks in a single process."""
    return master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    defaults = SESSION_DEFAULTS | (
        LOCAL_DEFAULTS if master and is_local(master) else {}
    )
    builder = SparkSession.builder.appName("tickbook").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    # Without this, a small cached table would keep every shuffle partition and run a task for each on every read.
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run ``job`` on each item in a thread pool, so that small Spark jobs share the cluster."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def ensure_parallelism(rows: DataFrame, batch_df: DataFrame | None = None) -> DataFrame:
    """Repartition a scan only if it would leave at least half of the cluster's cores idle.

    A streaming DataFrame does not expose its partition count, so pass a batch read of the same files as ``batch_df``.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows if batch_df is None else batch_df).rdd.getNumPartitions()
    # Hash partitioning is cheaper than round-robin, for which Spark sorts the rows first.
    return (
        rows.repartition(num_cores, *rows.columns)
        if 2 * num_partitions <= num_cores
        else rows
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect metadata needed to build a plan, such as column names. Raise if it exceeds ``limit`` rows."""
    collected_rows = rows.limit(limit + 1).collect()
    if len(collected_rows) > limit:
        raise ValueError(f"expected at most {limit} {description}, but found more")
    return collected_rows
