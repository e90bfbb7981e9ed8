"""Spark session configuration, size estimation and concurrent job execution."""

import sys
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    # Fail the job on integer overflow instead of silently wrapping around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join, avoiding a sort, when every lookup partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column operation can take longer than a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MIN_PARTITION_BYTES = 256 * 1024


def session_builder(app_name: str = "tillbook") -> SparkSession.Builder:
    """Return a session builder with the recommended settings.

    The master, memory, shuffle partitions and ``spark.checkpoint.dir`` are left to the cluster.
    """
    return SparkSession.Builder().appName(app_name).config(map=SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate: accurate for stored tables, otherwise usually high.

    PySpark has no API for this, so it is read from the JVM. Streams are treated as unbounded.
    """
    if table.isStreaming:
        return sys.maxsize
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark then broadcasts it of its own accord, so no join in this library has a broadcast hint.
    """
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def estimate_num_partitions(table: DataFrame) -> int:
    """Choose a partition count for ``repartition``, whose small partitions AQE does not coalesce.

    Returns the session's shuffle partition count, or fewer for a small table.
    """
    spark = table.sparkSession
    if (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        == "false"
    ):
        return get_shuffle_partitions(spark)
    return min(
        1 + estimate_size_bytes(table) // _MIN_PARTITION_BYTES,
        get_shuffle_partitions(spark),
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Collection[T]
) -> list[R]:
    """Call ``func`` on each item concurrently, so that independent Spark jobs share the cluster.

    The jobs inherit the caller's job group and tags, and are cancelled with them.
    """
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
