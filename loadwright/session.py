"""Spark session configuration and helpers for running actions concurrently."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Recommended settings that do not affect results. They enable skew optimization for all joins and
# reduce the overhead of the many short, similar queries that a sync job runs.
SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Library-specific session settings. They affect plan selection but never results.
LARGE_GROUP_ROWS = "spark.loadwright.largeGroupRows"
RANGE_ROWS = "spark.loadwright.rangeRows"
_DEFAULT_LIMITS = {LARGE_GROUP_ROWS: 50_000, RANGE_ROWS: 250_000}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    merged = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=merged).getOrCreate()


def get_cli_session(app_name: str) -> SparkSession:
    """Enable console logging for the library and return the active session or a new one."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return SparkSession.getActiveSession() or build_session(app_name)


def get_size_limit(spark: SparkSession, setting: str) -> int:
    return int(spark.conf.get(setting, str(_DEFAULT_LIMITS[setting])))


def get_task_count(spark: SparkSession) -> int:
    """Return the parallelism for work whose cost Spark cannot estimate from its input size."""
    return spark.sparkContext.defaultParallelism


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
        return [future.result() for future in futures]
