"""Helpers for creating a Spark session, running independent actions concurrently, and shipping code to executors."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_ACTIONS = 8

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # There are no session-specific JARs to isolate, and a per-session class loader slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
# Cluster and spark-submit settings override these defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE use a shuffled hash join when a dimension's partitions are this small, which avoids sorting the orders.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ordermill").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in SQL_DEFAULTS.items():
        spark.conf.set(name, spark_conf.get(name, value))
    return spark


@contextmanager
def defaulting_to(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_names:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_names:
            spark.conf.unset(name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Map each distinct item to its ``action`` result, running concurrently so stragglers don't leave the cluster idle."""
    unique_items = dict.fromkeys(items)
    if len(unique_items) < 2:
        return {item: action(item) for item in unique_items}
    # Each wrapper copies the caller's local properties. Threads sharing one copy would overwrite each other's settings.
    thread_targets = {
        item: inheritable_thread_target(spark)(action) for item in unique_items
    }
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = {
            item: pool.submit(copy_context().run, target, item)
            for item, target in thread_targets.items()
        }
        return {item: future.result() for item, future in futures.items()}


def pickle_module_by_value(module_name: str) -> None:
    """Serialize the module's functions with the tasks that call them, so executors don't need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
