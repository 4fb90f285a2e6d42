"""Helpers for Spark sessions, concurrent actions and task code serialization."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def get_session(app_name: str = "regimewatch") -> SparkSession:
    """Return the session for CLI runs. Master, memory and shuffle partitions are set through ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results, propagating any failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, for work whose cost AQE cannot estimate from its input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so the package does not have to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
