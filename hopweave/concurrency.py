"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_together(
    spark: SparkSession, *actions: Callable[[], object], at_once: int | None = None
) -> list:
    """Run the actions concurrently and return their results, so that small jobs do not leave the cluster idle.

    Each action inherits the caller's job group and scratch scope. Failures are raised after all actions finish.
    ``at_once`` limits the number of concurrent actions.
    """
    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
