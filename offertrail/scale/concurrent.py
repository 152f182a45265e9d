"""Run independent Spark actions concurrently so that small jobs do not leave cores idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run all actions concurrently in the caller's job group and return their results by name.

    If an action fails, its exception is raised after the others have finished.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = {
            name: pool.submit(copy_context().run, inherit_properties(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
