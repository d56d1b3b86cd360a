"""Submit independent Spark jobs concurrently, so that small tables do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply ``func`` to all items concurrently, inheriting the caller's job group and scratch scope.

    Waits for all calls to finish, then raises the first exception in input order, if any.
    """
    items = list(items)
    if len(items) <= 1:
        return {item: func(item) for item in items}
    with ThreadPoolExecutor(len(items)) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables with ``map_concurrently`` and return their results in order."""
    return list(map_concurrently(spark, funcs, lambda func: func()).values())
