"""Submit independent Spark jobs concurrently so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_parallel_settled(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, Future[T]]:
    """Run all steps in parallel until each succeeds or fails, and return their futures by name.

    The threads inherit the caller's job group, scheduler pool and ``temporary_copies`` context.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        return {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
            for name, step in steps.items()
        }


def run_parallel(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run steps in parallel and return results by name, or raise the first error in step order."""
    return {
        name: future.result()
        for name, future in run_parallel_settled(spark, steps).items()
    }


def map_parallel(
    spark: SparkSession, names: Iterable[str], step: Callable[[str], T]
) -> dict[str, T]:
    """Apply ``step`` to each name in parallel."""
    return run_parallel(spark, {name: partial(step, name) for name in names})
