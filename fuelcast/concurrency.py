"""Helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_FITS = 4


def fit_concurrently(
    spark: SparkSession, fit_fn: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent fits in a thread pool, since a single fit leaves the cluster idle between passes."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fn), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, so one step's planning and small jobs overlap with another's scan."""
    return fit_concurrently(spark, lambda step: step(), steps)
