"""Run independent Spark jobs concurrently to keep the cluster busy in low-parallelism stages."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run all jobs to completion and return their results in order, or raise the first failure."""
    as_spark_thread = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, as_spark_thread(job)) for job in jobs
        ]
    return [future.result() for future in futures]
