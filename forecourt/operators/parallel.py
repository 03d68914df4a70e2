"""Parallelism helpers for compute-heavy transformations and independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from forecourt.session import shuffle_partitions, task_rows

# Below this fraction of its row capacity, a task is not worth the scheduling overhead.
_MIN_FRACTION = 1 / 32


def estimate_task_count(df: DataFrame, sample_fraction: float = 1) -> int:
    """Estimate the number of tasks needed for each partition to fit in memory, in full waves across the cores.

    This triggers a count, so `df` should be materialized. Pass `sample_fraction` if it is a sample of the data.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    full_tasks = df.count() / sample_fraction / task_rows(df.sparkSession)
    return max(
        1,
        min(ceil(full_tasks / num_cores) * num_cores, ceil(full_tasks / _MIN_FRACTION)),
    )


def repartition_for_compute(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Hash-partition data that is small in bytes but expensive to process.

    Adaptive query execution coalesces partitions by byte size, so allow it only if they outnumber the cores.
    `at_least` is the minimum number of tasks required, from `estimate_task_count`.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    if num_partitions > df.sparkSession.sparkContext.defaultParallelism >= at_least:
        return df.repartition(*keys)
    return df.repartition(max(num_partitions, at_least), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
