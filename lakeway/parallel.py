"""Parallelism helpers that improve cluster utilization for small jobs and inputs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def task_count(
    spark: SparkSession, work_units: int, min_per_task: int, max_per_task: int
) -> int:
    """Return the task count for compute-bound work, given the minimum and maximum work units per task."""
    return max(
        1,
        min(work_units // min_per_task, spark.sparkContext.defaultParallelism),
        math.ceil(work_units / max_per_task),
    )


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. ``key`` should be unique.

    A scan with at least one file per core, or more partitions than cores, is returned unchanged, so this
    never reduces parallelism.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small_scan = (
        0 < len(df.inputFiles()) < num_cores and df.rdd.getNumPartitions() <= num_cores
    )
    return df.repartition(num_cores, key) if is_small_scan else df
