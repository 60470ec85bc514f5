"""Helpers for combining, sizing and partitioning DataFrames."""

import functools
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# A task can sort and group this many narrow rows in a few hundred MB.
ROWS_PER_TASK = 1_000_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Distribute distinct rows across all shuffle partitions before expensive per-row work.

    Adaptive query execution (AQE) sizes partitions by bytes and would use too few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *rows.columns)


def estimate_task_count(*dfs: DataFrame) -> int | None:
    """Return the task count needed for the rows in `dfs`, or None if the session default suffices.

    AQE coalesces partitions by compressed size. Rows with only a few id columns take tens of times
    more space in memory, so a single task could receive gigabytes of them.
    """
    spark = dfs[0].sparkSession
    row_capacity = ROWS_PER_TASK * min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    # Skip the count if even the size in bytes is within the row capacity.
    if sum(map(size_in_bytes, dfs)) <= row_capacity:
        return None
    row_count = union_by_name(df.select() for df in dfs).count()
    return -(-row_count // ROWS_PER_TASK) if row_count > row_capacity else None


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def size_in_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes, without running a job."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
