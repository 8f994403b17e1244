"""Partition counts for steps that adaptive query execution (AQE) cannot size."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_TASK = 8 * 1024**2
# Compressed columnar data expands about 40x when held as rows for hashing and sorting.
_HELD_BYTES_PER_TASK = 4 * 1024**2
_READ_BYTES_PER_TASK = 16 * 1024**2
_MAX_TASKS = 20_000
_UNKNOWN_SIZE = 2**63 - 1


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the sources of `df`. Spark reports unknown sizes as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within the auto-broadcast join threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return input_bytes(df) <= conf.autoBroadcastJoinThreshold()


def task_count(df: DataFrame) -> int:
    """Return the shuffle partition count, reduced to as few as one per core for small inputs."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        shuffle_partitions(df), max(cores, input_bytes(df) // _INPUT_BYTES_PER_TASK)
    )


def tasks_to_hold(df: DataFrame, bytes_per_task: int | None = None) -> int:
    """Return the task count needed for each partition of the input of `df` to fit in memory."""
    size = input_bytes(df)
    if size >= _UNKNOWN_SIZE:
        return task_count(df)
    return task_count_for_workload(df, size // (bytes_per_task or _HELD_BYTES_PER_TASK))


def task_count_for_workload(df: DataFrame, work_units: int) -> int:
    """Allocate a task per work unit, at least `task_count`. May exceed the shuffle partitions."""
    return max(task_count(df), min(work_units, _MAX_TASKS))


@contextmanager
def small_tasks(largest: DataFrame) -> Iterator[None]:
    """Temporarily shrink scan and shuffle partitions to avoid spills on the `largest` table.

    Spark's defaults give a task millions of narrow rows. Configs already set on the session are
    not overridden.
    """
    conf = largest.sparkSession.conf
    num_partitions = tasks_to_hold(largest)
    overrides = {
        "spark.sql.files.maxPartitionBytes": _READ_BYTES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _READ_BYTES_PER_TASK,
    }
    if num_partitions > shuffle_partitions(largest):
        overrides["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
            num_partitions
        )
    unset_keys = [key for key in overrides if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, overrides[key])
        yield
    finally:
        for key in unset_keys:
            conf.unset(key)


def cluster_by(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` for a memory-intensive step, like a sort or high-cardinality grouping.

    AQE sizes partitions by compressed bytes and never exceeds the shuffle partition count, so
    sizing is left to it only for small inputs.
    """
    num_partitions = tasks_to_hold(df)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > task_count(df)
        else df.repartition(*keys)
    )
