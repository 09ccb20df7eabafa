"""Table size estimates for broadcast and partitioning decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Size estimates are based on compressed files. Rows are about this many times larger in memory.
_COMPRESSION_RATIO = 8
_TARGET_TASK_BYTES = 64 * 1024**2


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. Runs no job; overestimates after joins and aggregates."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table, once unpacked, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) * _COMPRESSION_RATIO <= threshold


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, growth: int = 1) -> int:
    """Estimate the task count for a step that expands ``df`` by a factor of ``growth``.

    Spark sizes tasks by their input, so it would allocate far too few to such a step.
    """
    required_tasks = (
        estimate_size_bytes(df) * _COMPRESSION_RATIO * growth // _TARGET_TASK_BYTES
    )
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, min(required_tasks, get_shuffle_partitions(df)))
