"""Intermediate results, kept on shared storage so that they outlive a lost executor."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from shiftbite.files import StoragePath

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shiftbite-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/shiftbite/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory that is deleted on application exit."""
    return f"{_create_scratch_root(spark, get_shared_dir(spark))}/{uuid.uuid4().hex}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating lineage. Use for results read more than once."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_rdd(spark: SparkSession, rdd: RDD) -> RDD:
    """Like :func:`checkpoint_df`, but for an RDD. Preserves the partitioner."""
    get_shared_dir(spark)
    rdd.checkpoint()
    # Any job triggers the checkpoint write. Using zero partitions avoids computing the RDD twice.
    spark.sparkContext.runJob(rdd, iter, partitions=[])
    return rdd


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_df`, but uses Parquet for column pruning and accurate size stats."""
    return _round_trip_parquet(
        rows, rows.sparkSession, new_scratch_path(rows.sparkSession)
    )


@contextmanager
def briefly_staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stage_as_parquet`, but reads via ``spark`` and deletes the files on exit."""
    path = new_scratch_path(spark)
    try:
        yield _round_trip_parquet(rows, spark, path)
    finally:
        StoragePath(spark, path).remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each action's shuffle files when it finishes instead of at garbage collection.

    Intended for blocks that write many tables and execute each DataFrame only once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        # When blocks overlap across threads, only the one that enabled the setting restores it.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@cache
def _create_scratch_root(spark: SparkSession, shared: str) -> str:
    """Create a new, randomly named scratch directory so cleanup never deletes unrelated files."""
    root = StoragePath(spark, f"{shared}/shiftbite/scratch-{uuid.uuid4().hex}")
    (root / "_APPLICATION").create_text(spark.sparkContext.applicationId)
    root.remove_at_exit()
    return root.path


def _round_trip_parquet(
    rows: DataFrame, reader_session: SparkSession, path: str
) -> DataFrame:
    rows.write.parquet(path)
    return reader_session.read.schema(rows.schema).parquet(path)
