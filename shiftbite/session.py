"""SparkSession factory with default settings tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance tuning only. These settings do not affect results, so jobs can run on any session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Allow one sketch per day. The default would fall back to sorting each task's entire input.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Loads and iterative jobs repeat the same stages, so keep their generated classes cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Parsing a dozen columns in one stage exceeds the JIT method size limit, halving throughput.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("shiftbite").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
