"""Test that tasks keep peak memory low and release worker memory when they finish."""

from __future__ import annotations

import mmap
import tracemalloc
from collections.abc import Iterable
from pathlib import Path

import numpy as np
from pyspark.sql import Row

from shiftbite.llm import kneser_ney
from shiftbite.llm.blocks import union_copartitioned
from shiftbite.llm.memory import then_release_memory
from tests.llm.test_model_cost import generate_random_texts


def measure_peak_bytes(results: Iterable) -> int:
    tracemalloc.start()
    try:
        assert sum(1 for _ in results)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def get_rss_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_shard_merge_and_smoothing_have_bounded_peak_memory():
    rows = [Row(text=text) for text in generate_random_texts(300, 1000, 5000)]
    num_words = 300 * 1000
    count_blocks = [*kneser_ney._count_ngrams(3, 1, rows)]
    (counts,) = kneser_ney._merge_count_blocks(count_blocks)
    sums = [*kneser_ney._reduce_partial_sums(kneser_ney._emit_partial_sums(1, counts))]
    count_stats = dict(kneser_ney._higher_order_count_stats(counts[1]))
    for _, payload in sums:
        count_stats.update(kneser_ney._unigram_count_stats(payload))

    shard_weights = kneser_ney._compute_shard_weights(
        kneser_ney._SmoothingStats(count_stats), 1, [counts, *sums]
    )
    assert measure_peak_bytes(shard_weights) < 160 * num_words
    assert (
        measure_peak_bytes(kneser_ney._merge_count_blocks(count_blocks))
        < 120 * num_words
    )


def test_copartitioned_union_needs_no_extra_python_worker(spark):
    left_rdd, right_rdd = (
        spark.sparkContext.parallelize([(0, side), (1, side)], 1).partitionBy(2)
        for side in "ab"
    )
    union_rdd = union_copartitioned(left_rdd.mapValues(str.upper), right_rdd)
    # Expect one PythonRDD before each shuffle and one for mapValues(str.upper).
    assert union_rdd.toDebugString().count(b"PythonRDD[") == 3
    assert union_rdd.glom().collect() == [[(0, "A"), (0, "b")], [(1, "A"), (1, "b")]]


def test_freed_task_memory_is_returned_to_os():
    def task():
        arrays = [np.ones(50_000, np.uint8) for _ in range(4000)]
        # The retained arrays fragment the heap, so it cannot shrink on its own.
        yield arrays[::-50], get_rss_bytes()

    ((retained_arrays, rss_during_task),) = then_release_memory(task())
    assert (
        len(retained_arrays) == 80 and get_rss_bytes() < rss_during_task - 100 * 1024**2
    )
