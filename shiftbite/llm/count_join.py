"""A sharded join of per-document n-gram counts with per-n-gram weights.

This is ``counts JOIN weights USING (gram)`` summed per document. The counts are shuffled in
compressed blocks to the weight shards; the weights are never shuffled, collected or broadcast. Each
document emits each n-gram once, which limits key skew to one entry per document.

Even when compressed, the counts are larger than the source texts. Documents are therefore processed
in sequential waves, and each wave's shuffle files are deleted before the next wave starts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from shiftbite.llm.arrays import distinct_hashes, argsort_hashes, run_starts
from shiftbite.llm.blocks import (
    Block,
    group_by_shard,
    batch_by_size,
    pack_arrays,
    union_copartitioned,
    unpacked,
)
from shiftbite.llm.corpus import total_text_bytes
from shiftbite.llm.memory import then_release_memory
from shiftbite.operators.schema import union_all
from shiftbite.scratch import stage_as_parquet

_TOKENS_PER_BATCH = 500_000
_TEXT_BYTES_PER_WAVE = 24 * 1024**2
# Each wave rescans the texts and the weights, so past this limit the wave size grows instead.
_MAX_WAVES = 8
# Tag for weight blocks. Count blocks are tagged with the first key of their document batch.
_WEIGHTS = None


@dataclass(frozen=True)
class ShardedWeights:
    """At most one :func:`build_weight_block` per shard, keyed and partitioned by shard."""

    blocks: RDD
    shards: int


def build_weight_block(grams: np.ndarray, weights: np.ndarray) -> tuple[None, Block]:
    """Pack a shard's sorted, distinct n-grams and their integer weights into a tagged block."""
    return _WEIGHTS, pack_arrays(
        np.diff(grams, prepend=0), weights - weights.min(), weights.min()[None]
    )


def sum_ngram_weights(
    texts: DataFrame,
    tokenize: Callable[[str], np.ndarray],
    extract_ngrams: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    weights: ShardedWeights,
    unit_below: int,
) -> DataFrame:
    """Return the ``total`` n-gram weight and the ``units`` count for each ``key`` in ``texts``.

    ``extract_ngrams`` takes the concatenated tokens of several texts. It returns their n-gram ids,
    one column per token, and their shard keys in the same shape. An n-gram missing from its shard
    has weight 0. ``units`` counts the n-grams with an id below ``unit_below``. Sums are integers,
    so they do not depend on the partitioning.
    """
    spark, shards = texts.sparkSession, weights.shards
    num_waves = min(
        max(math.ceil(total_text_bytes(texts) / _TEXT_BYTES_PER_WAVE), 1), _MAX_WAVES
    )

    def build_count_blocks(rows: Iterator[Row]) -> Iterator[tuple]:
        documents = ((key, tokenize(text)) for key, text in rows)
        for batch in batch_by_size(
            documents, lambda document: len(document[1]), _TOKENS_PER_BATCH
        ):
            keys, tokens = zip(*batch)
            grams, shard_keys = extract_ngrams(np.concatenate(tokens))
            doc_idx = np.repeat(
                np.arange(len(keys), dtype=np.int32), list(map(len, tokens))
            )
            keys = np.array(keys)
            doc_idx = np.tile(doc_idx, len(grams))
            for shard, idx in group_by_shard(shard_keys.ravel(), shards):
                yield shard, (
                    int(keys[0]),
                    _build_inverted_index(keys, grams.take(idx), doc_idx[idx]),
                )

    def compute_wave_sums(wave: int) -> DataFrame:
        wave_df = texts.filter(pmod("key", lit(num_waves)) == wave).select(
            "key", "text"
        )
        count_blocks = wave_df.rdd.mapPartitions(build_count_blocks).mapPartitions(
            then_release_memory
        )
        counts = count_blocks.partitionBy(shards)
        partial_sums = union_copartitioned(weights.blocks, counts).mapPartitions(
            partial(_join_shard, unit_below)
        )
        partial_sums = partial_sums.mapPartitions(then_release_memory)
        merged = (
            partial_sums.groupByKey(spark.sparkContext.defaultParallelism)
            .values()
            .flatMap(_merge_partial_sums)
        )
        sums_df = stage_as_parquet(
            spark.createDataFrame(merged, "key long, total long, units long")
        )
        merged.cleanShuffleDependencies(blocking=True)
        return sums_df

    batch_sums_df = union_all([compute_wave_sums(wave) for wave in range(num_waves)])
    return batch_sums_df.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("total", "units"))
    )


def _build_inverted_index(
    keys: np.ndarray, grams: np.ndarray, doc_idx: np.ndarray
) -> Block:
    """Build an inverted index of per-document counts, delta-encoded so that it compresses well."""
    order = argsort_hashes(grams)
    grams, doc_idx = grams[order], doc_idx[order]
    pair_starts = run_starts(grams, doc_idx)
    grams = grams[pair_starts]
    doc_idx = doc_idx[pair_starts]
    has_grams = np.bincount(doc_idx, minlength=len(keys)) > 0
    doc_deltas = np.diff((np.cumsum(has_grams) - 1)[doc_idx], prepend=0)
    gram_starts = run_starts(grams)
    return pack_arrays(
        keys[has_grams],
        np.diff(grams[gram_starts], prepend=0),
        np.diff(gram_starts, append=len(grams)),
        doc_deltas + (doc_deltas < 0) * has_grams.sum(),
        np.diff(pair_starts, append=len(order)),
    )


def _join_shard(
    unit_below: int, records: Iterator[tuple]
) -> Iterator[tuple[int, Block]]:
    """Join a shard's count blocks with its weight block, which must come first in ``records``."""
    known_grams = weights = np.zeros(1, np.int64)
    for _, (tag, block) in records:
        if tag is _WEIGHTS:
            known_grams, weights, min_weight = unpacked(block)
            known_grams = np.cumsum(known_grams)
            weights = weights + min_weight
            continue
        keys, gram_deltas, posting_lengths, doc_deltas, counts = unpacked(block)
        grams, doc_idx = np.cumsum(gram_deltas), np.cumsum(doc_deltas) % len(keys)
        idx = np.searchsorted(known_grams[:-1], grams)
        per_gram = ((known_grams[idx] == grams) * weights[idx], grams < unit_below)
        sums = (
            np.bincount(doc_idx, np.repeat(value, posting_lengths) * counts)
            for value in per_gram
        )
        yield tag, pack_arrays(keys, *(column.astype(np.int64) for column in sums))


def _merge_partial_sums(blocks: Iterable[Block]) -> Iterator[tuple[int, int, int]]:
    """Merge a batch's per-shard partial sums into one row per key."""
    keys, *partial_sums = map(np.concatenate, zip(*map(unpacked, blocks)))
    keys, inverse = distinct_hashes(keys)
    sums = (
        np.bincount(inverse, column).astype(np.int64).tolist()
        for column in partial_sums
    )
    return zip(keys.tolist(), *sums)
