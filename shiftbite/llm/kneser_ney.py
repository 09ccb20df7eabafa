"""A sharded, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Interpolation is folded into one additive weight per n-gram, so scoring reduces to a join on counts:

    log P(w | h) = log backoff(h) + log P(w | shorter h) + gain(h w)

where backoff is 1 for an unseen history and the gain is 0 for an unseen n-gram. Within a line every
n-gram is also the next token's history, so its weight is its gain plus its own log backoff.

During smoothing, n-grams are stored as the columns of an array of token ids: row 0 holds their last
tokens, row 1 the preceding ones. The shard key is the last two tokens. This spreads a frequent word
across all shards and co-locates each n-gram with the lower-order n-grams it is interpolated with.
Only per-history and per-unigram sums cross shards: each shard sends its partial sums and receives
the totals.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, chain

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from shiftbite.llm.arrays import distinct_hashes, argsort_hashes, narrowed, run_starts
from shiftbite.llm.blocks import (
    Block,
    group_by_shard,
    batch_by_size,
    pack_arrays,
    union_copartitioned,
    unpacked,
)
from shiftbite.llm.corpus import row_key, total_text_bytes, sanitized_text
from shiftbite.llm.count_join import (
    ShardedWeights,
    build_weight_block,
    sum_ngram_weights,
)
from shiftbite.llm.memory import then_release_memory
from shiftbite.llm.word_ids import (
    LINE_END,
    LINE_START,
    extended,
    ngram_windows,
    word_ids,
)
from shiftbite.scratch import checkpoint_rdd

# Weights are fixed-point integers with this many units per nat, so their sums are exact.
_FIXED_POINT_SCALE = 4096
_TOKENS_PER_BATCH = 1_000_000
_NGRAMS_PER_BATCH = 32_768
_MIN_SHARDS = 8
_TEXT_BYTES_PER_SHARD = 6 * 1024**2
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# Blocks are tagged with their n-gram order and source shard, or _OWN_SHARD for a shard's own data.
# The raw counts, from which all orders are derived, have a dedicated tag.
_OWN_SHARD = -1
_COUNTS_TAG = (0, _OWN_SHARD)

# The token ids of distinct n-grams, and the count of each n-gram.
NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with ``weights`` for every training n-gram of length up to ``order``.

    ``outcomes`` is the vocabulary size plus one for the out-of-vocabulary token. ``floor`` is the
    log probability of that token, and the baseline to which the weights are added.
    """

    outcomes: int
    order: int
    floor: float
    weights: ShardedWeights


@dataclass(frozen=True)
class _SmoothingStats:
    """Global statistics shared by all shards: the :func:`_count_of_counts` of each n-gram order."""

    tallies: dict[int, np.ndarray]

    @property
    def outcomes(self) -> int:
        return int(self.tallies[1][:5].sum()) + 1 if self.tallies else 1

    @property
    def floor(self) -> float:
        backoff = float(self.backoff(1, self._all_tokens())) if self.tallies else 0
        return -math.log(self.outcomes) + backoff

    def backoff(self, n: int, sums: Sequence) -> np.ndarray:
        """Return the log backoff of each history, given the ``sums`` over its continuations."""
        return np.log(self._freed(n, sums) / sums[3])

    def interpolated(
        self, n: int, times: np.ndarray, sums: Sequence, lower_order_probs: np.ndarray
    ) -> tuple:
        """Return the probability and gain of each n-gram, given its lower-order probability."""
        discounted = times - np.array(self._discounts(n))[np.minimum(times, 3) - 1]
        backoff_mass = self._freed(n, sums) * lower_order_probs
        return (discounted + backoff_mass) / sums[3], np.log1p(
            discounted / backoff_mass
        )

    def single(self, times: np.ndarray) -> tuple:
        """Return the probability and gain of each unigram."""
        return self.interpolated(
            1, times, self._all_tokens(), np.array(1 / self.outcomes)
        )

    def _all_tokens(self) -> tuple:
        n1, n2, *n3_plus, total = self.tallies[1].tolist()
        return n1, n2, sum(n3_plus), total

    def _discounts(self, n: int) -> tuple[float, ...]:
        return discounts(*self.tallies[n][:4].tolist())

    def _freed(self, n: int, sums: Sequence) -> np.ndarray:
        return sum(
            discount * num_grams
            for discount, num_grams in zip(self._discounts(n), sums)
        )


def train_language_model(docs: DataFrame, order: int = 3) -> LanguageModel:
    """Train a model by counting and smoothing the n-grams of every line, without pruning.

    Texts are not truncated, and rare words stay in the vocabulary. Null and empty texts are
    ignored, and duplicate rows are counted each time. A model trained on an empty corpus gives
    every text a perplexity of 1.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")

    spark = docs.sparkSession
    texts = docs.select(sanitized_text().alias("text"))
    required_shards = math.ceil(total_text_bytes(texts) / _TEXT_BYTES_PER_SHARD)
    shards = max(required_shards, spark.sparkContext.defaultParallelism, _MIN_SHARDS)
    counts = (
        texts.rdd.mapPartitions(partial(_count_ngrams, order, shards))
        .mapPartitions(then_release_memory)
        .partitionBy(shards)
        .mapPartitions(_merge_count_blocks, preservesPartitioning=True)
        .mapPartitions(then_release_memory, preservesPartitioning=True)
        .persist(StorageLevel.DISK_ONLY)
    )
    # Delete each stage's shuffle files as soon as the next stage has been computed from them.
    try:
        count_stats = (
            counts.values()
            .flatMap(_higher_order_count_stats)
            .reduceByKeyLocally(np.add)
        )
        counts.cleanShuffleDependencies(blocking=True)
        emitted = counts.flatMap(partial(_emit_partial_sums, shards)).mapPartitions(
            then_release_memory
        )
        partial_sums = emitted.partitionBy(shards)
        reduced = partial_sums.mapPartitions(_reduce_partial_sums).mapPartitions(
            then_release_memory
        )
        sums = reduced.partitionBy(shards)
        count_stats |= (
            sums.values().flatMap(_unigram_count_stats).reduceByKeyLocally(np.add)
        )
        partial_sums.cleanShuffleDependencies(blocking=True)

        smoothing = _SmoothingStats(count_stats)
        weight_blocks = (
            union_copartitioned(counts, sums)
            .mapPartitions(
                partial(_compute_shard_weights, smoothing, shards),
                preservesPartitioning=True,
            )
            .mapPartitions(then_release_memory, preservesPartitioning=True)
        )
        weights = ShardedWeights(checkpoint_rdd(spark, weight_blocks), shards)
        sums.cleanShuffleDependencies(blocking=True)
    finally:
        counts.unpersist(blocking=True)
    return LanguageModel(smoothing.outcomes, order, smoothing.floor, weights)


def compute_log_perplexities(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the row ``key`` and per-token ``log_perplexity`` of each document that has tokens."""
    sums_df = sum_ngram_weights(
        docs.select(row_key().alias("key"), sanitized_text().alias("text")),
        word_ids,
        partial(_ngram_lookup_ids, model.order),
        model.weights,
        unit_below=0,
    )
    mean_weight = col("total") / col("units") / _FIXED_POINT_SCALE
    return sums_df.select("key", (-model.floor - mean_weight).alias("log_perplexity"))


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams seen 1 to 4 times."""
    count_of_counts = (n1, n2, n3, n4)
    if not all(count_of_counts):
        return _DEFAULT_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    estimated = tuple(
        k - (k + 1) * y * count_of_counts[k] / count_of_counts[k - 1] for k in (1, 2, 3)
    )
    return estimated if min(estimated) > 0 else _DEFAULT_DISCOUNTS


def _ngram_lookup_ids(order: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ids, one row per order, and the :func:`_shard_key` of each."""
    grams = np.array([*accumulate(ngram_windows(words, order), extended)])
    return grams, grams[np.minimum(np.arange(order), 1)]


def _count_ngrams(
    order: int, shards: int, rows: Iterator[Row]
) -> Iterator[tuple[int, Block]]:
    """Count the highest-order n-grams in each batch of texts, yielding blocks keyed by shard."""
    for batch in batch_by_size(
        (word_ids(row.text) for row in rows), len, _TOKENS_PER_BATCH
    ):
        tokens = np.array(ngram_windows(np.concatenate(batch), order))
        for shard, idx in group_by_shard(_shard_key(tokens), shards):
            yield shard, _encode_count_block(
                *_aggregate_counts([(tokens.take(idx, 1), np.ones_like(idx))])
            )


def _merge_count_blocks(records: Iterator[tuple[int, Block]]) -> Iterator[tuple]:
    """Merge a shard's counts into one block, incrementally so duplicates do not build up in memory."""
    parts, num_buffered, num_merged = [], 0, 0
    for shard, block in records:
        parts.append(_decode_count_block(block))
        num_buffered += len(parts[-1][1])
        if num_buffered > 2 * num_merged + _TOKENS_PER_BATCH:
            parts = [_aggregate_counts(parts)]
            num_buffered = num_merged = len(parts[0][1])
    if parts:
        yield shard, (*_COUNTS_TAG, _encode_count_block(*_aggregate_counts(parts)))


def _aggregate_counts(parts: list[NgramCounts]) -> NgramCounts:
    """Sum the counts per n-gram, sorted by the last token, then the preceding one, and so on.

    Clears ``parts`` in place to avoid holding two copies of the counts in memory.
    """
    tokens, counts = map(np.hstack, zip(*parts))
    parts.clear()
    sort_idx = np.arange(len(counts))
    for row in tokens[::-1]:
        sort_idx = sort_idx[argsort_hashes(row[sort_idx])]
    for row in (*tokens, counts):
        row[:] = row[sort_idx]
    starts = run_starts(*tokens)
    return tokens.take(starts, 1), np.add.reduceat(counts, starts)


def _encode_count_block(tokens: np.ndarray, times: np.ndarray) -> Block:
    row_vocabs, row_inverses = zip(*map(distinct_hashes, tokens))
    vocab, codes = distinct_hashes(np.concatenate(row_vocabs))
    row_codes = np.split(codes, np.cumsum([*map(len, row_vocabs)]))
    last_codes, *history_codes = map(np.take, row_codes, row_inverses)
    del row_inverses
    return pack_arrays(
        times, np.diff(vocab, prepend=0), np.diff(last_codes, prepend=0), *history_codes
    )


def _decode_count_block(block: Block) -> NgramCounts:
    counts, vocab_deltas, last_code_deltas, *history_codes = unpacked(block)
    return (
        np.cumsum(vocab_deltas)[
            np.array([np.cumsum(last_code_deltas), *history_codes])
        ],
        counts,
    )


def _counts_by_order(block: Block) -> dict[int, NgramCounts]:
    """Return a shard's counts by n-gram order, lowest first. Unigram counts are only partial.

    Lower orders use continuation counts, the number of distinct preceding tokens. An n-gram that
    starts a line keeps its raw count.
    """
    tokens, counts = _decode_count_block(block)
    by_order = {len(tokens): (tokens, counts)}
    for n in range(len(tokens) - 1, 0, -1):
        starts = run_starts(*tokens[:n])
        counts = np.add.reduceat(
            np.where(tokens[n - 1] == LINE_START, counts, 1), starts
        )
        tokens = tokens[:n].take(starts, 1)
        by_order = {n: (tokens, counts), **by_order}
    return by_order


def _count_of_counts(times: np.ndarray) -> np.ndarray:
    """Return the number of n-grams with counts of 1, 2, 3, 4 and 5+, then the sum of all counts."""
    return np.append(np.bincount(np.minimum(times, 5), minlength=6)[1:], times.sum())


def _higher_order_count_stats(message: tuple) -> list[tuple[int, np.ndarray]]:
    return [
        (n, _count_of_counts(counts))
        for n, (_, counts) in _counts_by_order(message[-1]).items()
        if n > 1
    ]


def _unigram_count_stats(message: tuple) -> list[tuple[int, np.ndarray]]:
    n, source_shard, block = message
    return (
        [(1, _count_of_counts(unpacked(block)[1]))]
        if (n, source_shard) == (1, _OWN_SHARD)
        else []
    )


def _aggregation_keys(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct aggregation keys, their shard keys, and each n-gram's index into them.

    Unigrams are aggregated by token, and higher-order n-grams by history.
    """
    ids = shard_keys = tokens[0]
    if len(tokens) > 1:
        # A history made of LINE_START tokens is not itself a scored n-gram. Key it by LINE_END,
        # which also occurs once per line.
        ids, shard_keys = (
            np.where(tokens[1] == LINE_START, LINE_END, history)
            for history in (reduce(extended, tokens[1:]), _shard_key(tokens[1:]))
        )
    ids, inverse = distinct_hashes(ids)
    shard_key_per_id = np.empty_like(ids)
    shard_key_per_id[inverse] = shard_keys
    return ids, shard_key_per_id, inverse


def _emit_partial_sums(shards: int, record: tuple) -> Iterator[tuple]:
    """Emit a shard's partial unigram counts and history sums, keyed by the shard that owns them.

    A history's sums are its number of continuations with counts of 1, 2 and 3+, and their total
    count.
    """
    source_shard, (_, _, block) = record
    for n, (tokens, counts) in _counts_by_order(block).items():
        ids, shard_keys, inverse = _aggregation_keys(tokens)
        terms = [counts] if n == 1 else [counts == 1, counts == 2, counts > 2, counts]
        partial_sums = [narrowed(np.bincount(inverse, term)) for term in terms]
        for shard, idx in group_by_shard(shard_keys, shards):
            payload = pack_arrays(
                np.diff(ids[idx], prepend=0), *(column[idx] for column in partial_sums)
            )
            yield shard, (n, source_shard, payload)
        del ids, shard_keys, inverse, terms, partial_sums


def _reduce_partial_sums(records: Iterator[tuple]) -> Iterator[tuple]:
    """Reduce the partial sums and send the totals to the owning shard and each source shard.

    Replies omit the ids: each source shard still has them and gets its totals in the same order.
    """
    received = defaultdict(dict)
    for shard, (n, source_shard, block) in records:
        received[shard, n][source_shard] = block
    for (shard, n), blocks in received.items():
        payloads = map(unpacked, blocks.values())
        id_deltas, *partial_sums = zip(
            *((deltas, *map(narrowed, columns)) for deltas, *columns in payloads)
        )
        ids, inverse = distinct_hashes(np.concatenate([*map(np.cumsum, id_deltas)]))
        sums = [
            narrowed(np.bincount(inverse, np.concatenate(parts)))
            for parts in partial_sums
        ]
        yield shard, (n, _OWN_SHARD, pack_arrays(np.diff(ids, prepend=0), *sums))
        for source_shard, idx in zip(
            blocks, np.split(inverse, np.cumsum([*map(len, id_deltas)]))
        ):
            yield source_shard, (
                n,
                shard,
                pack_arrays(*(column[idx] for column in sums)),
            )


def _compute_shard_weights(
    smoothing: _SmoothingStats, shards: int, records: Iterator[tuple]
) -> Iterator[tuple]:
    """Compute a shard's weight block from its counts and the reduced sums."""
    blocks = {}
    for shard, (n, source_shard, block) in records:
        blocks[n, source_shard] = block
    if blocks:
        terms = chain(
            _higher_order_gains(smoothing, shards, blocks),
            _unigram_and_backoff_terms(smoothing, blocks),
        )
        yield shard, build_weight_block(*_sum_terms_by_ngram(terms))


def _sum_terms_by_ngram(terms: Iterator[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-grams and the fixed-point sum of each n-gram's terms."""
    quantized = (
        (grams, np.rint(nats * _FIXED_POINT_SCALE).astype(np.int32))
        for grams, nats in terms
    )
    grams, values = map(np.concatenate, zip(*quantized))
    values = values[argsort_hashes(grams)]
    grams.sort()
    starts = run_starts(grams)
    grams = grams[starts]
    return grams, np.add.reduceat(values, starts, dtype=np.int64)


def _unigram_and_backoff_terms(
    smoothing: _SmoothingStats, blocks: dict[tuple, Block]
) -> Iterator[tuple]:
    """Yield the gains of the unigrams and the log backoffs of the histories this shard owns."""
    for n in smoothing.tallies:
        if (n, _OWN_SHARD) in blocks:
            id_deltas, *sums = unpacked(blocks[n, _OWN_SHARD])
            nats = smoothing.single(*sums)[1] if n == 1 else smoothing.backoff(n, sums)
            yield np.cumsum(id_deltas), nats


def _higher_order_gains(
    smoothing: _SmoothingStats, shards: int, blocks: dict[tuple, Block]
) -> Iterator[tuple]:
    """Yield the gains of a shard's n-grams of order 2 and higher."""
    if _COUNTS_TAG not in blocks:
        return
    by_order = _counts_by_order(blocks.pop(_COUNTS_TAG))
    for n in list(by_order):
        tokens, counts = by_order.pop(n)
        sums, inverse = _gather_reduced_sums(tokens, shards, blocks)
        if n == 1:
            probs, _ = smoothing.single(sums[0, inverse])
            continue
        probs = np.repeat(probs, np.diff(run_starts(*tokens[:-1]), append=len(counts)))
        for start in range(0, len(counts), _NGRAMS_PER_BATCH):
            batch = slice(start, start + _NGRAMS_PER_BATCH)
            batch_sums = sums[:, inverse[batch]]
            lower_order_probs = probs[batch]
            probs[batch], gain = smoothing.interpolated(
                n, counts[batch], batch_sums, lower_order_probs
            )
            yield reduce(extended, tokens[:, batch]), gain
        del sums, inverse


def _gather_reduced_sums(
    tokens: np.ndarray, shards: int, blocks: dict[tuple, Block]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the reduced sums for these n-grams, and each n-gram's column index into them."""
    shard_keys, inverse = _aggregation_keys(tokens)[1:]
    sums = np.empty((1 if len(tokens) == 1 else 4, len(shard_keys)), np.int64)
    for shard, idx in group_by_shard(shard_keys, shards):
        for row, received in zip(sums, unpacked(blocks.pop((len(tokens), shard)))):
            row[idx] = received
    return sums, inverse


def _shard_key(tokens: np.ndarray) -> np.ndarray:
    """Return each n-gram's shard key: the id of its last two tokens, or a unigram's own id."""
    return reduce(extended, tokens[:2])
