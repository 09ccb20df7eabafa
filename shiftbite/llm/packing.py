"""Pack tokenized documents into training sequences with first-fit decreasing bin packing."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    least,
    lit,
    nanvl,
    octet_length,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from shiftbite.llm.arrays import positions_within_runs, run_starts
from shiftbite.llm.corpus import row_key, sanitized_text
from shiftbite.llm.memory import release_memory, then_release_memory
from shiftbite.llm.tokenizing import ID_BYTES, TextEncoder, pack_token_ids
from shiftbite.scratch import stage_as_parquet

# Per-row overhead added to the text size, so that groups of tiny documents also stay bounded.
_ROW_OVERHEAD_BYTES = 16
# Up to this many duplicates of a document are guaranteed to land in different sequences.
_INTERLEAVE_ROUNDS = 4
# Duplicates of a row are salted across groups once they would exceed this fraction of a group.
_HOT_KEY_SHARE = 1 / 8
_MOST_BROADCAST_KEYS = 1_000_000
_MAX_TIME_BUCKETS = 1000
_BATCH_BYTES = 4 * 1024**2
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "key": pa.int64(),
        "salt": pa.int64(),
        "stretch": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length to the first bin that fits it; return the bin indices and offsets.

    The bins' free capacities are the leaves of a max tournament tree, so finding a bin and updating
    the tree each take logarithmic time.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    max_free = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (max_free[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - max_free[node])
        max_free[node] -= length
        while node := node // 2:
            max_free[node] = max(max_free[2 * node], max_free[2 * node + 1])
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    group_bytes: int = 4 * 1024**2,
    seed: int = 0,
    position: str | None = None,
    stretches: int = 100,
) -> DataFrame:
    """Tokenize documents and pack all their tokens into sequences of at most ``capacity`` tokens.

    A document's tokens, followed by ``eos_id``, are split only if they exceed ``capacity``. Pieces
    are partitioned by a seeded hash into groups of about ``group_bytes`` of text, and each group is
    packed independently, longest piece first. Ties are broken by a hash of id and text, then by
    start offset.

    To preserve a curriculum, set ``position`` to the column holding each row's training time from 0
    to 1. Time is then divided into ``stretches`` equal buckets, each with its own groups, and
    sequence ids increase from one bucket to the next. Null and NaN times are treated as 0, and
    out-of-range times are clamped.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``,
    ``doc_tokens``, ``ids`` (little-endian 32-bit integers), ``sequence_id`` (unique but not
    consecutive) and ``offset`` within the sequence.

    A null or empty text yields only the EOS token. Duplicate rows are packed as separate documents
    and spread across sequences. Rows with a null id are also packed as separate documents. Empty
    input returns an empty result.
    """
    if capacity < 1 or group_bytes < 1:
        raise ValueError("capacity and group_bytes must be positive")
    if not 1 <= stretches <= _MAX_TIME_BUCKETS:
        raise ValueError(f"stretches must be from 1 to {_MAX_TIME_BUCKETS}")
    # A reused Python worker retains its copy of the broadcast, including the word cache inside it.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (Path(tokenizer_path).read_text("utf-8"), {})
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _tokenize_into_pieces(
            batches, TextEncoder(*tokenizer_broadcast.value), eos_id, capacity
        )
        return then_release_memory(_to_record_batches(pieces))

    def pack_pieces(pieces: pa.Table) -> pa.Table:
        packed = _pack_group(pieces, capacity)
        # This task does not use the broadcast, so its worker has just dropped the word cache.
        release_memory()
        return packed

    key_cols = (
        row_key().alias("key"),
        _time_bucket(position, stretches).alias("stretch"),
    )
    group_counts, hot_keys = _group_counts_and_hot_keys(
        docs.select(*key_cols, "text"), group_bytes
    )
    texts = docs.select(
        col("doc_id").cast("long"), *key_cols, sanitized_text().alias("text")
    )
    piece_fields = "start long, length long, doc_tokens long, ids binary"
    return (
        texts.join(hot_keys, ["key", "stretch"], "left")
        .mapInArrow(
            tokenize_batches,
            f"doc_id long, key long, salt long, stretch int, {piece_fields}",
        )
        .withColumn("group", _group(group_counts, seed))
        .groupBy("group")
        .applyInArrow(
            pack_pieces, f"doc_id long, {piece_fields}, sequence_id long, offset long"
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Assemble the output of :func:`pack_documents` into one row per training sequence.

    Each row has the packed ``ids``, the number of non-padding ``tokens``, and the start ``offsets``
    of its pieces, for building the attention mask. A sequence is padded to ``capacity`` unless its
    length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("tokens"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_bytes = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity) * ID_BYTES
    )
    padded_ids = rpad(ids, padded_bytes.cast("int"), lit(pack_token_ids([pad_id])))
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "tokens",
        col("pieces.offset").alias("offsets"),
    )


def _time_bucket(position: str | None, stretches: int) -> Column:
    if position is None:
        return lit(0)
    time = nanvl(col(position).cast("double"), lit(0.0))
    return least(greatest(time * stretches, lit(0)), lit(stretches - 1)).cast("int")


def _group(group_counts: Sequence[int], seed: int) -> Column:
    """Hash each piece to a group in its time bucket. Group ids increase from bucket to bucket."""
    first_group, num_groups = (
        lit(values)[col("stretch")]
        for values in ([0, *accumulate(group_counts)], group_counts)
    )
    return first_group + pmod(xxhash64(lit(seed), "key", "salt", "start"), num_groups)


def _group_counts_and_hot_keys(
    texts: DataFrame, group_bytes: int
) -> tuple[list[int], DataFrame]:
    """Return the number of groups per time bucket, and the hot keys that would skew a group.

    Duplicates are counted globally, because small per-task counts can add up over many tasks. The
    hot keys get a broadcast hint if there are few enough of them, and otherwise use a shuffle join.
    """
    row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES
    by_key = texts.groupBy("key", "stretch")
    key_stats = stage_as_parquet(
        by_key.agg(F.count("*").alias("copies"), F.sum(row_bytes).alias("bytes"))
    )
    is_hot_key = (col("copies") > _INTERLEAVE_ROUNDS) & (
        col("bytes") > group_bytes * _HOT_KEY_SHARE
    )
    bucket_stats = (
        key_stats.groupBy("stretch").agg(F.sum("bytes"), count_if(is_hot_key)).collect()
    )
    groups_per_bucket = {
        bucket: math.ceil(num_bytes / group_bytes)
        for bucket, num_bytes, _ in bucket_stats
    }
    group_counts = [
        groups_per_bucket.get(bucket, 1)
        for bucket in range(max(groups_per_bucket, default=0) + 1)
    ]
    num_hot_keys = sum(count for _, _, count in bucket_stats)
    hot_keys = key_stats.filter(is_hot_key).select(
        "key", "stretch", lit(True).alias("crowded")
    )
    return group_counts, (
        broadcast(hot_keys) if num_hot_keys <= _MOST_BROADCAST_KEYS else hot_keys
    )


def _pack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack one group with first-fit decreasing.

    Duplicate pieces would end up adjacent, so they are spread round-robin over separate rounds.
    """
    key_cols = ["key", "start"]
    pieces = pieces.sort_by(
        [("length", "descending"), *((name, "ascending") for name in key_cols)]
    )
    starts = run_starts(*(pieces[name].to_numpy() for name in key_cols))
    rounds = (
        positions_within_runs(np.diff(starts, append=len(pieces))) % _INTERLEAVE_ROUNDS
    )
    lengths = pieces["length"].to_numpy()
    sequence_ids = (pieces["group"].to_numpy() * _INTERLEAVE_ROUNDS + rounds) << 32
    offsets = np.zeros_like(lengths)
    for round_id in range(_INTERLEAVE_ROUNDS):
        bins, offsets[rounds == round_id] = first_fit(
            lengths[rounds == round_id].tolist(), capacity
        )
        sequence_ids[rounds == round_id] += np.array(bins, np.int64)
    return (
        pieces.drop_columns(["key", "salt", "stretch", "group"])
        .append_column("sequence_id", pa.array(sequence_ids))
        .append_column("offset", pa.array(offsets))
    )


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch], encode: TextEncoder, eos_id: int, capacity: int
) -> Iterator[tuple]:
    """Yield rows matching ``_PIECE_SCHEMA``. Hot keys are salted to spread them across groups."""
    eos_bytes = pack_token_ids([eos_id])
    key_counts = Counter()
    partition_id = TaskContext.get().partitionId()
    for batch in batches:
        metadata = zip(
            *(
                batch[name].to_pylist()
                for name in ("doc_id", "key", "stretch", "crowded")
            )
        )
        for (doc_id, key, bucket, is_hot_key), text in zip(metadata, batch["text"]):
            ids = encode(text.as_py()) + eos_bytes
            num_tokens, salt = len(ids) // ID_BYTES, 0
            if is_hot_key:
                key_counts[key] += 1
                salt = (partition_id << 32) + key_counts[key]
            for start in range(0, num_tokens, capacity):
                piece = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                yield doc_id, key, salt, bucket, start, len(
                    piece
                ) // ID_BYTES, num_tokens, piece


def _to_record_batches(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for piece in pieces:
        rows.append(piece)
        buffered_bytes += len(piece[-1]) + 8 * _ROW_OVERHEAD_BYTES
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)
