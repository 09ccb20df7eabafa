"""Shuffle integer arrays between shards as compressed blocks.

One Spark row per n-gram would shuffle many times the size of the corpus. A block packs thousands
of n-grams into one pair RDD record, keyed by its shard id, which is also its partition index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import zstandard
from pyspark import RDD

from shiftbite.llm.arrays import run_starts, hash_integers

Block = list[list[bytes]]
Item = TypeVar("Item")

# Fixed overhead per item in a batch, measured in array elements. Empty items also incur it.
_ITEM_OVERHEAD = 16


def batch_by_size(
    items: Iterable[Item], size_of: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Yield batches of consecutive items, flushing each as soon as it reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_of(item) + _ITEM_OVERHEAD
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def group_by_shard(
    keys: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition ``keys``; return each non-empty shard with its keys' ascending indices."""
    shard_ids = ((hash_integers(keys) >> 32) * num_shards >> 32).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    starts = run_starts(shard_ids[order])
    return zip(shard_ids[order[starts]].tolist(), np.split(order, starts[1:]))


def union_copartitioned(first: RDD, second: RDD) -> RDD:
    """Union co-partitioned RDDs without a shuffle. In each shard, ``first`` precedes ``second``."""
    # Pickled shuffle batches deserialize like any others. Unless both RDDs declare the same
    # serializer, the union starts a second Python worker per task just to rebatch them.
    rewrapped_rdd = RDD(second._jrdd, second.context, second.context.serializer)
    rewrapped_rdd.partitioner = second.partitioner
    union_rdd = first.union(rewrapped_rdd)
    if union_rdd.partitioner is None:
        raise ValueError("Both sides must be partitioned into the same shards")
    return union_rdd


def pack_arrays(*arrays: np.ndarray) -> Block:
    """Split each array into byte planes, least significant first, and compress each separately."""
    # The savings come from entropy coding. Chance matches cost more to encode than literals.
    compressor = zstandard.ZstdCompressor(
        compression_params=zstandard.ZstdCompressionParameters.from_level(
            1, min_match=7, hash_log=6
        )
    )
    return [
        [compressor.compress(plane.tobytes()) for plane in _to_byte_planes(array)]
        for array in arrays
    ]


def unpacked(block: Block) -> list[np.ndarray]:
    """Decompress a block created by :func:`pack_arrays` back into its arrays."""
    return [_decompress_array(planes) for planes in block]


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    unsigned = values.astype("<u8")
    byte_width = max((int(unsigned.max()).bit_length() + 7) // 8, 1)
    return unsigned.view(np.uint8).reshape(-1, 8)[:, :byte_width].T


def _decompress_array(compressed: list[bytes]) -> np.ndarray:
    planes = [
        np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in compressed
    ]
    values = np.zeros(len(planes[0]), "<i8")
    for byte_index, plane in enumerate(planes):
        values.view(np.uint8)[byte_index::8] = plane
    return values
