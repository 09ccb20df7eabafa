"""Near-duplicate detection using SimHash fingerprints and an exact, bit-sliced Hamming search.

Fingerprints are deduplicated before the search, so any number of exact duplicates costs one row.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from shiftbite.llm.arrays import run_starts
from shiftbite.llm.bit_slices import unpack_bits, find_spanning_edges
from shiftbite.llm.components import connected_components
from shiftbite.llm.corpus import map_texts, row_key, row_struct
from shiftbite.operators.schema import union_all
from shiftbite.operators.sizes import get_shuffle_partitions
from shiftbite.scratch import stage_as_parquet

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_536
_ROWS_PER_TASK = 200_000


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    The text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words hashes to 0.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(itertools.islice(words, i, None) for i in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(
        batch := np.fromiter(itertools.islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        bit_counts += unpack_bits(batch).sum(axis=0, dtype=np.int32)
        num_shingles += len(batch)
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected
    component is identified by its smallest document id. The search is exact; ``bucket_rows`` only
    limits the work per task.

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. Rows with a null id are still assigned to a component, and ``component_id`` is null
    only if every id in the component is null. Empty input produces an empty result.
    """
    fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance, bucket_rows
    )
    return fingerprints.join(clusters, "fingerprint").select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    text, then by the remaining columns.
    """
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance, bucket_rows)
    # Plain join keys let the join reuse the window's shuffle. The hash distinguishes null from id 0.
    join_keys = ["number", "key"]
    non_null_id = coalesce("doc_id", lit(0)).alias("number")
    canonical = clusters.filter(col("first.fingerprint") == col("fingerprint")).select(
        "first.*"
    )
    keyed = docs.select(non_null_id, row_key().alias("key"), row_struct())
    window = Window.partitionBy(join_keys).orderBy(
        col("row").dropFields("text").cast("string")
    )
    deduped = keyed.withColumn("repeat", row_number().over(window)).filter("repeat = 1")
    return deduped.join(
        canonical.select(non_null_id, "key"), join_keys, "left_semi"
    ).select("row.*")


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values.

    The edges produce the same connected components as the set of all pairs within ``max_distance``.

    When the bits are split into ``max_distance + 2`` blocks, any such pair matches on at least two
    blocks, so each pair of blocks is used as a bucketing mask. Buckets larger than ``bucket_rows``
    are split recursively on their unmasked bits. This terminates because a bucket with few unmasked
    bits can only hold a few distinct values.
    """
    if not 0 <= max_distance < 63 or bucket_rows < 2 ** (max_distance + 1):
        raise ValueError(
            "Need max_distance >= 0 and bucket_rows >= 2 ** (max_distance + 1)"
        )
    bucket_keys = ["mask", "masked"]
    pending, masks, edge_dfs = (
        fingerprints.select("fingerprint", lit(0).alias("mask")),
        {0},
        [],
    )
    while masks:
        refined_masks = {mask: list(_refine_mask(mask, max_distance)) for mask in masks}
        bucketed = _assign_buckets(pending, refined_masks)
        sizes = stage_as_parquet(
            bucketed.groupBy(*bucket_keys).count().filter("count > 1")
        )
        within_limit = col("count") <= bucket_rows
        summary = sizes.agg(
            F.sum(when(within_limit, col("count"))),
            collect_set(when(~within_limit, col("mask"))),
        )
        row_count, masks = summary.first()
        searchable = bucketed.join(sizes.filter(within_limit), bucket_keys, "left_semi")
        edge_dfs.append(
            _find_edges_in_buckets(searchable, row_count or 0, max_distance)
        )
        if masks:
            pending = stage_as_parquet(
                bucketed.join(
                    sizes.filter(~within_limit), bucket_keys, "left_semi"
                ).drop("masked")
            )
    return union_all(edge_dfs)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and each fingerprint's canonical (``first``) component row."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    simhash = map_texts(partial(fingerprint, shingle_words=shingle_words), pa.int64())
    fingerprints = stage_as_parquet(
        docs.select("doc_id", row_key().alias("key"), simhash.alias("fingerprint"))
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key", "fingerprint")
    distinct = stage_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    roots = connected_components(
        find_hamming_edges(distinct, max_distance, bucket_rows)
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    canonical_by_root = stage_as_parquet(
        with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    )
    canonical_by_node = roots.join(canonical_by_root, "root").select(
        col("node").alias("fingerprint"), "leader"
    )
    clusters = distinct.join(canonical_by_node, "fingerprint", "left").select(
        "fingerprint", coalesce("leader", "first").alias("first")
    )
    return fingerprints, stage_as_parquet(clusters)


def _refine_mask(mask: int, max_distance: int) -> Iterator[int]:
    """Extend ``mask`` with each pair of blocks of its unmasked bits, as signed 64-bit integers."""
    free_bits = [
        -(2**63) if bit == 63 else 2**bit for bit in range(64) if not mask >> bit & 1
    ]
    blocks = [sum(free_bits[i :: max_distance + 2]) for i in range(max_distance + 2)]
    return (mask | left | right for left, right in itertools.combinations(blocks, 2))


def _assign_buckets(
    fingerprints: DataFrame, refined_masks: dict[int, list[int]]
) -> DataFrame:
    """Explode each fingerprint into one row per distinct refinement of its current masks."""
    mask_lookup = map_from_arrays(
        lit(list(refined_masks)).cast("array<long>"),
        array(*(lit(masks).cast("array<long>") for masks in refined_masks.values())),
    )
    exploded = fingerprints.select(
        "fingerprint", explode(mask_lookup[col("mask").cast("long")]).alias("mask")
    )
    exploded = exploded.distinct() if len(refined_masks) > 1 else exploded
    return exploded.withColumn("masked", col("fingerprint").bitwiseAND(col("mask")))


def _find_edges_in_buckets(
    bucketed: DataFrame, row_count: int, max_distance: int
) -> DataFrame:
    """Hash-partition whole buckets into tasks of bounded size and find the edges in each bucket."""

    def search_buckets(buckets: pa.Table) -> pa.Table:
        buckets = buckets.sort_by([("mask", "ascending"), ("masked", "ascending")])
        starts = run_starts(buckets["mask"].to_numpy(), buckets["masked"].to_numpy())
        values = buckets["fingerprint"].to_numpy().view(np.uint64)
        a, b = find_spanning_edges(
            values, np.diff(starts, append=len(values)), max_distance
        )
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    num_tasks = max(
        math.ceil(row_count / _ROWS_PER_TASK), get_shuffle_partitions(bucketed)
    )
    partitioned = bucketed.withColumn(
        "task", pmod(xxhash64("mask", "masked"), lit(num_tasks))
    )
    return partitioned.groupBy("task").applyInArrow(search_buckets, "a long, b long")
