"""Approximate inner-product search with randomly rotated one-bit codes (Gao and Long, 2024).

Each vector's residual from the centroid is randomly rotated and quantized to its sign bits. Two
scalars per vector convert the inner product of those bits with a query into an unbiased estimate
and an error bound. Only vectors whose upper bound reaches the current top-k exact scores are read
and reranked exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, lit, size, xxhash64

from shiftbite.llm.tiles import (
    TilingConfig,
    as_matrix,
    kth_largest,
    deduplicate_vectors,
    tiled_top_k,
)
from shiftbite.scratch import stage_as_parquet

_QUERY_BITS = 4


@dataclass(frozen=True)
class Quantizer:
    """A centroid and a rotation with orthonormal rows that maps to a multiple of 64 dimensions."""

    centre: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, scale, and standard deviation for a unit query."""
        rotated = (vectors - self.centre) @ self.rotation
        num_bits = rotated.shape[1]
        squared_norm = np.square(rotated).sum(axis=1)
        l1_norm = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norm, l1_norm, out=np.zeros_like(squared_norm), where=l1_norm > 0
        )
        deviation = np.sqrt(
            np.maximum(num_bits * scale**2 - squared_norm, 0) / (num_bits - 1)
        )
        return _pack_bits(rotated > 0), scale, deviation


@dataclass(frozen=True)
class OneBitIndex:
    """A quantizer and the vectors it encoded.

    ``rows`` has the columns ``vec_id``, ``embedding``, ``code``, ``scale`` and ``deviation``.
    """

    quantizer: Quantizer
    rows: DataFrame


def build_index(
    vectors: DataFrame, sample_rows: int = 4096, seed: int = 0
) -> OneBitIndex:
    """Encode every vector. Only the centroid is estimated from a sample of up to ``sample_rows``.

    Rows are dropped if the id is null, or if the vector is null, zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the smallest vector. Short vectors are padded.
    """
    valid_vectors = stage_as_parquet(_filter_nonzero_vectors(vectors))
    dim = valid_vectors.agg(F.max(size("embedding"))).first()[0] or 1
    sample = (
        valid_vectors.orderBy(xxhash64(lit(seed), "vec_id"))
        .limit(sample_rows)
        .toArrow()
    )
    centroid = as_matrix(sample["embedding"], dim).sum(axis=0) / max(len(sample), 1)
    gaussian_matrix = np.random.default_rng(seed).standard_normal(
        (64 * math.ceil(dim / 64), dim)
    )
    quantizer = Quantizer(centroid, np.linalg.qr(gaussian_matrix)[0].T)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, scale, deviation = quantizer.encode(
                as_matrix(batch["embedding"], dim)
            )
            offsets = np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1]
            code_array = pa.ListArray.from_arrays(offsets, codes.view(np.int64).ravel())
            names = [*batch.schema.names, "code", "scale", "deviation"]
            yield pa.record_batch([*batch.columns, code_array, scale, deviation], names)

    code_fields = "code array<long>, scale double, deviation double"
    schema = f"vec_id long, embedding array<double>, {code_fields}"
    return OneBitIndex(
        quantizer, stage_as_parquet(valid_vectors.mapInArrow(encode_batches, schema))
    )


def find_nearest_neighbours(
    index: OneBitIndex,
    queries: DataFrame,
    k: int = 20,
    deviations: float = 2.5,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query by inner product.

    The columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Scores are exact doubles. A
    true neighbour is missed only if its estimate is more than ``deviations`` standard deviations
    too low. Ties are broken by the smaller id, a query never matches its own id, and all candidates
    are returned if there are fewer than ``k``. Queries are filtered as in :func:`build_index`. The
    result is empty if either input is empty.
    """
    shard_factory = partial(
        CodeShard, quantizer=index.quantizer, k=k, deviations=deviations
    )
    dim = len(index.quantizer.centre)
    return tiled_top_k(
        stage_as_parquet(_filter_nonzero_vectors(queries)),
        index.rows,
        shard_factory,
        dim,
        k,
        tiling,
    )


class CodeShard:
    """Scores queries against the codes and vectors of one index shard."""

    def __init__(
        self, shard: pa.Table, quantizer: Quantizer, k: int, deviations: float
    ):
        dim, num_bits = quantizer.rotation.shape
        self._vectors = as_matrix(shard["embedding"], dim)
        self._codes = np.ascontiguousarray(
            as_matrix(shard["code"], num_bits // 64).view(np.uint64).T
        )
        self._ones = np.bitwise_count(self._codes).sum(axis=0, dtype=np.float64)
        self._scale = shard["scale"].to_numpy()
        self._margin = deviations * shard["deviation"].to_numpy()
        self._quantizer, self._k = quantizer, k

    def __call__(
        self, query: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rerank in growing batches, highest bound first, until no bound reaches the k-th score."""
        bounds = (self.estimates(query) + self._margin * np.linalg.norm(query))[rows]
        scored_rows = rows[:0]
        scores = np.zeros(0)
        batch_size = 8 * self._k
        while len(rows):
            in_batch = ~(bounds < kth_largest(bounds, min(batch_size, len(rows))))
            scored_rows = np.append(scored_rows, rows[in_batch])
            scores = np.append(
                scores, (self._vectors[rows[in_batch]] * query).sum(axis=1)
            )
            threshold = kth_largest(scores, min(self._k, len(scores)))
            remaining = np.flatnonzero(~in_batch & (bounds >= threshold))
            rows = rows[remaining]
            bounds = bounds[remaining]
            batch_size = 4 * batch_size
        return scored_rows, scores

    def estimates(self, query: np.ndarray) -> np.ndarray:
        """Estimate all inner products from popcounts of the codes AND the query's bit planes."""
        rotated = query @ self._quantizer.rotation
        min_value = rotated.min()
        step = (rotated.max() - min_value) / (2**_QUERY_BITS - 1) or 1.0
        levels = np.rint((rotated - min_value) / step).astype(np.uint8)
        bit_planes = _pack_bits(
            levels >> np.arange(_QUERY_BITS, dtype=np.uint8)[:, None] & 1
        )
        dot_products = np.zeros(len(self._ones), np.int32)
        for bit, plane in enumerate(bit_planes):
            dot_products += (
                np.bitwise_count(self._codes & plane[:, None]).sum(0, np.int32) << bit
            )
        query_sum = min_value * len(levels) + step * levels.sum()
        signed_sum = 2 * (min_value * self._ones + step * dot_products) - query_sum
        return self._scale * signed_sum + query @ self._quantizer.centre


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(
        "<u8"
    )


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return deduplicate_vectors(
        vectors.filter(exists("embedding", lambda x: x != 0)), "double"
    )
