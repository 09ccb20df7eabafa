"""Exact top-k inner-product search using branch and bound over a columnar layout."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, size, transform
from pyspark.sql.types import IntegralType

from shiftbite.llm.tiles import (
    TilingConfig,
    as_matrix,
    is_valid_vector,
    deduplicate_vectors,
    tiled_top_k,
)
from shiftbite.scratch import stage_as_parquet

# Tolerance for floating-point rounding in the bounds, as a fraction of the maximum possible score.
_BOUND_TOLERANCE = 1e-9


def to_fixed_point(vectors: DataFrame, scale: int) -> DataFrame:
    """Drop invalid vectors and quantize each component x to the integer ``floor(scale * x)``."""
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return vectors.filter(is_valid_vector()).select(
        "vec_id", quantized.alias("embedding")
    )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_dimensions: int = 8,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Scores are integers if both inputs are integral, and doubles otherwise. Ties go to the smaller
    id, and a query never matches its own id. With fewer than ``k`` candidates, all are returned.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the smallest vector. Short vectors are zero-padded. If either input
    is empty, so is the result. Integer inputs whose products could overflow 64 bits raise an error.
    """
    inputs = (queries, candidates)
    element_types = (df.schema["embedding"].dataType.elementType for df in inputs)
    common_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = (
        stage_as_parquet(deduplicate_vectors(df, common_type)) for df in inputs
    )
    width = candidates.agg(F.max(size("embedding"))).first()[0] or 1
    build_shard = partial(
        ColumnarShard, width=width, k=k, block_dimensions=block_dimensions
    )
    return tiled_top_k(queries, candidates, build_shard, width, k, tiling)


class ColumnarShard:
    """Candidate vectors stored as one array per dimension, with suffix norms for each block."""

    def __init__(self, shard: pa.Table, width: int, k: int, block_dimensions: int):
        self._columns = np.ascontiguousarray(as_matrix(shard["embedding"], width).T)
        self._starts = np.arange(0, width, block_dimensions)
        self._remaining = self._remaining_norms(self._columns)
        self._k = k
        self._block_dimensions = block_dimensions

    def __call__(
        self, query: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unpruned rows, which include the top ``k``, and their exact scores.

        Before each block after the first, the current top ``k`` rows are fully scored to set the
        pruning threshold. By Cauchy-Schwarz, a row's score can grow by at most its suffix norm
        times the query's. Rows whose upper bound is below the threshold are pruned, and their
        remaining dimensions are never read.
        """
        query_suffix_norms = self._remaining_norms(query)
        max_score = query_suffix_norms[0] * self._remaining[0, rows].max(initial=0)
        if query.dtype.kind == "i" and max_score >= 2**63:
            raise OverflowError(
                "Inner products may not fit 64 bits; use a smaller scale"
            )
        scores = np.zeros(len(rows), query.dtype)
        threshold = -np.inf
        for block, start in enumerate(self._starts):
            if block and len(rows) > self._k:
                top_idx = np.argpartition(scores, -self._k)[-self._k :]
                full_scores = (
                    scores[top_idx]
                    + query[start:] @ self._columns[start:, rows[top_idx]]
                )
                threshold = max(
                    threshold, full_scores.min() - _BOUND_TOLERANCE * max_score
                )
                upper_bounds = scores + query_suffix_norms[block] * self._remaining[
                    block
                ].take(rows)
                keep_idx = np.flatnonzero(upper_bounds >= threshold)
                rows, scores = rows[keep_idx], scores[keep_idx]
            for dimension in range(
                start, min(start + self._block_dimensions, len(query))
            ):
                scores += query[dimension] * self._columns[dimension].take(rows)
        return rows, scores

    def _remaining_norms(self, columns: np.ndarray) -> np.ndarray:
        squared_norms = np.add.reduceat(
            np.square(columns, dtype=np.float64), self._starts, axis=0
        )
        return np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
