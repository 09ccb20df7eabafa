"""Tiled top-k search of query vectors against all candidate vectors.

Queries are hash-partitioned into blocks and candidates into shards. Each task searches one block
against one shard (a tile of bounded size) and keeps ``k`` results per query, so neither side has
to be broadcast or fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

# Takes a query vector and the eligible shard row indices; returns the scored indices and scores.
SearchFunction = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TilingConfig:
    """Approximate per-task limits on queries, candidates and total vector ``components`` per side."""

    queries: int = 16_384
    candidates: int = 16_384
    components: int = 4 * 1024**2

    def grid(
        self, num_queries: int, num_candidates: int, width: int
    ) -> tuple[int, int]:
        """Return the number of query blocks and candidate shards. Wider vectors need more."""
        max_vectors = max(self.components // width, 1)
        num_blocks = math.ceil(num_queries / min(self.queries, max_vectors))
        num_shards = math.ceil(num_candidates / min(self.candidates, max_vectors))
        return max(num_blocks, 1), max(num_shards, 1)


def is_valid_vector(vector_col: str = "embedding") -> Column:
    """Return whether a row has a non-null id and a vector with no null or non-finite components."""
    all_finite = forall(
        vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    return col("vec_id").isNotNull() & coalesce(all_finite, lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with one row each, zero-padded or truncated to ``width``.

    Truncation is safe because components past ``width`` would only be multiplied by zero padding.
    """
    vectors = pc.list_slice(vectors, 0, width)
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def kth_largest(values: np.ndarray, k: int):
    """Return the ``k``-th largest value. Requires at least ``k`` values."""
    return np.partition(values, -k)[-k]


def tiled_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    build_index: Callable[[pa.Table], SearchFunction],
    width: int,
    k: int,
    tiling: TilingConfig,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``build_index`` indexes a shard and returns a search function, which must score at least the top
    ``k`` rows. Ties are broken by id, and a query never matches its own id. Scores have the same
    type as the vector components.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    score_type = queries.schema["embedding"].dataType.elementType.simpleString()
    score_dtype = {"bigint": np.int64, "double": np.float64}[score_type]

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [
            (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, score_dtype))
        ]
        if len(block) and len(shard):
            search = build_index(shard)
            ids = shard["vec_id"].to_numpy()
            vectors = as_matrix(block["embedding"], width)
            for query_id, vector in zip(block["vec_id"].to_numpy(), vectors):
                rows, scores = search(vector, np.flatnonzero(ids != query_id))
                if len(rows) > k:
                    meets_cutoff = scores >= kth_largest(scores, k)
                    rows = rows[meets_cutoff]
                    scores = scores[meets_cutoff]
                top_k = np.lexsort((ids[rows], -scores))[:k]
                results.append(
                    (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    num_blocks, num_shards = tiling.grid(queries.count(), candidates.count(), width)
    query_tiles = queries.withColumns(
        {
            "block": _hash_partition_id(num_blocks, "block"),
            "shard": _explode_partition_ids(num_shards),
        }
    )
    candidate_tiles = candidates.withColumns(
        {
            "block": _explode_partition_ids(num_blocks),
            "shard": _hash_partition_id(num_shards, "shard"),
        }
    )
    # Tiles are compute-heavy relative to their size, so Spark must not coalesce their partitions.
    num_partitions = min(4 * num_blocks * num_shards, 100_000)
    query_tiles, candidate_tiles = (
        df.repartition(num_partitions, "block", "shard").groupBy("block", "shard")
        for df in (query_tiles, candidate_tiles)
    )
    matches = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def deduplicate_vectors(vectors: DataFrame, component_type: str) -> DataFrame:
    """Return valid rows as ``vec_id`` and ``embedding``, keeping the minimum vector for each id."""
    valid_df = vectors.filter(is_valid_vector()).select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{component_type}>")
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth (query, match) pairs retrieved, or 1 if there are none."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


def _hash_partition_id(num_partitions: int, salt: str) -> Column:
    return pmod(xxhash64(lit(salt), "vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))
