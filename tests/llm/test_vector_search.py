"""Test exact and approximate vector search against brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from shiftbite.llm import exact_search, one_bit_search, queries
from shiftbite.llm.tiles import TilingConfig, recall
from tests.comparison import assert_same_rows, run_sql, values
from tests.llm.corpora import brute_force_top_k, create_embeddings_df, random_vectors

COLUMNS = ("query_id", "rank", "vec_id", "score")
SMALL_TILES = TilingConfig(queries=20, candidates=250)
INVALID_VECTORS = [
    (2000, None),
    (2010, [1.0, None]),
    (2020, [math.nan]),
    (2030, [-math.inf]),
    (None, [1.0]),
]


def random_vectors_with_duplicates(count: int, width: int) -> dict[int, np.ndarray]:
    vectors = random_vectors(count, width)
    return vectors | {vec_id: vectors[0] for vec_id in range(1, count, 3)}


def test_exact_search_matches_brute_force_with_ties_and_invalid_rows(spark):
    vectors = random_vectors_with_duplicates(600, 21) | {-10: np.zeros(21, np.float32)}
    short_row = (1000, [3.0, -2.0])
    embeddings_df = create_embeddings_df(
        spark, [*vectors.items(), (5, vectors[5]), short_row, *INVALID_VECTORS]
    )
    fixed_point_df = exact_search.to_fixed_point(embeddings_df, 1024)
    top_k_df = exact_search.exact_top_k(
        fixed_point_df.filter("vec_id % 10 = 0"), fixed_point_df, 7, 4, SMALL_TILES
    )

    vectors[1000] = np.pad(short_row[1], (0, 19))
    quantized = {
        vec_id: np.floor(1024 * v.astype(float)).astype(int)
        for vec_id, v in vectors.items()
    }
    assert values(top_k_df, *COLUMNS) == brute_force_top_k(quantized, 10, 7)


def test_exact_job_matches_reference_sql(spark, data_dir):
    input_dir = f"{data_dir}/sf0.1"
    expected = run_sql(queries.EXACT_NEIGHBOURS_SQL, input_dir)
    assert_same_rows(queries.exact_neighbours(spark, input_dir).toArrow(), expected)


def test_bounds_prune_most_candidates():
    vectors = [v.astype(float) for v in random_vectors(5000, 64).values()]
    shard = exact_search.ColumnarShard(pa.table({"embedding": vectors}), 64, 10, 8)
    candidates, _ = shard(vectors[0], np.arange(1, 5000))
    assert 10 <= len(candidates) < 500


def test_dot_product_raises_on_int64_overflow():
    shard = exact_search.ColumnarShard(pa.table({"embedding": [[2**40], [1]]}), 1, 1, 8)
    with pytest.raises(OverflowError):
        shard(np.array([2**30]), np.arange(2))


def test_approximate_search_has_high_recall_and_exact_scores(spark):
    vectors = random_vectors_with_duplicates(900, 70)
    embeddings_df = create_embeddings_df(
        spark, [*vectors.items(), (5, vectors[5]), (1000, [0.0] * 70), *INVALID_VECTORS]
    )
    index = one_bit_search.build_index(embeddings_df, sample_rows=100)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    actual = values(
        one_bit_search.find_nearest_neighbours(
            index, queries_df, 5, tiling=SMALL_TILES
        ),
        *COLUMNS,
    )

    vectors_f64 = {vec_id: v.astype(float) for vec_id, v in vectors.items()}
    expected = brute_force_top_k(vectors_f64, 10, 5)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        score == (vectors_f64[query_id] * vectors_f64[vec_id]).sum()
        for query_id, _, vec_id, score in actual
    )
    assert len(set(actual) & set(expected)) >= 0.97 * len(expected)
    assert [vec_id for query_id, _, vec_id, _ in actual if query_id == 10] == [
        0,
        1,
        4,
        7,
        13,
    ]


def test_error_bounds_hold_and_prune_most_vectors():
    vectors = np.array([*random_vectors(8000, 128).values()], float)
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(128, 128)))[0]
    quantizer = one_bit_search.Quantizer(vectors.mean(axis=0), rotation)
    codes, scale, deviation = quantizer.encode(vectors)
    columns = {"embedding": [*vectors], "code": [*codes.view(np.int64)]}
    table = pa.table({**columns, "scale": scale, "deviation": deviation})
    shard = one_bit_search.CodeShard(table, quantizer, k=10, deviations=2.5)
    query = vectors[0]
    errors = (
        (shard.estimates(query) - vectors @ query) / deviation / np.linalg.norm(query)
    )
    assert abs(errors.mean()) < 0.1 and 0.85 < errors.std() < 1.1
    assert len(shard(query, np.arange(1, 8000))[0]) < 800


def test_fewer_than_k_candidates_and_empty_table(spark):
    for rows, expected in [
        ({0: [1.0], 1: [-2.0]}, [(0, 1, 1, -2), (1, 1, 0, -2)]),
        ({}, []),
    ]:
        embeddings_df = create_embeddings_df(spark, rows)
        index = one_bit_search.build_index(embeddings_df)
        assert (
            values(
                one_bit_search.find_nearest_neighbours(index, embeddings_df), *COLUMNS
            )
            == expected
        )
        assert (
            values(exact_search.exact_top_k(embeddings_df, embeddings_df), *COLUMNS)
            == expected
        )


def test_approximate_job_has_high_recall(spark, data_dir):
    input_dir = f"{data_dir}/sf0.1"
    rows = queries.read_table(spark, input_dir, "embeddings").collect()
    ground_truth = brute_force_top_k(
        {row.vec_id: np.array(row.embedding) for row in rows}, 20, 20
    )
    neighbours_df = queries.approximate_neighbours(spark, input_dir)
    assert recall(neighbours_df, spark.createDataFrame(ground_truth, COLUMNS)) >= 0.98


def test_high_dimensional_vectors_use_smaller_tiles():
    tiling = TilingConfig(queries=100, candidates=1000, components=64_000)
    assert tiling.grid(200, 10_000, width=64) == (2, 10)
    assert tiling.grid(200, 10_000, width=6400) == (20, 1000)
    assert tiling.grid(0, 3, width=100_000) == (1, 3)
