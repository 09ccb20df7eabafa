"""Find each restaurant's most similar menus by cosine similarity of their term weights.

Comparing all restaurants that share a term is quadratic, since nearly all share one. Instead, each
restaurant is indexed by its highest-weighted terms. The postings are sorted by term and weight and
split into equal-sized blocks, each searched by one task. Similarities are exact, but the
nearest-neighbour search is approximate.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    row_number,
    sort_array,
    sqrt,
    struct,
)

from shiftbite.operators.joins import lookup_join
from shiftbite.operators.sequences import with_row_number
from shiftbite.operators.sizes import estimate_task_count
from shiftbite.scratch import stage_as_parquet

_PAIR_KEYS = ["restaurant", "other_restaurant"]
_PAIR_SCHEMA = "restaurant string, other_restaurant string, similarity double"
_TERMS_PER_PRODUCT = 4096


def find_similar_menus(
    weights: DataFrame, top_k: int = 5, num_index_terms: int = 8, block_size: int = 1024
) -> DataFrame:
    """Return up to ``top_k`` neighbours per restaurant, and at least one if it shares any term.

    Increasing ``num_index_terms`` or ``block_size`` improves recall at a linear cost. Similarity
    uses all of a menu's terms; vector size is bounded by the vocabulary, not by the line count.
    """
    normalized = stage_as_parquet(_normalize_weights(weights))
    sorted_terms = sort_array(collect_list(struct("weight", "term")), asc=False)
    vectors = stage_as_parquet(
        normalized.groupBy("restaurant").agg(sorted_terms.alias("vector"))
    )
    postings = vectors.select(
        "restaurant", inline(F.slice("vector", 1, num_index_terms))
    )
    ranked = with_row_number(
        postings, [], ["term", desc("weight"), "restaurant"], "position"
    )
    members = ranked.select(
        "restaurant", floor(col("position") / block_size).alias("block")
    )
    scored_pairs = stage_as_parquet(
        members.distinct()
        .join(vectors, "restaurant")
        .select("block", "restaurant", "vector.term", "vector.weight")
        .repartition(estimate_task_count(vectors, growth=num_index_terms), "block")
        .groupBy("block")
        .applyInPandas(_make_block_search_fn(top_k), _PAIR_SCHEMA)
    )

    unmatched = vectors.join(
        scored_pairs.select("restaurant").distinct(), "restaurant", "left_anti"
    )
    if not unmatched.isEmpty():
        fallback_pairs = stage_as_parquet(
            _fallback_candidate_pairs(unmatched, normalized).distinct()
        )
        scored_pairs = scored_pairs.union(
            _compute_cosine_similarity(fallback_pairs, normalized)
        )

    rank_window = Window.partitionBy("restaurant").orderBy(
        desc("similarity"), "other_restaurant"
    )
    return (
        scored_pairs.groupBy(_PAIR_KEYS)
        .agg(F.round(F.max("similarity"), 12).alias("similarity"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_k)
    )


def _normalize_weights(weights: DataFrame) -> DataFrame:
    """L2-normalize each menu's weights, then drop terms that appear in only one menu."""
    norms = weights.groupBy("restaurant").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    shared_terms = weights.where(col("restaurants_with_term") > 1)
    # Round so that equal weights tie and block assignment is deterministic.
    return lookup_join(
        shared_terms, stage_as_parquet(norms), ["restaurant"], spread_by=["term"]
    ).selectExpr(
        "restaurant", "xxhash64(term) AS term", "round(weight / length, 13) AS weight"
    )


def _make_block_search_fn(top_k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the per-block search function as a closure, so executors don't need this package."""
    terms_per_product = _TERMS_PER_PRODUCT

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("restaurant")
        names = block["restaurant"].to_numpy()
        size = len(block)
        row_idx = np.repeat(np.arange(size), block["term"].map(len))
        terms, col_idx = np.unique(
            np.concatenate(block["term"].to_list()), return_inverse=True
        )
        values = np.concatenate(block["weight"].to_list())

        similarities = np.zeros((size, size))
        for start in range(0, len(terms), terms_per_product):
            chunk = np.zeros((size, min(terms_per_product, len(terms) - start)))
            in_chunk = (col_idx >= start) & (col_idx < start + terms_per_product)
            chunk[row_idx[in_chunk], col_idx[in_chunk] - start] = values[in_chunk]
            similarities += chunk @ chunk.T
        np.fill_diagonal(similarities, 0.0)

        neighbour_idx = np.argpartition(-similarities.round(12), min(top_k, size) - 1)[
            :, :top_k
        ]
        query_idx = np.repeat(np.arange(size), neighbour_idx.shape[1])
        neighbour_idx = neighbour_idx.ravel()
        pairs = pd.DataFrame(
            {"restaurant": names[query_idx], "other_restaurant": names[neighbour_idx]}
        )
        pairs = pairs.assign(similarity=similarities[query_idx, neighbour_idx])
        return pairs[pairs["similarity"] > 0]

    return search_block


def _fallback_candidate_pairs(unmatched: DataFrame, normalized: DataFrame) -> DataFrame:
    """Pair each unmatched menu with the menus that weight its top term highest and lowest."""
    posting = struct("weight", "restaurant")
    candidates = normalized.groupBy("term").agg(
        array(F.max(posting), F.min(posting))["restaurant"].alias("users")
    )
    top_terms = unmatched.select("restaurant", col("vector")[0]["term"].alias("term"))
    return (
        lookup_join(top_terms, candidates, ["term"], spread_by=["restaurant"])
        .select("restaurant", explode("users").alias("other_restaurant"))
        .where(col("restaurant") != col("other_restaurant"))
    )


def _compute_cosine_similarity(pairs: DataFrame, normalized: DataFrame) -> DataFrame:
    """Compute each pair's cosine similarity, looking up the shorter menu's terms in the longer."""
    term_counts = normalized.groupBy("restaurant").count().toDF("member", "words")
    members = pairs.withColumn("member", explode(array(*_PAIR_KEYS)))
    by_size = struct("words", "member")
    ordered_pairs = stage_as_parquet(
        lookup_join(members, term_counts, ["member"], spread_by=_PAIR_KEYS)
        .groupBy(_PAIR_KEYS)
        .agg(
            F.min(by_size)["member"].alias("shorter"),
            F.max(by_size)["member"].alias("longer"),
        )
    )
    terms = lookup_join(
        ordered_pairs,
        normalized.toDF("shorter", "term", "weight"),
        ["shorter"],
        _PAIR_KEYS,
        "inner",
    )
    return (
        lookup_join(
            terms,
            normalized.toDF("longer", "term", "other"),
            ["longer", "term"],
            _PAIR_KEYS,
            "inner",
        )
        .groupBy(_PAIR_KEYS)
        .agg(F.sum(col("weight") * col("other")).alias("similarity"))
    )
