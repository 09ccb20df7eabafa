"""Small test corpora and embedding sets. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "size",
    "score",
    "fingerprint",
    "identity",
    "repeat",
    "time",
    "a.b",
]

_SUBJECTS = [
    "The baker",
    "A sailor",
    "Our neighbour",
    "The old clerk",
    "Her cousin",
    "One guest",
]
_VERBS = [
    "carried",
    "painted",
    "forgot",
    "repaired",
    "borrowed",
    "described",
    "sold",
    "found",
]
_OBJECTS = [
    "lamp",
    "basket",
    "window",
    "ladder",
    "kettle",
    "letter",
    "carpet",
    "bicycle",
    "clock",
]
_PLACES = [
    "in the yard",
    "at the market",
    "near the river",
    "on the stairs",
    "before dinner",
]


def prose(seed: int, sentences: int = 12) -> str:
    """Generate random sentences from a small grammar, with occasional line breaks."""
    choice = random.Random(seed).choice
    return "".join(
        f"{choice(_SUBJECTS)} {choice(_VERBS)} the {choice(_OBJECTS)} {choice(_PLACES)}."
        + choice("   \n")
        for _ in range(sentences)
    ).strip()


def create_documents_df(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents DataFrame from texts (IDs from 0) or (doc_id, text[, lang[, source]]) tuples."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    docs = spark.createDataFrame(
        rows_with_defaults, "doc_id long, text string, lang string, source string"
    )
    conflicting_columns = [lit(7).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return docs.coalesce(3).select(
        "*", length("text").cast("long").alias("n_chars"), *conflicting_columns
    )


def create_embeddings_df(spark: SparkSession, vectors: dict | list) -> DataFrame:
    """Create an embeddings DataFrame from a dict keyed by ID or from (vec_id, vector) pairs."""
    pairs = vectors.items() if isinstance(vectors, dict) else vectors
    rows = [
        (vec_id, v.tolist() if isinstance(v, np.ndarray) else v) for vec_id, v in pairs
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(3)
    return df.withColumns(dict.fromkeys(["score", "block", "shard", "code"], lit(7)))


def random_vectors(count: int, width: int, seed: int = 0) -> dict[int, np.ndarray]:
    """Generate clustered vectors with varying norms, keyed by ID."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(5, width))[rng.integers(5, size=count)] * 0.5
    points = (points + rng.normal(size=(count, width))) * rng.uniform(
        0.5, 2, size=(count, 1)
    )
    return dict(enumerate(points.astype(np.float32)))


def brute_force_top_k(
    vectors: dict[int, np.ndarray], query_stride: int, k: int
) -> list[tuple]:
    """Return the exact top-k neighbours by dot product for each ID divisible by ``query_stride``.

    Rows are (query_id, rank, vec_id, score) and exclude the query vector itself.
    """
    rows = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scores = [
            (-(vectors[query_id] * v).sum(), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        rows += [
            (query_id, rank, vec_id, -score.item()) for rank, (score, vec_id) in top_k
        ]
    return rows
