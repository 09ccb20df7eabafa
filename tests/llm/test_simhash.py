"""Test SimHash fingerprints, bit-sliced search and connected components against brute force."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from shiftbite.llm import simhash
from shiftbite.llm.bit_slices import find_spanning_edges
from shiftbite.llm.components import connected_components
from tests.comparison import values
from tests.llm.corpora import create_documents_df, prose


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in nodes}


def find_pairs_within_radius(fingerprints, radius):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


def random_walk_fingerprints(count: int, bits: list[int], seed: int) -> list[int]:
    rng = random.Random(seed)
    fingerprints = [random.Random(seed).getrandbits(64)]
    while len(set(fingerprints)) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(fingerprints))


@pytest.mark.parametrize(
    "text",
    ["", " \t\n", "One", "one TWO", "É é x\x0by\x1cz a b a b a b", prose(1, 12_000)],
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_bit_sliced_search_matches_brute_force_components_per_bucket(radius):
    fingerprints = random_walk_fingerprints(400, list(range(64)), radius)
    bucket_sizes = [1, 63, 2, 130, 64, 140]
    src, dst = find_spanning_edges(
        np.array(fingerprints, np.uint64), np.array(bucket_sizes), radius
    )
    offsets = list(itertools.accumulate(bucket_sizes, initial=0))
    expected = [
        p
        for s, e in itertools.pairwise(offsets)
        for p in find_pairs_within_radius(fingerprints[s:e], radius)
    ]
    assert find_connected_components(
        fingerprints, zip(src.tolist(), dst.tolist())
    ) == find_connected_components(fingerprints, expected)


def test_splitting_oversized_buckets_preserves_connectivity(spark_at_scale):
    skewed = random_walk_fingerprints(
        500, [bit for bit in range(64) if bit % 4 > 1], seed=3
    )
    fingerprints = np.array(skewed, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark_at_scale.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = simhash.find_hamming_edges(
        fingerprints_df, max_distance=2, bucket_rows=16
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*itertools.pairwise(chain), *((500, leaf) for leaf in range(100, 400))]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(components_df.collect()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(spark):
    base_text = prose(5, 3000)
    texts = [
        None,
        "",
        base_text,
        base_text.upper(),
        base_text + " The end.",
        prose(6),
        prose(6),
        prose(7),
        " ",
    ]
    rows = [
        *enumerate(texts),
        (7, prose(7)),
        (None, prose(6)),
        (None, prose(8)),
        (5, prose(9)),
    ]
    docs_df = create_documents_df(spark, rows)

    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(set(fingerprints), 2)
    )
    memberships = [
        (components[fp], doc_id)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    min_doc_ids = {group: doc_id for group, doc_id in sorted(memberships, reverse=True)}
    expected = [
        (doc_id, fp, min_doc_ids.get(components[fp]))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    actual = [
        (doc_id, fp % 2**64, group)
        for doc_id, fp, group in simhash.find_near_duplicate_groups(docs_df).collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [None, 0, 2, 5, 5, 7]


def test_deduplication_shuffles_texts_and_retained_ids_once_each(
    spark_at_scale, capsys
):
    simhash.drop_near_duplicates(
        create_documents_df(spark_at_scale, ["one", "two"])
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_empty_table(spark):
    assert simhash.find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
