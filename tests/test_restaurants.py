"""Test fuzzy name matching and graph algorithms against brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from shiftbite.operators import graphs, spelling
from shiftbite.plans import food, restaurants
from tests.comparison import get_expected_rows, values
from tests.inputs import item, order, write_inputs


@cache
def distance(first: str, second: str) -> int:
    a, b = (" ".join(name.lower().split()) for name in (first, second))
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
        prev_row = row
    return prev_row[-1]


@pytest.fixture(scope="module")
def misspelled(tmp_path_factory):
    """Synthetic names with typos, including lengths around the search's method-switch threshold."""
    rng = random.Random(3)

    def add_typos(name: str) -> str:
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", "a", "é", "🍜", "  "])
                + name[pos + rng.randint(0, 1) :]
            )
        return rng.choice([str.lower, str.upper])(name).strip() or "x"

    base_names = [
        "".join(rng.choices("abc金", k=size))
        for size in (1, 2, 3, 5, 9, 30, 63, 64, 65, 66, 90)
    ]
    order_names = [add_typos(base) for base in base_names for _ in range(9)] + [
        "Unknown",
        *base_names[::2] * 3,
    ]
    menu_names = [add_typos(base) for base in base_names for _ in range(3)]
    input_dir = write_inputs(
        tmp_path_factory.mktemp("names"),
        forkwing=[order(None, restaurant_name=name) for name in [*order_names, None]],
        menu=[item(name, "soup") for name in [*menu_names, None]],
    )
    return input_dir, Counter(order_names), set(menu_names)


def test_nearest_menu_name_matches_brute_force(spark_at_scale, misspelled):
    input_dir, order_counts, menu_names = misspelled
    expected = []
    for name in sorted(order_counts.keys() - menu_names - {"Unknown"}):
        edits, nearest = min(
            (distance(name, menu_name), menu_name) for menu_name in menu_names
        )
        expected.append(
            (
                name,
                order_counts[name],
                *((nearest, edits) if edits <= 2 else (None, None)),
            )
        )
    assert {row[3] for row in expected} == {0, 1, 2, None}
    matches = restaurants.unprofiled_restaurant_match(spark_at_scale, input_dir)
    assert values(matches, *matches.columns) == expected


def test_name_clusters_match_brute_force(spark, misspelled):
    input_dir, order_counts, menu_names = misspelled
    cluster_by_name = {name: {name} for name in order_counts.keys() | menu_names}
    for a, b in combinations(cluster_by_name, 2):
        if abs(len(a) - len(b)) < 6 and distance(a, b) <= 1:
            merged = cluster_by_name[a] | cluster_by_name[b]
            cluster_by_name.update(dict.fromkeys(merged, merged))
    expected = [
        (
            name,
            order_counts[name],
            min(cluster, key=lambda n: (-order_counts[n], n)),
            len(cluster),
        )
        for name, cluster in sorted(cluster_by_name.items())
    ]
    clusters = restaurants.restaurant_name_clusters(spark, input_dir)
    assert values(clusters, *clusters.columns) == expected


def test_long_common_prefix_yields_few_candidates_without_missing_matches(spark):
    prefix = "The Original And Only Family Run Harbourside Noodle And Dumpling Kitchen "
    rng = random.Random(1)
    samples = (rng.choices("abcdef", k=rng.randint(4, 7)) for _ in range(1000))
    suffixes = sorted(set(map("".join, samples)))
    names = enumerate(prefix + suffix for suffix in suffixes[::2])
    targets = spark.createDataFrame(names, ["rank", "target"])
    texts = spark.createDataFrame(
        [(prefix + suffix,) for suffix in suffixes[1::2]], ["text"]
    )
    candidate_pairs = set(
        map(tuple, spelling.candidates(texts, targets, reach=1).collect())
    )
    assert len(candidate_pairs) < 3 * len(suffixes)
    for suffix in suffixes[1::2]:
        match_ranks = [
            rank
            for rank, other in enumerate(suffixes[::2])
            if distance(suffix, other) == 1
        ]
        assert not match_ranks or (prefix + suffix, match_ranks[0]) in candidate_pairs


def test_misspelled_restaurant_uses_matched_profile(spark, tmp_path):
    names = ["Blue Door", "blue dor", "Blue Door", "Red Gate", None]
    input_dir = write_inputs(
        tmp_path,
        otter=[order(None, restaurant_name=name) for name in names],
        menu=[item("Blue Door", "soup"), item("Blue Door", "tea"), item(None, "soup")],
    )
    profiled = food.respelled_food_context(spark, input_dir)
    assert values(profiled, "menu_restaurant", "soup_ratio", by="source_seq") == [
        *[("Blue Door", 0.5)] * 3,
        *[(None, None)] * 2,
    ]


def test_long_chains_form_one_component_each(spark):
    edges = (
        spark.range(999)
        .where("id <> 600")
        .selectExpr("id AS source", "id + 1 AS target")
    )
    components = graphs.connected_components(edges).groupBy("component").count()
    assert values(components, "count") == [399, 601]


def test_switch_rank_matches_closed_form_solution(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(graphs, "_LINKS_PER_PART", 5)
    orders = (
        get_expected_rows("dated_orders", awkward_dir)
        .to_pandas()
        .query("restaurant != 'Unknown'")
    )
    orders = orders.sort_values(
        ["subject_id", "ordered_time", "source_no", "source_seq"]
    )
    names = sorted(set(orders.restaurant))
    switches = np.zeros((len(names), len(names)))
    for _, visits in groupby(orders.itertuples(), key=lambda row: row.subject_id):
        for a, b in pairwise(names.index(visit.restaurant) for visit in visits):
            switches[a, b] += a != b
    out_degree = switches.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_degree > 0, switches / np.maximum(out_degree, 1), 1 / len(names)
    )
    scores = np.linalg.solve(
        np.eye(len(names)) - 0.85 * transitions.T,
        np.full(len(names), 0.15 / len(names)),
    )

    ranked = (
        restaurants.restaurant_switch_rank(spark, awkward_dir)
        .toPandas()
        .sort_values("restaurant")
    )
    assert list(ranked.restaurant) == names
    assert list(ranked.switches_in) == list(switches.sum(axis=0))
    assert list(ranked.switches_out) == list(switches.sum(axis=1))
    assert ranked.score.to_numpy() == pytest.approx(scores, rel=1e-3)


def test_page_rank_redistributes_dangling_node_scores(spark):
    nodes = spark.createDataFrame([("alone",)], "node string")
    edges = spark.createDataFrame(
        [("a", "end", 3)], "source string, target string, weight long"
    )
    scores = values(graphs.page_rank(graphs.Graph(nodes, edges)), "score", by="node")
    assert scores == pytest.approx([1 / 3.85, 1 / 3.85, 1.85 / 3.85])
