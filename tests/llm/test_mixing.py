"""Test mixture targets against iterative reallocation, and positions against the schedule's CDF."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from shiftbite.llm import mixing, queries
from tests.llm.corpora import create_documents_df


def reference_mixture_allocation(sizes: dict, weights: dict, epochs: int) -> dict:
    capped_sources = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            epochs * sizes[source] for source in capped_sources
        )
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped_sources
        )
        targets = {s: remaining_budget * weights[s] / uncapped_weight for s in sizes}
        targets |= {s: epochs * sizes[s] for s in capped_sources}
        over_cap = {
            source for source in sizes if targets[source] > epochs * sizes[source]
        }
        if not over_cap:
            return targets
        capped_sources |= over_cap


def test_targets_are_reallocated_and_met_with_whole_documents(spark):
    rng = random.Random(0)
    doc_counts = {"B": 3, "a": 300, "b": 8, "c": 25, "é": 0, "ü": 60, None: 30}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, "w x\t" * rng.randint(1, 40), "en", s) for n, s in enumerate(sources)]
    rows += [
        (900, None, None, "é"),
        (901, " ", "en", "é"),
        (None, "w " * 5000, "en", "a"),
        rows[9],
    ]
    docs = create_documents_df(spark, rows)
    plan = mixing.build_mix_plan(docs, queries.CURRICULUM).collect()
    assert len(plan) == len(rows)

    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = reference_mixture_allocation(
        sizes, dict(zip(doc_counts, [5, 2, 1] * 3)), epochs=3
    )
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert len(row.positions) <= 3 and all(
            0 < position < 1 for position in row.positions
        )
        sampled_sizes[row.source] += row.size * len(row.positions)
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert sampled_sizes["B"] == 3 * sizes["B"]
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )

    mixed_df = mixing.mix_sources(
        docs.repartition(5), queries.CURRICULUM, position="when"
    )
    assert mixed_df.columns == [*docs.columns, "when"]
    samples = [(row.when, row.doc_id) for row in mixed_df.collect()]
    assert [position for position, _ in samples] == sorted(
        position for position, _ in samples
    )
    assert Counter(samples) == Counter(
        (position, row.doc_id) for row in plan for position in row.positions
    )


def test_positions_follow_inverse_cdf_of_each_schedule(spark):
    schedules = {"up": (0, 2), "down": (2, 0), "late": (0, 0, 4)}
    cdf_by_source = {
        "up": lambda t: t * t,
        "down": lambda t: 2 * t - t * t,
        "late": lambda t: (2 * t - 1) ** 2,
    }
    rows = [
        (n, "word", "en", source)
        for n, source in enumerate([*schedules, "unwanted"] * 50)
    ]
    curriculum = mixing.Curriculum(mixing.schedule_by_name(schedules), budget=0.75)
    plan = mixing.build_mix_plan(create_documents_df(spark, rows), curriculum)
    positions_by_source = defaultdict(list)
    for row in plan.collect():
        positions_by_source[row.source] += row.positions
    assert not positions_by_source["unwanted"]
    for source, cdf in cdf_by_source.items():
        cumulative_shares = [
            cdf(position) for position in sorted(positions_by_source[source])
        ]
        assert cumulative_shares == pytest.approx([(n + 0.5) / 50 for n in range(50)])


def test_handles_empty_input_and_null_text(spark):
    assert mixing.build_mix_plan(
        create_documents_df(spark, []), queries.CURRICULUM
    ).isEmpty()
    (row,) = mixing.build_mix_plan(
        create_documents_df(spark, [None]), queries.CURRICULUM
    ).collect()
    assert (row.size, row.target, row.positions) == (0, 0, [])


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="at least 0"):
        mixing.schedule_by_name({"web": (1, -1)})(create_documents_df(spark, []))
