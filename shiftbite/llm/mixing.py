"""Mix data sources according to target weights that vary over the course of training.

A source's schedule lists its weights at evenly spaced knots from time 0 to 1, with linear
interpolation between them. The integral of the schedule is the source's overall weight, which sets
its target word count; the integral up to a given time is its cumulative demand. Each source's
documents are arranged in a seeded random order, repeated once per epoch, and each document is
placed at the time when cumulative demand reaches its midpoint.

Only built-in Spark expressions are used, and nothing is collected or assumed to be small: there may
be millions of sources, and the data may be heavily skewed towards one of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    element_at,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shiftbite.llm.corpus import row_struct
from shiftbite.operators.sequences import with_row_number, with_running_total
from shiftbite.operators.sizes import get_shuffle_partitions
from shiftbite.scratch import stage_as_parquet

Schedule = Sequence[float]
# Takes one row per ``source`` and adds its ``schedule``, an array of at least two weights.
Scheduler = Callable[[DataFrame], DataFrame]

_WORD = r"[^\x20\x09-\x0D]+"
_SLICES_PER_PARTITION = 8


def schedule_by_name(
    schedules: Mapping[str | None, Schedule], default: Schedule = (0.0,)
) -> Scheduler:
    """Return a scheduler that looks up schedules by source name, falling back to ``default``."""

    def assign_schedules(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), _schedule_literal(schedule))
            for name, schedule in schedules.items()
        )
        return sources.withColumn(
            "schedule", coalesce(*cases, _schedule_literal(default))
        )

    return assign_schedules


def schedule_round_robin(*schedules: Schedule) -> Scheduler:
    """Return a round-robin scheduler over the sources, sorted by code point with nulls last."""

    def assign_schedules(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(
            sources, [], [col("source").asc_nulls_last()], "number"
        )
        schedule_index = ((col("number") - 1) % len(schedules)).cast("int")
        schedule = array(*map(_schedule_literal, schedules))[schedule_index]
        return numbered.withColumn("schedule", schedule).drop("number")

    return assign_schedules


@dataclass(frozen=True)
class Curriculum:
    """Configuration for source mixing.

    The mix targets ``budget`` times the corpus word count and repeats no source more than
    ``max_epochs`` times. A capped source's shortfall is redistributed among the other sources by
    weight, until none exceeds its cap.
    """

    scheduler: Scheduler
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def build_mix_plan(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return one row per input row, describing how often and when the document is sampled.

    The columns are ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, and ``positions``, the training time from 0 to 1 of each copy. Documents are never
    split, so a source deviates from its target by at most half of one document.

    A null source is treated as a separate source. Null and empty texts have size 0 and are never
    sampled. Duplicate rows and null ids count as separate documents. Empty input returns an empty
    result. The plan depends only on the rows and the seed, not on row order or partitioning.
    """
    return _compute_plan(docs, col("doc_id").alias("row"), curriculum).select(
        col("row").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        "positions",
    )


def mix_sources(
    docs: DataFrame, curriculum: Curriculum, position: str | None = None
) -> DataFrame:
    """Return one row per copy planned by :func:`build_mix_plan`, range-sorted into training order.

    The result has the columns of ``docs``, plus the training time in column ``position`` if given.
    """
    plan = _compute_plan(docs, row_struct(), curriculum)
    copies = plan.select("row", "source", explode("positions").alias("time"))
    position_cols = [col("time").alias(position)] if position else []
    doc_cols = [
        col("row")[name].alias(name) for name in docs.columns if name != position
    ]
    return copies.orderBy("time", "source").select(*doc_cols, *position_cols)


def _compute_plan(
    docs: DataFrame, payload_col: Column, curriculum: Curriculum
) -> DataFrame:
    """Compute positions with a two-level prefix sum: within a source's slices, then across them."""
    num_slices = get_shuffle_partitions(docs) * _SLICES_PER_PARTITION
    sized_docs = docs.select(
        payload_col,
        "source",
        coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long").alias("size"),
        xxhash64(lit(curriculum.seed), "doc_id", "text").alias("lot"),
    )
    # Use structs as join keys so that rows with a null source still match.
    slice_id = shiftright("lot", 64 - num_slices.bit_length()).alias("part")
    sliced_docs = sized_docs.select(
        "row", "size", "lot", struct("source", slice_id).alias("slice")
    )
    slice_sizes = stage_as_parquet(
        sliced_docs.groupBy("slice").agg(F.sum("size").alias("words"))
    )

    keyed_slices = slice_sizes.withColumn("key", struct("slice.source"))
    sources = keyed_slices.groupBy("key").agg(F.sum("words").alias("source_size"))
    targets = _with_targets(sources.withColumn("source", col("key.source")), curriculum)
    slice_start = F.sum("words").over(_cumulative_window("key", "slice.part")) - col(
        "words"
    )
    offsets = keyed_slices.withColumn("slice_start", slice_start).join(targets, "key")

    slice_midpoint = (
        F.sum("size").over(_cumulative_window("slice", "lot", "size")) - col("size") / 2
    )
    docs_with_offsets = sliced_docs.withColumn("middle", slice_midpoint).join(
        stage_as_parquet(offsets), "slice"
    )
    midpoints = transform(
        sequence(lit(0), lit(curriculum.max_epochs - 1)),
        lambda epoch: epoch * col("source_size") + col("slice_start") + col("middle"),
    )
    selected = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    return docs_with_offsets.withColumn(
        "positions", transform(selected, _time_of_demand)
    )


def _with_targets(sources: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add each source's ``schedule``, its cumulative ``areas`` at each knot, and its ``target``.

    Targets are ``min(cap, level * weight)``, as in water-filling. Sources saturate in order of
    ``cap / weight``. Each prefix of that order gives a candidate level, assuming that the prefix is
    saturated and the other sources share the remaining budget. The largest candidate is the true
    level, so no iteration is needed.
    """
    if curriculum.max_epochs < 1 or not curriculum.budget >= 0:
        raise ValueError("Need max_epochs >= 1 and budget >= 0")
    weighted_sources = stage_as_parquet(
        curriculum.scheduler(stage_as_parquet(sources))
        .withColumn("areas", _cumulative_areas(col("schedule")))
        .withColumn("weight", element_at("areas", -1))
        .withColumn("most", col("source_size") * curriculum.max_epochs)
    )
    sort_keys = [col("most") / col("weight"), "key"]
    # Decimal sums are exact, so the level does not depend on how the sources are partitioned.
    exact_weight = col("weight").cast("decimal(27, 15)")
    active_sources = weighted_sources.filter("weight > 0").withColumn(
        "share", exact_weight
    )
    totals = with_running_total(active_sources, [], sort_keys, "most", "most_so_far")
    totals = with_running_total(
        stage_as_parquet(totals), [], sort_keys, "share", "share_so_far", "shares"
    )

    budget = weighted_sources.agg(F.sum("source_size") * curriculum.budget).scalar()
    remaining_budget = budget - (col("most_so_far") - col("most"))
    remaining_weight = (col("shares") - col("share_so_far") + col("share")).cast(
        "double"
    )
    level = (
        totals.select(try_divide(remaining_budget, remaining_weight).alias("level"))
        .agg(F.max("level"))
        .scalar()
    )
    target = least(
        col("most").cast("double"), coalesce(level, lit(0.0)) * col("weight")
    )
    return weighted_sources.withColumn("target", target)


def _cumulative_areas(schedule: Column) -> Column:
    """Integrate the schedule from time 0 to each knot using the trapezoidal rule."""
    num_segments = size(schedule) - 1

    def append_area(areas: Column, knot: Column) -> Column:
        trapezoid = (schedule[knot - 1] + schedule[knot]) / 2 / num_segments
        return array_append(areas, element_at(areas, -1) + trapezoid)

    return aggregate(sequence(lit(1), num_segments), array(lit(0.0)), append_area)


def _time_of_demand(words: Column) -> Column:
    """Return the time when cumulative demand reaches ``words``, solving a quadratic between knots."""
    schedule = col("schedule")
    areas = col("areas")
    num_segments = size(schedule) - 1
    area = words / col("target") * col("weight")
    knot = size(
        F.filter(
            F.slice(areas, 2, num_segments - 1), lambda knot_area: knot_area < area
        )
    )
    remaining_area = (area - areas[knot]) * num_segments
    weight = schedule[knot]
    slope = schedule[knot + 1] - schedule[knot]
    weight_at_time = sqrt(
        greatest(weight * weight + 2 * slope * remaining_area, lit(0.0))
    )
    return (knot + 2 * remaining_area / (weight + weight_at_time)) / num_segments


def _cumulative_window(partition_col: str, *order_cols: str):
    return (
        Window.partitionBy(partition_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _schedule_literal(schedule: Schedule) -> Column:
    """Convert a schedule to an array literal. A single weight is treated as constant."""
    if not schedule or not all(0 <= weight < math.inf for weight in schedule):
        raise ValueError(
            f"A schedule needs finite weights of at least 0, not {schedule}"
        )
    weights = [float(weight) for weight in schedule]
    return lit(weights * 2 if len(weights) == 1 else weights)
