"""Grouped counts, sums, means and exact quantiles, computed in a single pass.

Spark's exact ``percentile`` holds all of a group's values in one executor's memory. This module
first aggregates to a histogram, with one row per group and distinct value, which distributes skewed
groups across the cluster. Quantiles are then computed from the histogram's cumulative counts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    size,
    try_divide,
    when,
)

from shiftbite.functions.cells import as_column
from shiftbite.operators.sequences import with_running_total


@dataclass(frozen=True)
class Measure:
    """A two-phase aggregate: ``partials`` are computed per histogram row and merged by ``final``.

    ``splits`` are extra grouping columns for the histogram, passed to ``final`` after the partials.
    """

    partials: Sequence[Column]
    final: Callable[..., Column]
    splits: Sequence[Column] = ()


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(value), lit(0))


def count(value: Column | str = "*") -> Measure:
    """Return a measure that counts rows, or the non-null values of a column."""
    return Measure([F.count(value)], sum_or_zero)


def total(value: Column | str) -> Measure:
    """Return a measure for the sum of the values, or 0 if there are none."""
    return Measure([F.sum(value)], sum_or_zero)


def mean(value: Column | str) -> Measure:
    """Return a measure for the mean of the non-null values, or null if there are none."""
    return Measure(
        [F.sum(value), F.count(value)],
        lambda sums, counts: try_divide(F.sum(sums), F.sum(counts)),
    )


def max_measure(value: Column | str) -> Measure:
    """Return a measure for the maximum value, or null if there are no values."""
    return Measure([F.max(value)], F.max)


def count_distinct_measure(value: Column | str) -> Measure:
    """Return a measure that counts the distinct values of a low-cardinality column."""
    # Collecting a set per histogram row would force sort aggregation instead of hash aggregation.
    return Measure(
        [], lambda split: size(collect_set(split)).cast("long"), [as_column(value)]
    )


def summary_stat_measures(*names: str) -> dict[str, Measure]:
    """Return count, mean, median and sum measures of the quantile column, keyed by ``names``.

    All four are derived from the histogram itself, which keeps its rows as narrow as possible.
    """
    value_count = col("_times")
    weighted_value = col("_value") * col("_times")
    measures = (
        Measure([], lambda: sum_or_zero(value_count)),
        Measure([], lambda: try_divide(F.sum(weighted_value), F.sum(value_count))),
        median(),
        Measure([], lambda: sum_or_zero(weighted_value)),
    )
    return dict(zip(names, measures, strict=True))


def quantile(probability: float) -> Measure:
    """Return a measure for a linearly interpolated quantile of the quantile column, ignoring nulls."""
    # Keep the position, probability * (n - 1), as a fraction so rounding cannot select an adjacent value.
    fraction = Fraction(str(probability))
    scaled_position = (col("_all") - 1) * fraction.numerator
    scale = fraction.denominator
    lower = F.min(when(col("_up_to") * scale > scaled_position, col("_value")))
    upper = F.min(when((col("_up_to") - 1) * scale >= scaled_position, col("_value")))
    return Measure(
        [], lambda: lower + (upper - lower) * (F.max(scaled_position) % scale / scale)
    )


def median() -> Measure:
    """Return a measure for the exact median of the quantile column, ignoring nulls."""
    return quantile(0.5)


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    quantile_col: Column | str,
    split_groups: bool = False,
    frequency: Column | str | None = None,
) -> DataFrame:
    """Aggregate to one row per group and one column per measure, with quantiles of ``quantile_col``.

    By default each group's histogram is sorted in a single task, spilling if necessary. Its size is
    bounded by the value range, in cents or seconds, regardless of row count. ``split_groups``
    distributes that sort at the cost of three more histogram shuffles, which is cheap with few
    groups and necessary when nearly all values are distinct. ``frequency`` is a positive integer
    weight for each row in the quantiles.
    """
    partials = {
        name: {
            f"_{name}_{index}": partial
            for index, partial in enumerate(measure.partials)
        }
        for name, measure in measures.items()
    }
    splits = {
        name: {
            f"_{name}_split_{index}": split
            for index, split in enumerate(measure.splits)
        }
        for name, measure in measures.items()
    }
    split_columns = [
        split.alias(alias)
        for columns in splits.values()
        for alias, split in columns.items()
    ]
    value = as_column(quantile_col)
    value_count = F.count(value)
    if frequency is not None:
        value_count = sum_or_zero(when(value.isNotNull(), as_column(frequency)))
    histogram = df.groupBy(*keys, value.alias("_value"), *split_columns).agg(
        value_count.alias("_times"),
        *(
            partial.alias(alias)
            for columns in partials.values()
            for alias, partial in columns.items()
        ),
    )
    if split_groups or not keys:
        cumulative = with_running_total(
            histogram, keys, ["_value"], "_times", "_up_to", "_all"
        )
    else:
        running_window = Window.partitionBy(*keys).orderBy("_value")
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        cumulative = histogram.withColumns(
            {
                "_up_to": F.sum("_times").over(running_window),
                "_all": F.sum("_times").over(full_window),
            }
        )
    return cumulative.groupBy(*keys).agg(
        *(
            measure.final(*partials[name], *splits[name]).alias(name)
            for name, measure in measures.items()
        )
    )
