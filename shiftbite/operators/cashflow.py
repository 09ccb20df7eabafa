"""Measure the effect of payday and the rent due date on spending."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofmonth,
    lit,
    row_number,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from shiftbite.functions.calendar import (
    PAYDAY,
    RENT_DUE_DAY,
    days_since_payday,
    days_until_rent,
    pay_cycle_columns,
    rent_cycle_columns,
)
from shiftbite.operators.cleaning import filter_dated_with_total
from shiftbite.operators.joins import lookup_join
from shiftbite.operators.schema import (
    PERSON_KEY,
    find_first_column,
    explode_cases,
    cast_to_double,
    parse_timestamp_columns,
)
from shiftbite.operators.summaries import summarize, summary_stat_measures
from shiftbite.scratch import stage_as_parquet

MEASURES = ("total_paid", "food_cost")

# Maps each date bucket column to the short name used in its summary table names.
CYCLES = {
    "is_payday": "payday",
    "days_since_payday": "paycycle",
    "is_near_rent_due": "near_rent",
    "day_of_month": "day_of_month",
}
SUMMARY_TABLES = {
    f"kpi_{short_name}_{measure}": (cycle, measure)
    for cycle, short_name in CYCLES.items()
    for measure in MEASURES
}

# Maps each tested effect to the flag column that marks its orders.
EFFECTS = {"payday": "is_payday", "near_rent": "is_near_rent_due"}

# Target number of amounts each task groups and sorts when computing medians.
_AMOUNTS_PER_TASK = 1_000_000


def with_cycles(
    orders: DataFrame, payday: int = PAYDAY, due_day: int = RENT_DUE_DAY
) -> DataFrame:
    """Add pay and rent cycle columns from ``order_date``, or from ``ordered_time`` if absent."""
    date_column = find_first_column(
        orders, ["order_date", "ordered_time"], "The orders table"
    )
    return (
        parse_timestamp_columns(orders, ["ordered_time"])
        .withColumn("order_date", col(date_column).try_cast("date"))
        .withColumns(
            {
                **pay_cycle_columns("order_date", payday),
                **rent_cycle_columns("order_date", due_day),
            }
        )
    )


def cycle_summaries(
    orders: DataFrame,
    by: Sequence[str] = PERSON_KEY,
    cycles: Sequence[str] = tuple(CYCLES),
) -> DataFrame:
    """Compute count, mean, median and sum of both measures per cycle and bucket in one pass.

    Expects dated orders from :func:`with_cycles`. The ``orders`` output column counts non-null
    amounts, not rows.
    """

    # Measures and cycles are encoded as integer indexes until the final select.
    def build_stack_expr(
        names: Sequence[str], index_column: str, value_column: str
    ) -> str:
        pairs = ", ".join(f"{index}, {name}" for index, name in enumerate(names))
        return f"stack({len(names)}, {pairs}) AS ({index_column}, {value_column})"

    histogram = (
        cast_to_double(orders, MEASURES)
        .selectExpr(*by, *cycles, build_stack_expr(MEASURES, "measure", "amount"))
        .groupBy(*by, "measure", *cycles, "amount")
        .count()
    )
    # Expand the histogram per cycle only after its last shuffle. Rows per person are bounded by the
    # calendar and the range of amounts. Spark would size partitions by compressed bytes before the
    # expansion, giving each task millions of amounts, so size them by row count instead.
    if by:
        histogram = stage_as_parquet(histogram)
        num_partitions = math.ceil(histogram.count() * len(cycles) / _AMOUNTS_PER_TASK)
        parallelism = orders.sparkSession.sparkContext.defaultParallelism
        histogram = histogram.repartition(
            max(num_partitions, parallelism), *by, "measure"
        )
    amounts = histogram.selectExpr(
        *by, "measure", "amount", "count", build_stack_expr(cycles, "cycle", "bucket")
    )
    statistics = summary_stat_measures(
        "orders", "mean_amount", "median_amount", "sum_amount"
    )
    keys = [*by, "measure", "cycle", "bucket"]
    summaries = summarize(
        amounts, keys, statistics, "amount", not by, frequency="count"
    )
    return summaries.select(
        *by,
        lit(list(cycles))[col("cycle")].alias("cycle"),
        "bucket",
        lit(list(MEASURES))[col("measure")].alias("measure"),
        *statistics,
    )


def one_summary(summaries: DataFrame, cycle: str, measure: str) -> DataFrame:
    """Filter :func:`cycle_summaries` to one cycle and measure, renaming ``bucket`` to the cycle."""
    filtered = summaries.filter((col("cycle") == cycle) & (col("measure") == measure))
    return filtered.drop("cycle", "measure").withColumnRenamed("bucket", cycle)


def compute_day_of_month_means(
    orders: DataFrame, by: Sequence[str] = PERSON_KEY
) -> DataFrame:
    """Compute order count and mean total per day of month, avoiding the cost of a median."""
    return (
        filter_dated_with_total(orders)
        .groupBy(*by, dayofmonth("order_date").alias("day_of_month"))
        .agg(count("*").alias("orders"), avg("total_paid").alias("mean_amount"))
    )


def extreme_days(
    days: DataFrame, by: Sequence[str] = PERSON_KEY, how_many: int = 5
) -> DataFrame:
    """Return the days of month with the lowest and highest mean amount. Earlier days win ties."""
    # Round so that equal means tie regardless of floating-point summation order.
    rounded_mean = F.round("mean_amount", 9)
    window = Window.partitionBy(*by)
    ranked = days.filter(col("orders") > 0).select(
        *by,
        "day_of_month",
        "orders",
        col("mean_amount").alias("mean_paid"),
        row_number().over(window.orderBy(rounded_mean, "day_of_month")).alias("bottom"),
        row_number()
        .over(window.orderBy(rounded_mean.desc(), "day_of_month"))
        .alias("top"),
    )
    output_columns = ["day_of_month", "orders", "mean_paid"]
    return (
        ranked.unpivot([*by, *output_columns], ["bottom", "top"], "side", "place")
        .filter(col("place") <= how_many)
        .select(*by, "side", "place", *output_columns)
    )


def label_effect_groups(orders: DataFrame, by: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Return one row per dated order total and effect, with an ``inside`` membership flag."""
    cases = {effect: {"inside": col(flag) == 1} for effect, flag in EFFECTS.items()}
    return with_cycles(filter_dated_with_total(orders)).select(
        *by, "total_paid", explode_cases("effect", cases)
    )


def welch_tests(orders: DataFrame, by: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Run Welch's t-test on the mean order total inside versus outside each effect group."""

    def build_sample_aggs(group: str, condition: Column) -> list[Column]:
        paid = when(condition, col("total_paid"))
        variance = when(F.max(paid) > F.min(paid), var_samp(paid)).otherwise(0.0)
        return [
            count(paid).alias(f"n_{group}"),
            avg(paid).alias(f"mean_{group}"),
            when(count(paid) > 1, variance / count(paid)).alias(f"noise_{group}"),
        ]

    sample_stats = (
        label_effect_groups(orders, by)
        .groupBy(*by, "effect")
        .agg(
            *build_sample_aggs("in", col("inside")),
            *build_sample_aggs("out", ~col("inside")),
        )
    )
    squared_std_error = col("noise_in") + col("noise_out")
    dof_term_in, dof_term_out = (
        try_divide(col(f"noise_{group}") ** 2, col(f"n_{group}") - 1)
        for group in ("in", "out")
    )
    return sample_stats.select(
        *by,
        "effect",
        "n_in",
        "n_out",
        "mean_in",
        "mean_out",
        try_divide(col("mean_in") - col("mean_out"), sqrt(squared_std_error)).alias(
            "t_stat"
        ),
        try_divide(squared_std_error**2, dof_term_in + dof_term_out).alias(
            "degrees_freedom"
        ),
    )


def summarize_personal_cycles(orders: DataFrame, settings: DataFrame) -> DataFrame:
    """Summarize all order totals by days since each person's payday and until their rent is due."""

    def setting_or_default(
        name: str, min_value: int, max_value: int, default: int
    ) -> Column:
        return when(col(name).between(min_value, max_value), col(name)).otherwise(
            default
        )

    payday = setting_or_default("payday_weekday", 0, 6, PAYDAY)
    due_day = setting_or_default("rent_due_day", 1, 31, RENT_DUE_DAY)
    offsets = {
        "pay": {"day_offset": days_since_payday("order_date", payday)},
        "rent": {"day_offset": days_until_rent("order_date", due_day)},
    }
    with_offsets = lookup_join(
        filter_dated_with_total(orders), settings, PERSON_KEY
    ).select("total_paid", explode_cases("cycle", offsets))
    measures = summary_stat_measures("orders", "mean_paid", "median_paid", "sum_paid")
    return summarize(
        with_offsets, ["cycle", "day_offset"], measures, "total_paid", split_groups=True
    )
