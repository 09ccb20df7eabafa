"""Deduplication, change history, sessionization and budget alerts for incremental records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    isnull,
    lit,
    struct,
    when,
)

from shiftbite.functions.times import (
    SECONDS_PER_MINUTE,
    minutes_between,
    seconds_between,
)
from shiftbite.operators.joins import lookup_join
from shiftbite.operators.menus import DISH_KEY
from shiftbite.operators.roster import SHIFT_COLUMNS
from shiftbite.operators.schema import ORDER_KEY, PERSON_KEY
from shiftbite.operators.sequences import with_lag
from shiftbite.operators.summaries import sum_or_zero

# Rows with the same key are versions of one order. Receipt numbers are reused, so are not unique.
ORDER_DEDUP_KEY = (
    "source_no",
    *PERSON_KEY,
    "restaurant",
    "ordered_time",
    "order_number",
)
VERSION_COLUMNS = ("exported_at", "source_seq", "delivery_minutes", "total_paid")

ROSTER_DAY_KEY = (*PERSON_KEY, "shift_date")
PAY_WEEK_KEY = (*PERSON_KEY, "pay_week_start")


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest exported version of each order. It fully replaces earlier versions."""
    orders = versions.groupBy(*ORDER_DEDUP_KEY).agg(
        F.max(struct(*VERSION_COLUMNS)).alias("current"),
        count("*").alias("versions"),
        F.min("exported_at").alias("first_exported_at"),
    )
    output_columns = dict.fromkeys([*ORDER_KEY, *ORDER_DEDUP_KEY, *VERSION_COLUMNS])
    return orders.select("*", "current.*").select(
        *output_columns, "versions", "first_exported_at"
    )


def latest_saves(saved_shifts: DataFrame) -> DataFrame:
    """Keep all shifts with the latest ``saved_at`` per person and day. Expects distinct rows."""
    latest_per_day = saved_shifts.groupBy(*ROSTER_DAY_KEY).agg(
        F.max("saved_at").alias("saved_at"), count_distinct("saved_at").alias("saves")
    )
    current = lookup_join(
        saved_shifts,
        latest_per_day,
        [*ROSTER_DAY_KEY, "saved_at"],
        SHIFT_COLUMNS,
        "inner",
    )
    return current.select(*PERSON_KEY, *SHIFT_COLUMNS, "saved_at", "saves")


def price_periods(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per dish, taking the highest price on timestamp ties."""
    prices = listings.groupBy(*DISH_KEY, col("listed_at").alias("valid_from")).agg(
        F.max("item_price").alias("item_price")
    )
    changes = with_lag(
        prices, DISH_KEY, ["valid_from"], "item_price", "price_before"
    ).filter(~col("item_price").eqNullSafe(col("price_before")))
    return with_lag(
        changes, DISH_KEY, [desc("valid_from")], "valid_from", "valid_to"
    ).select(
        *DISH_KEY,
        "valid_from",
        "valid_to",
        "item_price",
        isnull("valid_to").alias("is_current"),
    )


def build_partial_meals(orders: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate dated orders per person into time buckets of ``gap_minutes``.

    Orders in one bucket always belong to the same meal. The number of buckets therefore bounds
    the rows that :func:`merge_meals` must sort, however many orders a person has.
    """
    day = col("ordered_time").cast("date")
    seconds_of_day = seconds_between(day.cast("timestamp_ntz"), "ordered_time")
    bucket = floor(seconds_of_day / (gap_minutes * SECONDS_PER_MINUTE))
    return (
        orders.groupBy(*PERSON_KEY, day.alias("day"), bucket.alias("slot"))
        .agg(
            F.min("ordered_time").alias("meal_start"),
            F.max("ordered_time").alias("meal_end"),
            count("*").alias("orders"),
            sum_or_zero("total_paid").alias("spend"),
        )
        .drop("day", "slot")
    )


def merge_meals(partial_meals: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge a person's full or partial meals that overlap or are at most ``gap_minutes`` apart."""
    window = Window.partitionBy(*PERSON_KEY).orderBy("meal_start")
    previous_end = F.max("meal_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_meal = coalesce(
        minutes_between(previous_end, "meal_start") > gap_minutes, lit(True)
    )
    return (
        partial_meals.withColumn("starts_meal", starts_meal)
        .withColumn("meal_no", count_if("starts_meal").over(window))
        .groupBy(*PERSON_KEY, "meal_no")
        .agg(
            F.min("meal_start").alias("meal_start"),
            F.max("meal_end").alias("meal_end"),
            F.sum("orders").alias("orders"),
            F.sum("spend").alias("spend"),
        )
        .drop("meal_no")
    )


def compute_budget_alerts(payments: DataFrame, budget: float) -> DataFrame:
    """Return the pay weeks in which a person's spend reaches the budget, and when it first did."""
    spend_by_time = payments.groupBy(*PAY_WEEK_KEY, "ordered_time").agg(
        count("*").alias("orders"), F.sum("total_paid").alias("spend")
    )
    running_spend = F.sum("spend").over(
        Window.partitionBy(*PAY_WEEK_KEY).orderBy("ordered_time")
    )
    return (
        spend_by_time.withColumn(
            "reached_at", when(F.round(running_spend, 2) >= budget, col("ordered_time"))
        )
        .groupBy(*PAY_WEEK_KEY)
        .agg(
            F.min("reached_at").alias("reached_at"),
            F.sum("orders").alias("orders"),
            F.sum("spend").alias("spend"),
        )
        .dropna(subset="reached_at")
    )
