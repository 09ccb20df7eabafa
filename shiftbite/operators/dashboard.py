"""Population-wide aggregate tables that dashboards can query without scanning the orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    lower,
    shiftright,
    try_divide,
    weekday,
)

from shiftbite.functions.calendar import daypart, month_label
from shiftbite.functions.cells import flag
from shiftbite.operators.behavior import with_unit_values
from shiftbite.operators.summaries import (
    count,
    mean,
    median,
    quantile,
    sum_or_zero,
    summarize,
    total,
)

ALL = "All"
UNMATCHED = "Unmatched"
FAILED_STATUSES = ("failed", "rejected")
CUBE_DIMENSIONS = ("month", "platform", "shift_type", "is_payday", "is_near_rent_due")


def executive_overview(orders: DataFrame) -> DataFrame:
    """Compute the headline KPIs per platform, plus a rollup row for all platforms."""
    with_rollup = orders.withColumn("platform", explode(array("platform", lit(ALL))))
    measures = {
        "orders": count(),
        "spend": total("total_paid"),
        "aov": mean("total_paid"),
        "median_delivery": median(),
    }
    kpis = summarize(
        with_rollup, ["platform"], measures, "delivery_minutes", split_groups=True
    )
    return kpis.withColumn(
        "order_share", col("orders") / orders.agg(F.count("*")).scalar()
    )


def build_measure_cube(orders: DataFrame) -> DataFrame:
    """Build a cube of orders, exact distinct subjects and spend over the five filter dimensions.

    Expects enriched orders with cycle columns. Distinct counts are not additive, but bitmasks can
    be merged: 64 consecutive subject ids share a mask, and the cube aggregates masks, not ids.
    """
    subject_id = col("subject_id")
    subject_bit = call_function(
        "shiftleft", lit(1).cast("long"), subject_id.bitwiseAND(63).cast("int")
    )
    base_aggregates = (
        orders.withColumns(
            {
                "month": month_label("order_date"),
                "shift_type": coalesce("shift_type", lit(UNMATCHED)),
                "mask_no": shiftright(subject_id, 6),
            }
        )
        .groupBy(*CUBE_DIMENSIONS, "mask_no")
        .agg(
            F.count("*").alias("orders"),
            F.sum("total_paid").alias("spend"),
            F.count("total_paid").alias("amounts"),
            bit_or(subject_bit).alias("mask"),
        )
    )
    grouping_sets = [["mask_no"]]
    for dimension in CUBE_DIMENSIONS:
        grouping_sets += [[*grouping_set, dimension] for grouping_set in grouping_sets]
    # Partition by mask so that the 32 grouping-set copies of each row are merged before a shuffle.
    masks = (
        base_aggregates.repartition("mask_no")
        .groupingSets(grouping_sets, *CUBE_DIMENSIONS, "mask_no")
        .agg(
            *(F.sum(name).alias(name) for name in ("orders", "spend", "amounts")),
            bit_or("mask").alias("mask"),
        )
    )
    return masks.groupBy(*CUBE_DIMENSIONS).agg(
        F.sum("orders").alias("orders"),
        F.sum(bit_count("mask")).alias("subjects"),
        sum_or_zero("spend").alias("spend"),
        try_divide(F.sum("spend"), F.sum("amounts")).alias("aov"),
    )


def ordering_heatmap(enriched_orders: DataFrame) -> DataFrame:
    """Aggregate orders per hour of the week for workdays and days off, including empty hours."""
    slot_keys = ["is_workday", "weekday", "order_hour"]
    grid = enriched_orders.sparkSession.range(2 * 7 * 24, numPartitions=1).select(
        floor(col("id") / (7 * 24)).cast("int").alias("is_workday"),
        (floor(col("id") / 24) % 7).cast("int").alias("weekday"),
        (col("id") % 24).cast("int").alias("order_hour"),
    )
    observed = (
        enriched_orders.withColumn("weekday", weekday("ordered_time"))
        .groupBy(*slot_keys)
        .agg(F.count("*").alias("orders"), avg("total_paid").alias("aov"))
    )
    order_share = try_divide(
        "orders", F.sum("orders").over(Window.partitionBy("is_workday"))
    )
    return (
        grid.withColumn("daypart", daypart("order_hour"))
        .join(observed, slot_keys, "left")
        .fillna({"orders": 0})
        .withColumn("order_share", order_share)
    )


def restaurant_scorecard(orders: DataFrame) -> DataFrame:
    """Compute loyalty, failure rate, delivery time and cost metrics for each restaurant."""
    loyalty_metrics = (
        orders.groupBy("restaurant", "subject_id")
        .agg(F.count("*").alias("orders"))
        .groupBy("restaurant")
        .agg(
            F.sum("orders").alias("orders"),
            F.count("*").alias("subjects"),
            count_if(col("orders") > 1).alias("repeat_subjects"),
        )
    )
    measures = {
        "failed_share": mean(flag(lower("order_status").isin(*FAILED_STATUSES))),
        "median_delivery": median(),
        "p90_delivery": quantile(0.9),
        "avg_fees_ratio": mean("fees_ratio"),
        "avg_cost_per_item": mean("cost_per_item"),
    }
    service_metrics = summarize(
        with_unit_values(orders), ["restaurant"], measures, "delivery_minutes"
    )
    return loyalty_metrics.join(service_metrics, "restaurant")
