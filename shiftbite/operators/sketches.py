"""Approximate aggregations that scan the data once and shuffle only fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from shiftbite.functions.calendar import month_label
from shiftbite.operators.cleaning import OUTLIER_QUANTILE, filter_dated
from shiftbite.operators.dashboard import ALL
from shiftbite.operators.schema import explode_cases

DELIVERY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p995": OUTLIER_QUANTILE}

# The error of a frequent-items sketch with m counters is at most this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_delivery_quantiles(
    orders: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate delivery time quantiles per platform and month and overall, within ``rank_error``."""
    delivered_orders = orders.filter(col("delivery_minutes").isNotNull())
    approx_quantiles = percentile_approx(
        "delivery_minutes", list(DELIVERY_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    aggregated = (
        delivered_orders.withColumn("month", month_label("order_date"))
        .groupingSets([["platform", "month"], []], "platform", "month")
        .agg(count("*").alias("deliveries"), approx_quantiles.alias("estimates"))
    )
    return aggregated.select(
        *(coalesce(name, lit(ALL)).alias(name) for name in ("platform", "month")),
        "deliveries",
        *(
            col("estimates")[index].alias(name)
            for index, name in enumerate(DELIVERY_QUANTILES)
        ),
    )


def estimate_active_counts(orders: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct people and restaurants per day, month and overall from daily HLL sketches.

    The standard error is about ``1.04 / sqrt(2 ** precision)``, which is 0.8% by default.
    """
    sketch_columns = {"subjects": "subject_id", "restaurants": "restaurant"}
    daily_sketches = (
        filter_dated(orders)
        .groupBy("order_date")
        .agg(
            count("*").alias("orders"),
            *(
                hll_sketch_agg(column, precision).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
    )
    periods = {
        "day": {"period": col("order_date").cast("string")},
        "month": {"period": month_label("order_date")},
        "all": {"period": lit("all")},
    }
    return (
        daily_sketches.select(
            "orders", *sketch_columns, explode_cases("grain", periods)
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("orders").alias("orders"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
    )


def find_heavy_hitter_restaurants(
    orders: DataFrame, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find restaurants that may account for at least ``share`` of a platform's orders.

    The count error is at most ``error`` times the platform's order count, so the result includes
    every restaurant at or above ``share`` and none below ``share - 2 * error``.
    """
    min_estimated_share = share - error
    max_results = math.ceil(1 / (share - 2 * error))
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / error)
    top_k = call_function(
        "approx_top_k", "restaurant", lit(max_results), lit(num_counters)
    )
    return (
        orders.groupBy("platform")
        .agg(count("*").alias("platform_orders"), top_k.alias("leaders"))
        .select("platform", "platform_orders", inline("leaders"))
        .filter(col("count") >= min_estimated_share * col("platform_orders"))
        .select(
            "platform",
            col("item").alias("restaurant"),
            "platform_orders",
            col("count").alias("estimated_orders"),
        )
    )
