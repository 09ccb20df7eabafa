"""Baseline order and spend KPIs. All order statuses are included and rows are not deduplicated."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    hour,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    trunc,
    unix_date,
    when,
)

from shiftbite.functions.calendar import (
    is_late_night,
    is_weekend,
    month_label,
    week_start,
)
from shiftbite.operators.cleaning import filter_dated
from shiftbite.operators.joins import lookup_join
from shiftbite.operators.schema import (
    PERSON_KEY,
    require_columns,
    cast_to_double,
    parse_timestamp_columns,
)
from shiftbite.operators.summaries import (
    Measure,
    count,
    mean,
    median,
    quantile,
    sum_or_zero,
    summarize,
    total,
)

FACT_MEASURES = ("total_paid", "delivery_minutes", "fees_ratio", "is_weekend")
MONTHLY_KPIS = ("orders_cnt", "total_spend", "aov", "median_delivery", "avg_fees_ratio")
OVERALL_KPIS = (*MONTHLY_KPIS, "late_night_share", "weekend_share")


def conform_fact(fact: DataFrame) -> DataFrame:
    """Conform a fact table to the schema the KPIs expect. Only ``ordered_time`` is required.

    Missing measures become null. A null or non-numeric ``is_weekend`` is derived from order time.
    """
    require_columns(fact, ["ordered_time"], "The fact table")
    typed = cast_to_double(
        parse_timestamp_columns(fact, ["ordered_time"]), FACT_MEASURES
    )
    return typed.withColumns(
        {
            "order_date": col("ordered_time").cast("date"),
            "month": month_label("ordered_time"),
            "is_weekend": coalesce("is_weekend", is_weekend("ordered_time")),
        }
    )


def daily_kpis(fact: DataFrame, by: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Compute KPIs for each date with orders."""
    orders = filter_dated(conform_fact(fact))
    return summarize(
        orders, [*by, "order_date"], _get_kpi_measures(), "delivery_minutes"
    )


def monthly_kpis(
    fact: DataFrame,
    by: Sequence[str] = PERSON_KEY,
    extra_measures: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Compute KPIs for each month with orders. Undated orders are grouped under a null month."""
    measures = {**_get_kpi_measures(MONTHLY_KPIS), **(extra_measures or {})}
    return summarize(conform_fact(fact), [*by, "month"], measures, "delivery_minutes")


def compute_overall_kpis(fact: DataFrame, by: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Compute KPIs over all orders. Undated orders count as neither late-night nor weekend."""
    return summarize(
        conform_fact(fact), by, _get_kpi_measures(OVERALL_KPIS), "delivery_minutes"
    )


def get_top_restaurants(
    fact: DataFrame,
    dim_restaurant: DataFrame,
    by: Sequence[str] = PERSON_KEY,
    how_many: int = 1,
) -> DataFrame:
    """Return the top restaurants by order count, including undated orders. Lowest id wins ties."""
    counts = fact.groupBy(*by, "restaurant").agg(F.count("*").alias("orders"))
    with_ids = lookup_join(
        counts, dim_restaurant, ["restaurant"], spread_by=[*by, "orders"]
    )
    rank_window = Window.partitionBy(*by).orderBy(desc("orders"), "restaurant_id")
    # Spark applies the limit map-side, so a person's restaurants aren't all shuffled to one task.
    ranked = with_ids.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") <= how_many).select(
        *by, "place", "restaurant_id", "restaurant", "orders"
    )


def headline_figures(fact: DataFrame, dim_restaurant: DataFrame) -> DataFrame:
    """Return each person's overall KPIs and top restaurant by order count."""
    top_restaurant = get_top_restaurants(fact, dim_restaurant).select(
        *PERSON_KEY,
        col("restaurant").alias("top_restaurant"),
        col("orders").alias("top_restaurant_orders"),
    )
    return compute_overall_kpis(fact).join(top_restaurant, list(PERSON_KEY))


def platform_split(fact: DataFrame, by: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Aggregate orders and spend per platform, ranked by descending order count."""
    platform_totals = aggregate_orders_and_spend(
        cast_to_double(fact, ["total_paid"]), *by, "platform"
    )
    rank_window = Window.partitionBy(*by).orderBy(desc("orders"), "platform")
    return platform_totals.withColumn("platform_rank", row_number().over(rank_window))


def aggregate_orders_and_spend(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the order count and total spend per group."""
    return orders.groupBy(*keys).agg(
        F.count("*").alias("orders"), sum_or_zero("total_paid").alias("spend")
    )


def rolling_spend(fact: DataFrame, by: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Compute rolling 7- and 28-day orders and spend, and month-to-date spend, per order date."""

    def trailing_window(days: int) -> WindowSpec:
        return Window.partitionBy(*by).orderBy("day_no").rangeBetween(1 - days, 0)

    month_to_date_window = Window.partitionBy(
        *by, trunc("order_date", "month")
    ).orderBy("day_no")
    daily_totals = aggregate_orders_and_spend(filter_dated(fact), *by, "order_date")
    return (
        daily_totals.withColumn("day_no", unix_date("order_date"))
        .withColumns(
            {
                f"{measure}_{window_days}d": F.sum(measure).over(
                    trailing_window(window_days)
                )
                for window_days in (7, 28)
                for measure in ("orders", "spend")
            }
        )
        .withColumn("spend_month_to_date", F.sum("spend").over(month_to_date_window))
        .drop("day_no", "orders", "spend")
    )


def compute_weekly_trend(fact: DataFrame, by: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Compute weekly orders and spend, zero-filling gaps between the first and last active week."""
    active_weeks = aggregate_orders_and_spend(
        filter_dated(fact), *by, week_start("order_date").alias("week")
    )
    week_window = Window.partitionBy(*by).orderBy("week")
    days_to_next = coalesce(datediff(lead("week").over(week_window), "week"), lit(7))
    # Explode each active week into its own row plus one for each empty week that follows it.
    weeks = active_weeks.withColumn("days_to_next", days_to_next).withColumn(
        "days_on", explode(sequence(lit(0), col("days_to_next") - 7, lit(7)))
    )
    is_active = col("days_on") == 0
    filled = weeks.select(
        *by,
        date_add("week", "days_on").alias("week_start"),
        when(is_active, col("orders")).otherwise(0).alias("orders"),
        when(is_active, col("spend")).otherwise(0.0).alias("spend"),
    )
    prev_week_spend = lag("spend").over(Window.partitionBy(*by).orderBy("week_start"))
    return filled.withColumn("prev_week_spend", prev_week_spend)


def _get_kpi_measures(names: Sequence[str] | None = None) -> dict[str, Measure]:
    measures = {
        "orders_cnt": count(),
        "total_spend": total("total_paid"),
        "aov": mean("total_paid"),
        "median_delivery": median(),
        "p90_delivery": quantile(0.9),
        "avg_fees_ratio": mean("fees_ratio"),
        "late_night_share": mean(is_late_night(hour("ordered_time"))),
        "weekend_share": mean("is_weekend"),
    }
    return {name: measures[name] for name in names or measures}
