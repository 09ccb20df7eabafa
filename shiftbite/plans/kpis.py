"""Baseline KPIs per person: spend, order frequency, and restaurant and platform usage."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from shiftbite.operators import behavior, kpis, star
from shiftbite.operators.schema import ORDER_KEY, PERSON_KEY
from shiftbite.plans.inputs import read_orders
from shiftbite.plans.upstream import UpstreamTables
from shiftbite.scratch import briefly_staged, stage_as_parquet
from shiftbite.sources.tables import Warehouse


def order_kpis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stored_dir: str | None = None,
) -> DataFrame:
    """Build each person's order and spend KPIs, and return the daily KPIs.

    Writes ``kpi_orders_daily``, ``kpi_orders_monthly``, ``kpi_overall`` and ``platform_split``.
    Reads ``fact_orders`` from ``stored_dir`` if provided.
    """
    columns = [
        *ORDER_KEY,
        *PERSON_KEY,
        "platform",
        "restaurant",
        "ordered_time",
        *kpis.FACT_MEASURES,
    ]
    orders = UpstreamTables(spark, input_dir, stored_dir).orders().select(columns)
    with nullcontext(orders) if stored_dir else briefly_staged(spark, orders) as fact:
        tables = {
            "kpi_orders_daily": kpis.daily_kpis(fact),
            "kpi_orders_monthly": kpis.monthly_kpis(fact),
            "kpi_overall": kpis.headline_figures(fact, star.RESTAURANTS.build(fact)),
            "platform_split": kpis.platform_split(fact),
        }
        return Warehouse(spark, output_dir).replace_all(tables)["kpi_orders_daily"]


def kpi_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily order KPIs across all people."""
    return kpis.daily_kpis(read_orders(spark, input_dir), by=())


def kpi_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each person's monthly order KPIs, with a null month for undated orders."""
    return kpis.monthly_kpis(read_orders(spark, input_dir))


def kpi_overall(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each person's headline KPIs and most frequently used restaurant."""
    orders = read_orders(spark, input_dir)
    return kpis.headline_figures(
        orders, stage_as_parquet(star.RESTAURANTS.build(orders))
    )


def top_restaurant(spark: SparkSession, input_dir: str, how_many: int = 1) -> DataFrame:
    """Return each person's top ``how_many`` restaurants by order count, including undated orders."""
    orders = read_orders(spark, input_dir)
    return kpis.get_top_restaurants(
        orders, stage_as_parquet(star.RESTAURANTS.build(orders)), how_many=how_many
    )


def platform_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each person's orders and spend by platform, most used first."""
    return kpis.platform_split(read_orders(spark, input_dir))


def rolling_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each person's rolling 7-day, 28-day and month-to-date orders and spend."""
    return kpis.rolling_spend(read_orders(spark, input_dir))


def weekly_order_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each person's weekly orders and spend, including weeks with no orders."""
    return kpis.compute_weekly_trend(read_orders(spark, input_dir))


def behavior_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stored_dir: str | None = None,
) -> DataFrame:
    """Summarize each person's order frequency, time of day, repurchase gaps and value for money.

    Writes ``behavior_metrics``. Reads ``orders_clean`` from ``stored_dir`` if provided.
    """
    metrics = behavior.behavior_metrics(
        UpstreamTables(spark, input_dir, stored_dir).itemised_orders()
    )
    return Warehouse(spark, output_dir).replace("behavior_metrics", metrics)


def repeat_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each person's restaurants by number of dated orders."""
    return behavior.repeat_counts(read_orders(spark, input_dir))


def repurchase_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each order, compute the time since the person's previous order from that restaurant."""
    return behavior.repurchase_gaps(read_orders(spark, input_dir))


def repurchase_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly cohort retention, measured from a person's first order at a restaurant."""
    return behavior.repurchase_cohorts(read_orders(spark, input_dir))
