"""Reporting jobs: dashboard measures, approximate aggregates and per-person reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftbite.operators import (
    behavior,
    cashflow,
    dashboard,
    kpis,
    reports,
    shift_matching,
    sketches,
    star,
    work_context,
)
from shiftbite.plans.inputs import read_enriched, read_orders, read_shifts
from shiftbite.scratch import stage_as_parquet
from shiftbite.sources.tables import Warehouse


def executive_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the headline KPIs per platform and overall."""
    return dashboard.executive_overview(read_orders(spark, input_dir))


def dashboard_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Precompute the measures for every combination of month, platform, shift, payday and rent."""
    return dashboard.build_measure_cube(
        cashflow.with_cycles(read_enriched(spark, input_dir))
    )


def ordering_heatmap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate orders by weekday and hour, for workdays and days off."""
    return dashboard.ordering_heatmap(read_enriched(spark, input_dir))


def restaurant_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare restaurants by loyalty, failures, delivery time and value for money."""
    return dashboard.restaurant_scorecard(read_orders(spark, input_dir))


def approx_delivery_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median, 90th percentile and outlier cap of delivery time, in one scan."""
    return sketches.estimate_delivery_quantiles(read_orders(spark, input_dir))


def approx_active_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct active people and restaurants per day, month and overall, in one scan."""
    return sketches.estimate_active_counts(read_orders(spark, input_dir))


def approx_top_restaurants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the restaurants with at least 0.5% of a platform's orders, in one scan."""
    return sketches.find_heavy_hitter_restaurants(read_orders(spark, input_dir))


def insight_reports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate each person's Markdown reports on baseline spend, behavior, work and cash flow.

    Writes ``insight_reports``, with one row per person and report.
    """
    orders = read_orders(spark, input_dir)
    shifts = read_shifts(spark, input_dir)
    fact = stage_as_parquet(star.project_fact(orders, extra_columns=["items_count"]))
    enriched = stage_as_parquet(
        shift_matching.enrich_orders(fact, shifts).select(
            "subject_id",
            "total_paid",
            "delivery_minutes",
            *shift_matching.CONTEXT_COLUMNS,
        )
    )
    reports_df = reports.all_reports(
        kpis.headline_figures(fact, star.RESTAURANTS.build(fact)),
        kpis.platform_split(fact),
        behavior.behavior_metrics(fact),
        work_context.workday_insights(enriched),
        work_context.shift_type_summary(enriched),
        cashflow.welch_tests(fact),
    )
    return Warehouse(spark, output_dir).replace("insight_reports", reports_df)
