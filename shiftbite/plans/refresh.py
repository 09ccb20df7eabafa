"""Rebuilding every clean and derived table from the raw inputs, resuming after a stop."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shiftbite import __version__
from shiftbite.operators import (
    behavior,
    cashflow,
    cleaning,
    food_context,
    kpis,
    menus,
    quality,
    reports,
    roster,
    shift_matching,
    star,
    work_context,
)
from shiftbite.operators.schema import union_all
from shiftbite.operators.summaries import sum_or_zero
from shiftbite.parallel import map_concurrently
from shiftbite.plans.inputs import read_exports
from shiftbite.scratch import short_lived_shuffles
from shiftbite.sources import raw
from shiftbite.sources.published import PublishedDataset, validate_compression
from shiftbite.sources.tables import Table, Warehouse

logger = logging.getLogger(__name__)

_DIMENSION_TABLES = [dimension.table for dimension in star.DIMENSIONS]
_REPORT_TABLES = [
    "kpi_overall",
    "platform_split",
    "behavior_metrics",
    "roster_insights",
    "shift_type_summary",
    "cashflow_effects",
]


def _build_dimension(dimension: star.Dimension, clean: DataFrame) -> DataFrame:
    return dimension.build(star.with_fact_columns(clean))


def _build_fact(clean: DataFrame, *dimensions: DataFrame) -> DataFrame:
    return star.build_fact_table(
        star.with_fact_columns(clean), dict(zip(_DIMENSION_TABLES, dimensions))
    )


def _build_behavior_metrics(clean: DataFrame) -> DataFrame:
    return behavior.behavior_metrics(star.with_fact_columns(clean))


def _build_menu_features(menu: DataFrame) -> DataFrame:
    return menus.menu_features(menus.type_items(menu))


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: an output table, its build function and that function's input tables."""

    table: str
    build: Callable[..., DataFrame]
    reads: Sequence[str]


# Each layer depends only on earlier layers, so its tables are built concurrently.
LAYERS = [
    [
        Stage("orders_clean", cleaning.clean_orders, ["exports"]),
        Stage("shift_intervals", roster.shift_intervals, ["roster_rows"]),
        Stage("menu_features", _build_menu_features, ["menu_items"]),
    ],
    [
        *(
            Stage(dim.table, partial(_build_dimension, dim), ["orders_clean"])
            for dim in star.DIMENSIONS
        ),
        Stage("data_quality_report", quality.missing_rates, ["orders_clean"]),
        Stage("behavior_metrics", _build_behavior_metrics, ["orders_clean"]),
        Stage("restaurant_profile", menus.restaurant_profile, ["menu_features"]),
    ],
    [Stage("fact_orders", _build_fact, ["orders_clean", *_DIMENSION_TABLES])],
    [
        Stage(
            "orders_enriched",
            shift_matching.enrich_orders,
            ["fact_orders", "shift_intervals"],
        ),
        Stage("kpi_orders_daily", kpis.daily_kpis, ["fact_orders"]),
        Stage("kpi_orders_monthly", kpis.monthly_kpis, ["fact_orders"]),
        Stage("kpi_overall", kpis.headline_figures, ["fact_orders", "dim_restaurant"]),
        Stage("platform_split", kpis.platform_split, ["fact_orders"]),
        Stage("fact_audit", quality.monthly_row_counts, ["fact_orders"]),
        Stage("cashflow_effects", cashflow.welch_tests, ["fact_orders"]),
    ],
    [
        Stage("orders_finance_context", cashflow.with_cycles, ["orders_enriched"]),
        Stage(
            "orders_food_context",
            food_context.profile_orders,
            ["orders_enriched", "dim_restaurant", "restaurant_profile"],
        ),
        Stage("roster_insights", work_context.workday_insights, ["orders_enriched"]),
        Stage(
            "shift_type_summary", work_context.shift_type_summary, ["orders_enriched"]
        ),
    ],
    [
        Stage("cashflow_kpis", cashflow.cycle_summaries, ["orders_finance_context"]),
        Stage(
            "kpi_workday_food_prefs",
            food_context.workday_preferences,
            ["orders_food_context"],
        ),
        Stage(
            "orders_shift_timing",
            shift_matching.template_timing,
            ["orders_food_context"],
        ),
        Stage("insight_reports", reports.all_reports, _REPORT_TABLES),
    ],
    [
        *(
            Stage(
                name,
                partial(cashflow.one_summary, cycle=cycle, measure=measure),
                ["cashflow_kpis"],
            )
            for name, (cycle, measure) in cashflow.SUMMARY_TABLES.items()
        ),
        Stage(
            "template_coverage", work_context.template_coverage, ["orders_shift_timing"]
        ),
    ],
    [
        Stage(
            "extreme_spend_days", cashflow.extreme_days, ["kpi_day_of_month_total_paid"]
        )
    ],
]

STAGES = {stage.table: stage for layer in LAYERS for stage in layer}

# Tables exported as CSV and included in the metrics, keyed by the standalone job that builds each.
PUBLISHED_TABLES = {
    "clean_orders": "orders_clean",
    "star_schema": "fact_orders",
    "dim_platform": "dim_platform",
    "dim_date": "dim_date",
    "dim_restaurant": "dim_restaurant",
    "order_kpis": "kpi_orders_daily",
    "kpi_monthly": "kpi_orders_monthly",
    "behavior_metrics": "behavior_metrics",
    "roster_enrichment": "orders_enriched",
    "finance_context": "orders_finance_context",
    "cashflow_kpis": "cashflow_kpis",
    "menu_features": "menu_features",
    "restaurant_profile": "restaurant_profile",
    "food_context": "orders_food_context",
    "workday_food_prefs": "kpi_workday_food_prefs",
    "template_shift_timing": "orders_shift_timing",
}


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    only: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Rebuild every clean and derived table, report and CSV export that is not up to date.

    Returns the rows of each published table, and the spend of those that hold orders. ``only``
    names single tables, joined by commas, to rebuild from the stored tables that they read.

    The CSV exports repeat every order six times, so they are gzipped unless ``compression`` is
    ``none``.
    """
    warehouse = Warehouse(spark, output_dir)
    compression = validate_compression(compression)
    if only:
        target_tables = {name: name for name in only.split(",")}
        refresh_tables(warehouse, input_dir, only=target_tables)
    else:
        target_tables = PUBLISHED_TABLES
        refresh_tables(warehouse, input_dir)
        csv_tables = [*PUBLISHED_TABLES.values(), *cashflow.SUMMARY_TABLES]
        map_concurrently(
            spark, partial(_export_csv, warehouse, compression), csv_tables
        )
        report = quality.format_missing_rates_report(
            warehouse.read("data_quality_report")
        )
        warehouse.publication("reports/data_quality_report", "text").replace(report)
    return union_all(
        _compute_stage_metrics(stage, warehouse.read(name))
        for stage, name in target_tables.items()
    )


def refresh_tables(
    warehouse: Warehouse, input_dir: str, only: Collection[str] | None = None
) -> None:
    """Build the tables that are missing or whose inputs changed since they were written.

    If ``only`` is provided, build just those tables, using their stored upstream tables.
    """
    layers = [
        [stage for stage in layer if only is None or stage.table in only]
        for layer in LAYERS
    ]
    stages = [stage for layer in layers for stage in layer]
    unknown_tables = set(only or ()) - {stage.table for stage in stages}
    if unknown_tables:
        raise ValueError(f"No such tables: {', '.join(sorted(unknown_tables))}")
    required_inputs = {name for stage in stages for name in stage.reads}
    inputs, input_versions = _open_inputs(warehouse.spark, input_dir, required_inputs)

    def read_input(name: str) -> DataFrame:
        return inputs[name] if name in inputs else warehouse.read(name)

    def get_version(name: str) -> object:
        return (
            input_versions[name]
            if name in inputs
            else warehouse.table(name).current().folders
        )

    def refresh_stage(stage: Stage) -> None:
        versions = [get_version(name) for name in stage.reads]
        table = warehouse.table(stage.table)
        _rebuild_if_stale(
            table, versions, lambda: stage.build(*map(read_input, stage.reads))
        )

    with short_lived_shuffles(warehouse.spark):
        for layer in layers:
            map_concurrently(warehouse.spark, refresh_stage, layer)


def resolve_dependencies(tables: Collection[str]) -> set[str]:
    """Return the given tables and their transitive dependencies, excluding raw inputs."""
    upstream = {
        name for table in tables for name in STAGES[table].reads if name in STAGES
    }
    return {*tables, *(resolve_dependencies(upstream) if upstream else ())}


def _open_inputs(
    spark: SparkSession, input_dir: str, needed: Collection[str]
) -> tuple[dict[str, DataFrame], dict[str, list[str]]]:
    """Return the required raw inputs and their versions. Invalid inputs fail before any write."""
    sources = {
        "exports": (read_exports, raw.get_export_tables(spark)),
        "roster_rows": (raw.ROSTER_ROWS.read, [raw.ROSTER_ROWS]),
        "menu_items": (raw.MENU_ITEMS.read, [raw.MENU_ITEMS]),
    }
    inputs, versions = {}, {}
    for name, (reader, tables) in sources.items():
        if name in needed:
            # Fingerprint before reading, so a file arriving in between triggers a rebuild next run.
            versions[name] = [table.fingerprint(spark, input_dir) for table in tables]
            inputs[name] = reader(spark, input_dir)
    return inputs, versions


def _export_csv(warehouse: Warehouse, compression: str, name: str) -> None:
    table = warehouse.table(name)

    def build_export() -> DataFrame:
        stored_df = table.read()
        return (
            cleaning.format_times_day_first(stored_df)
            if name == "orders_clean"
            else stored_df
        )

    dataset = warehouse.csv(name, compression)
    _rebuild_if_stale(dataset, [table.current().folders, compression], build_export)


def _rebuild_if_stale(
    table: Table | PublishedDataset,
    input_versions: list,
    build: Callable[[], DataFrame],
) -> None:
    """Rebuild the table unless it is up to date with the package and input versions.

    The version signature is committed with the table, so there is no separate marker to go stale.
    """
    signature = hashlib.sha256(repr([__version__, input_versions]).encode()).hexdigest()
    if table.has_load(signature):
        logger.info("%s is up to date", table.path)
    else:
        table.replace(build(), load=signature)
        logger.info("Rebuilt %s", table.path)


def _compute_stage_metrics(stage_name: str, rows: DataFrame) -> DataFrame:
    spend = sum_or_zero("total_paid") if "total_paid" in rows.columns else lit(None)
    return rows.agg(
        lit(stage_name).alias("stage"),
        count("*").alias("row_count"),
        spend.cast("double").alias("spend"),
    )
