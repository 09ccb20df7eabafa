"""Spending analysis by pay cycle and rent cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftbite.functions.calendar import pay_cycle_columns, rent_cycle_columns
from shiftbite.operators import cashflow
from shiftbite.operators.cleaning import filter_dated
from shiftbite.operators.schema import ORDER_KEY, PERSON_KEY
from shiftbite.plans.inputs import read_orders
from shiftbite.plans.upstream import UpstreamTables
from shiftbite.sources import raw
from shiftbite.sources.tables import Warehouse

# Partition expression that maps each ``cashflow_kpis`` row to its summary name.
_SUMMARY_NAME_SQL = "CASE {} END".format(
    " ".join(
        f"WHEN cycle = '{cycle}' AND measure = '{measure}' THEN '{name}'"
        for name, (cycle, measure) in cashflow.SUMMARY_TABLES.items()
    )
)


def finance_context(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stored_dir: str | None = None,
) -> DataFrame:
    """Add weekly pay cycle and monthly rent cycle columns to the enriched orders.

    Writes ``orders_finance_context`` with all enriched columns. Reads ``orders_enriched`` from
    ``stored_dir`` if provided.
    """
    orders = cashflow.with_cycles(
        UpstreamTables(spark, input_dir, stored_dir).enriched()
    )
    stored_df = Warehouse(spark, output_dir).replace("orders_finance_context", orders)
    cycle_columns = [
        *pay_cycle_columns("order_date"),
        *rent_cycle_columns("order_date"),
    ]
    return stored_df.select(
        *ORDER_KEY,
        *PERSON_KEY,
        "shift_type",
        "order_date",
        *cashflow.MEASURES,
        *cycle_columns,
    )


def cashflow_kpis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stored_dir: str | None = None,
) -> DataFrame:
    """Aggregate each person's spend by payday, pay cycle, rent window and day of the month.

    Writes ``cashflow_kpis``, with one partition for each of the eight summaries (e.g.
    ``kpi_payday_total_paid``), and ``extreme_spend_days``. Reads ``fact_orders`` from
    ``stored_dir`` if provided.
    """
    warehouse = Warehouse(spark, output_dir)
    orders = cashflow.with_cycles(
        filter_dated(UpstreamTables(spark, input_dir, stored_dir).orders())
    )
    table = warehouse.table("cashflow_kpis", partition=_SUMMARY_NAME_SQL)
    summaries = table.replace(cashflow.cycle_summaries(orders))
    day_partition = table.read(["kpi_day_of_month_total_paid"])
    day_summary = cashflow.one_summary(day_partition, "day_of_month", "total_paid")
    warehouse.replace("extreme_spend_days", cashflow.extreme_days(day_summary))
    return summaries


def extreme_spend_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each person's five lowest-spend and five highest-spend days of the month."""
    return cashflow.extreme_days(
        cashflow.compute_day_of_month_means(read_orders(spark, input_dir))
    )


def cashflow_effect_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run Welch's t-tests per person for payday and rent deadline effects on order value."""
    return cashflow.welch_tests(read_orders(spark, input_dir))


def personal_cycle_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize spend relative to each person's own payday and rent day."""
    settings = raw.PAY_SETTINGS.read(spark, input_dir)
    return cashflow.summarize_personal_cycles(read_orders(spark, input_dir), settings)
