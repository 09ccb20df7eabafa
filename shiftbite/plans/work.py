"""Jobs that process rosters and analyze orders against each person's shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shiftbite.functions.cells import flag
from shiftbite.operators import roster, shift_matching, work_context
from shiftbite.operators.roster import SHIFT_BOUND_COLUMNS
from shiftbite.operators.schema import ORDER_KEY, PERSON_KEY
from shiftbite.plans.inputs import read_enriched, read_orders, read_shifts
from shiftbite.plans.upstream import UpstreamTables
from shiftbite.sources import raw
from shiftbite.sources.tables import Warehouse

_ORDER_KEY_AND_TIME_COLUMNS = (*ORDER_KEY, *PERSON_KEY, "ordered_time")


def shift_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse manually entered roster rows into deduplicated shifts with start, end and hours."""
    return roster.shift_intervals(raw.ROSTER_ROWS.read(spark, input_dir))


def roster_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each person's overlapping shifts, which make an order's work context ambiguous."""
    return roster.find_overlapping_shifts(read_shifts(spark, input_dir))


def roster_enrichment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stored_dir: str | None = None,
) -> DataFrame:
    """Enrich each dated order with the shift or day off during which it was placed.

    Writes ``orders_enriched`` with all fact columns, ``roster_insights`` and
    ``shift_type_summary``. Reads ``fact_orders`` from ``stored_dir`` if provided.
    """
    warehouse = Warehouse(spark, output_dir)
    fact = UpstreamTables(spark, input_dir, stored_dir).fact()
    shifts = read_shifts(spark, input_dir)
    enriched = warehouse.replace(
        "orders_enriched", shift_matching.enrich_orders(fact, shifts)
    )
    warehouse.replace_all(
        {
            "roster_insights": work_context.workday_insights(enriched),
            "shift_type_summary": work_context.shift_type_summary(enriched),
        }
    )
    return enriched.select(
        *_ORDER_KEY_AND_TIME_COLUMNS, *shift_matching.CONTEXT_COLUMNS
    )


def overnight_shift_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match orders to shifts, including the hours of overnight shifts that fall after midnight."""
    orders = read_orders(spark, input_dir)
    shifts = read_shifts(spark, input_dir)
    is_overnight_match = flag(col("shift_date") < col("order_date"))
    return shift_matching.enrich_orders(orders, shifts, overnight=True).select(
        *_ORDER_KEY_AND_TIME_COLUMNS,
        "shift_date",
        "shift_type",
        *SHIFT_BOUND_COLUMNS,
        is_overnight_match.alias("is_overnight_match"),
    )


def last_finished_shift(spark: SparkSession, input_dir: str) -> DataFrame:
    """As-of join each dated order to the person's last completed shift, with the elapsed time."""
    orders = read_orders(spark, input_dir).select(*_ORDER_KEY_AND_TIME_COLUMNS)
    return shift_matching.with_last_finished_shift(
        orders, read_shifts(spark, input_dir)
    )


def template_shift_timing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stored_dir: str | None = None,
) -> DataFrame:
    """Compute each order's timing relative to the template hours of its shift type.

    Writes ``orders_shift_timing`` with all enriched columns, and ``template_coverage``. Reads
    ``orders_enriched`` from ``stored_dir`` if provided.
    """
    warehouse = Warehouse(spark, output_dir)
    orders_with_timing = shift_matching.template_timing(
        UpstreamTables(spark, input_dir, stored_dir).enriched()
    )
    stored_orders = warehouse.replace("orders_shift_timing", orders_with_timing)
    warehouse.replace(
        "template_coverage", work_context.template_coverage(stored_orders)
    )
    return stored_orders.select(
        *_ORDER_KEY_AND_TIME_COLUMNS, *shift_matching.TEMPLATE_COLUMNS
    )


def template_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count, per shift type, the orders that a template covers and classifies as after-shift."""
    orders_with_timing = shift_matching.template_timing(read_enriched(spark, input_dir))
    return work_context.template_coverage(orders_with_timing)


def roster_insights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each person's workday share of orders and after-shift statistics."""
    return work_context.workday_insights(read_enriched(spark, input_dir))


def shift_type_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each person's orders, spend and delivery time across shift types."""
    return work_context.shift_type_summary(read_enriched(spark, input_dir))


def roster_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report why orders match no shift, since unmatched orders are counted as workday orders."""
    return work_context.roster_coverage(
        read_orders(spark, input_dir), read_shifts(spark, input_dir)
    )


def post_shift_ordering(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize orders placed within three hours after a shift ends, per shift type."""
    orders = read_orders(spark, input_dir)
    shifts = read_shifts(spark, input_dir)
    return work_context.post_shift_ordering(orders, shifts)


def shift_order_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare shift types by orders per hour worked, including shifts with no orders."""
    orders = read_orders(spark, input_dir)
    shifts = read_shifts(spark, input_dir)
    return work_context.shift_order_rates(orders, shifts)


def person_day_context(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate work and spend per person and rostered day, including days with no orders."""
    return work_context.build_person_days(
        read_orders(spark, input_dir), read_shifts(spark, input_dir)
    )


def work_streak_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize ordering by the number of consecutive days worked."""
    return work_context.summarize_work_streaks(person_day_context(spark, input_dir))


def context_versus_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare how well the roster and the calendar explain each person's daily spend variance."""
    return work_context.compute_unexplained_spend_variance(
        person_day_context(spark, input_dir)
    )
