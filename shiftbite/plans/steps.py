"""Individual steps of the larger jobs, run standalone over the full input.

Use these to debug row-level results: most return a step's input alongside its output. They call
the same operators as the jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from shiftbite.functions import calendar
from shiftbite.functions.cells import number
from shiftbite.functions.times import minutes_between, parse_strict_timestamp
from shiftbite.operators import (
    behavior,
    cashflow,
    cleaning,
    food_context,
    kpis,
    menus,
    quality,
    roster,
    schema,
    shift_matching,
    star,
    work_context,
)
from shiftbite.operators.cleaning import TIME_COLUMNS
from shiftbite.operators.roster import SHIFT_BOUND_COLUMNS
from shiftbite.operators.schema import ORDER_KEY, PERSON_KEY
from shiftbite.operators.sequences import with_row_number
from shiftbite.plans.inputs import (
    read_enriched,
    read_exports,
    read_items,
    read_orders,
    read_profile,
    read_shifts,
)
from shiftbite.scratch import stage_as_parquet
from shiftbite.sources import raw
from shiftbite.sources.tables import Warehouse


def union_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the raw exports by column name, filling missing columns with nulls."""
    return read_exports(spark, input_dir).select(
        *ORDER_KEY, *PERSON_KEY, *cleaning.COLUMN_PARSERS
    )


def coerce_timestamps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse both timestamps strictly, to show which values would be lost without repair."""
    parsed_columns = (parse_strict_timestamp(name).alias(name) for name in TIME_COLUMNS)
    return read_exports(spark, input_dir).select(*ORDER_KEY, *parsed_columns)


def coerce_numeric(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw and parsed values of each order's four main amount columns."""
    amounts = (
        number(field).alias(f"{field}_number") for field in quality.AMOUNT_FIELDS
    )
    return read_exports(spark, input_dir).select(
        *ORDER_KEY, *quality.AMOUNT_FIELDS, *amounts
    )


def cross_field_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each order's repaired timestamps with their cross-field validation flags."""
    flags = ["delivery_before_order", "year_diff", "year_mismatch", "delivery_time_bad"]
    return _read_flagged_orders(spark, input_dir).select(
        *ORDER_KEY, *TIME_COLUMNS, *flags
    )


def mask_flagged(spark: SparkSession, input_dir: str) -> DataFrame:
    """Set invalid delivery timestamps to null without dropping their orders."""
    masked = cleaning.mask_flagged(
        _read_flagged_orders(spark, input_dir), "delivery_time_bad", "delivered_time"
    )
    return masked.select(*ORDER_KEY, *TIME_COLUMNS, "delivery_time_bad")


def delivery_duration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each delivery's duration in minutes with its source timestamps, including seconds."""
    return cleaning.with_delivery_minutes(mask_flagged(spark, input_dir))


def quantile_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag deliveries whose duration exceeds the 99.5th percentile."""
    flagged = cleaning.flag_outliers(read_orders(spark, input_dir))
    return flagged.select(
        *ORDER_KEY, "delivered_time", "delivery_minutes", "delivery_minutes_outlier"
    )


def standardize_platform(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count orders by raw platform value and its canonical name."""
    return _count_spellings(spark, input_dir, "platform", "platform")


def canonical_restaurant(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count orders by raw restaurant value and its canonical name."""
    return _count_spellings(spark, input_dir, "restaurant_name", "restaurant")


def drop_undated(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the orders with a non-null timestamp, which are the ones time-based jobs use."""
    return cleaning.filter_dated(_read_order_columns(spark, input_dir, "ordered_time"))


def fee_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each order's fees with their sum and their share of the total paid."""
    fee_columns = [
        "delivery_fee",
        "service_fee",
        "total_paid",
        "total_fees",
        "fees_ratio",
    ]
    return _read_order_columns(spark, input_dir, *fee_columns)


def unit_value_ratios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each order's cost per item and delivery minutes per currency unit paid."""
    orders_with_ratios = behavior.with_unit_values(read_orders(spark, input_dir))
    return orders_with_ratios.select(*ORDER_KEY, "cost_per_item", "mins_per_currency")


def row_fingerprint(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each order a content hash, shared only by its duplicates, and a unique id."""
    orders = cleaning.clean_orders(read_exports(spark, input_dir))
    return quality.with_content_ids(
        stage_as_parquet(quality.compute_fingerprints(orders))
    )


def project_fact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fact table without its dimension keys and with the item count added."""
    orders = cleaning.flag_outliers(read_orders(spark, input_dir))
    return star.project_fact(orders, extra_columns=["items_count"])


def calendar_parts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each order timestamp with its date, hour, weekday and weekend flag."""
    calendar_columns = ["order_date", "order_hour", "order_weekday", "is_weekend"]
    return _read_order_columns(spark, input_dir, "ordered_time", *calendar_columns)


def period_buckets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each order date with its month and week start (Monday)."""
    month = calendar.month_label("order_date")
    week = calendar.week_start("order_date")
    dates = _read_order_columns(spark, input_dir, "order_date")
    return dates.withColumns({"order_month": month, "order_week": week})


def daypart_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each order's hour with its dinner and late-night flags."""
    is_dinner = calendar.is_dinner("order_hour")
    is_late_night = calendar.is_late_night("order_hour")
    hours = _read_order_columns(spark, input_dir, "order_hour")
    return hours.withColumns({"is_dinner": is_dinner, "is_late_night": is_late_night})


def pay_cycle_features(
    spark: SparkSession, input_dir: str, payday: int = calendar.PAYDAY
) -> DataFrame:
    """Add weekly pay cycle features to all orders, including undated ones."""
    dates = _read_order_columns(spark, input_dir, "order_date")
    return dates.withColumns(calendar.pay_cycle_columns("order_date", payday))


def rent_cycle_features(
    spark: SparkSession, input_dir: str, due_day: int = calendar.RENT_DUE_DAY
) -> DataFrame:
    """Add monthly rent cycle features to all orders, including undated ones."""
    dates = _read_order_columns(spark, input_dir, "order_date")
    return dates.withColumns(calendar.rent_cycle_columns("order_date", due_day))


def format_timestamps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format both repaired timestamps as day-first strings with minute precision."""
    return cleaning.format_times_day_first(
        _read_flagged_orders(spark, input_dir)
    ).select(*ORDER_KEY, *TIME_COLUMNS)


def first_rows(spark: SparkSession, input_dir: str, how_many: int = 10) -> DataFrame:
    """Preview the first orders in load order."""
    columns = ["ordered_time", "restaurant", "total_paid"]
    return quality.preview_rows(read_orders(spark, input_dir), columns, how_many)


def csv_sink(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each person's daily KPIs to ``csv/kpi_orders_daily`` and read the files back."""
    csv_table = Warehouse(spark, output_dir).csv("kpi_orders_daily")
    return csv_table.replace(kpis.daily_kpis(read_orders(spark, input_dir)))


def star_key_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each order's platform, restaurant and date with their surrogate keys."""
    members = stage_as_parquet(
        _read_order_columns(spark, input_dir, *(dim.member for dim in star.DIMENSIONS))
    )
    dimensions = Warehouse.in_scratch(spark).replace_all(
        star.build_dimension_tables(members)
    )
    return star.build_fact_table(members, dimensions)


def restaurant_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each order's restaurant id back to its name."""
    orders = _read_order_columns(spark, input_dir, "restaurant")
    dimension = stage_as_parquet(star.RESTAURANTS.build(orders))
    orders_with_ids = star.RESTAURANTS.attach(orders, dimension).drop("restaurant")
    return food_context.with_restaurant(orders_with_ids, dimension)


def profile_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join all orders, including undated ones, to menu profiles on the exact restaurant name."""
    orders = _read_order_columns(spark, input_dir, "restaurant")
    return food_context.with_profile(orders, read_profile(spark, input_dir))


def menu_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each menu item with the text used for keyword matching."""
    return read_items(spark, input_dir).select(
        *menus.DISH_KEY, menus.search_text().alias("search_text")
    )


def keyword_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each menu item's search text with its food keyword flags."""
    return menu_text(spark, input_dir).withColumns(
        menus.keyword_flags(col("search_text"))
    )


def drop_unnamed_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw roster without the columns that had no header."""
    return schema.drop_unnamed_columns(raw.ROSTER_ROWS.read(spark, input_dir))


def resolve_duplicate_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the five raw roster columns in use, dropping legend columns with duplicate headers."""
    return roster.resolve_columns(raw.ROSTER_ROWS.read(spark, input_dir))


def roster_clock_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse every roster row, converting times of day to seconds since midnight."""
    return roster.parse_lines(raw.ROSTER_ROWS.read(spark, input_dir))


def work_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each dated roster row's start, end and hours, computing the hours if not stated."""
    return roster.build_line_intervals(
        raw.ROSTER_ROWS.read(spark, input_dir), [*PERSON_KEY, "saved_at"]
    )


def distinct_roster(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the roster rows that deduplicate to each distinct shift."""
    shifts = read_shifts(spark, input_dir)
    return shifts.groupBy(shifts.columns).agg(count("*").alias("lines"))


def shift_interval_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Range-join each order to every same-date shift that contains it, before tie-breaking."""
    orders = cleaning.filter_dated(
        _read_order_columns(spark, input_dir, *PERSON_KEY, "ordered_time", "order_date")
    )
    shifts = (
        roster.filter_bounded_shifts(read_shifts(spark, input_dir))
        .drop("work_hours")
        .distinct()
    )
    return shift_matching.join_orders_to_shifts(orders, shifts).drop("order_date")


def closest_shift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each on-shift order's most recently started shift and the minutes since its start."""
    gap_minutes = minutes_between("shift_start_dt", "ordered_time").alias(
        "gap_to_start_min"
    )
    on_shift_orders = roster.filter_bounded_shifts(read_enriched(spark, input_dir))
    return on_shift_orders.select(
        *ORDER_KEY, "shift_type", *SHIFT_BOUND_COLUMNS, gap_minutes
    )


def day_off_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each dated order to a day off on the same date, ignoring work shifts."""
    days_off = read_shifts(spark, input_dir).filter(~roster.is_work_shift())
    matched = shift_matching.enrich_orders(read_orders(spark, input_dir), days_off)
    return matched.select(*ORDER_KEY, "order_date", "shift_type", "work_hours")


def roster_priority_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each dated order to at most one roster row, preferring a shift over a day off."""
    return read_enriched(spark, input_dir).select(
        *ORDER_KEY, "shift_type", *SHIFT_BOUND_COLUMNS, "work_hours"
    )


def shift_context_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each dated order's roster match with its workday and after-shift flags."""
    flags = ["is_workday", "mins_after_shift_end", "is_after_shift"]
    return read_enriched(spark, input_dir).select(
        *ORDER_KEY, "shift_type", "shift_end_dt", *flags
    )


def shift_templates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each dated order's raw and normalized shift type with its template start and end."""
    orders_with_bounds = shift_matching.with_template_bounds(
        read_enriched(spark, input_dir)
    )
    return orders_with_bounds.select(
        *ORDER_KEY, "shift_type", "shift_type_norm", *SHIFT_BOUND_COLUMNS
    )


def template_offsets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each dated order's offset in minutes from the rostered and template shift ends."""
    offset_columns = [
        "mins_after_shift_end_fixed",
        "mins_from_shift_start_fixed",
        "is_after_shift_fixed",
    ]
    orders_with_timing = shift_matching.template_timing(read_enriched(spark, input_dir))
    return orders_with_timing.select(
        *ORDER_KEY, "mins_after_shift_end", *offset_columns
    )


def null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the export columns by null rate before any cleaning."""
    return quality.missing_rates(
        read_exports(spark, input_dir), list(cleaning.COLUMN_PARSERS)
    )


def monthly_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count dated orders per month, in chronological order."""
    return quality.monthly_row_counts(read_orders(spark, input_dir)).select(
        "month", "month_rows"
    )


def ranked_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all restaurants by order count, breaking ties by name."""
    totals = kpis.aggregate_orders_and_spend(
        read_orders(spark, input_dir), "restaurant"
    )
    return with_row_number(totals, [], [desc("orders"), "restaurant"], "place")


def weekly_frequency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each person's average orders per week, excluding weeks with no orders."""
    return behavior.habits(read_orders(spark, input_dir)).select(
        *PERSON_KEY, "avg_orders_per_week"
    )


def daypart_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each person's dinner and late-night shares of dated orders."""
    habits = behavior.habits(read_orders(spark, input_dir))
    return habits.select(*PERSON_KEY, "dinner_share", "late_night_share")


def behavior_analysis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the seven behavior metrics, one row per person."""
    return behavior.habits(read_orders(spark, input_dir))


def workday_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the share of all dated orders that were not placed on a day off."""
    insights = work_context.workday_insights(read_enriched(spark, input_dir), by=())
    return insights.select("total_orders", "share_workday")


def after_shift_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count orders placed at or after their matched shift's end, with the median and p90 delay."""
    insights = work_context.workday_insights(read_enriched(spark, input_dir), by=())
    return insights.select("after_shift_orders", "median_mins_after", "p90_mins_after")


def spend_by_payday(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare overall spend on payday with other days."""
    return _summarize_spend_by_cycle(spark, input_dir, "is_payday")


def spend_by_pay_cycle(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize overall spend by days since payday."""
    return _summarize_spend_by_cycle(spark, input_dir, "days_since_payday")


def spend_by_near_rent(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare overall spend just before rent is due with other days."""
    return _summarize_spend_by_cycle(spark, input_dir, "is_near_rent_due")


def spend_by_day_of_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize overall spend by day of month."""
    return _summarize_spend_by_cycle(spark, input_dir, "day_of_month")


def _read_flagged_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.flag_delivery_times(
        cleaning.parse_columns(read_exports(spark, input_dir))
    )


def _read_order_columns(
    spark: SparkSession, input_dir: str, *columns: Column | str
) -> DataFrame:
    return read_orders(spark, input_dir).select(*ORDER_KEY, *columns)


def _count_spellings(
    spark: SparkSession, input_dir: str, cell: str, name: str
) -> DataFrame:
    exports = read_exports(spark, input_dir).withColumn("raw_text", col(cell))
    return (
        star.as_orders(exports)
        .groupBy("raw_text", name)
        .agg(count("*").alias("orders"))
    )


def _summarize_spend_by_cycle(
    spark: SparkSession, input_dir: str, cycle: str
) -> DataFrame:
    orders = cashflow.with_cycles(cleaning.filter_dated(read_orders(spark, input_dir)))
    summaries = cashflow.cycle_summaries(orders, by=(), cycles=[cycle])
    return summaries.drop("cycle").withColumnRenamed("bucket", cycle)
