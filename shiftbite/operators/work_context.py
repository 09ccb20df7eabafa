"""Summaries relating work schedules to ordering, aggregated by shift and by rostered day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    exists,
    explode,
    inline,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    var_pop,
    weekday,
    when,
)

from shiftbite.functions.calendar import is_weekend
from shiftbite.functions.times import SECONDS_PER_HOUR, seconds_between
from shiftbite.operators.cleaning import filter_dated
from shiftbite.operators.kpis import aggregate_orders_and_spend
from shiftbite.operators.roster import (
    SHIFT_BOUND_COLUMNS,
    DAY_OFF,
    SHIFT_COLUMNS,
    dates_spanned,
    is_work_shift,
    filter_bounded_shifts,
)
from shiftbite.operators.schema import PERSON_KEY, explode_cases, cast_to_double
from shiftbite.operators.shift_matching import (
    POST_SHIFT_MINUTES,
    current_shift,
    recent_shift,
    with_day_plan,
)
from shiftbite.operators.summaries import (
    count,
    mean,
    median,
    quantile,
    sum_or_zero,
    summarize,
)
from shiftbite.scratch import checkpoint_df

# Differences between summed amounts below this tolerance are floating-point error.
_AMOUNT_TOLERANCE = 1e-9


def workday_insights(enriched: DataFrame, by: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Compute the workday share of orders and statistics for orders at or after their shift's end."""
    minutes_after_end = when(
        col("mins_after_shift_end") >= 0, col("mins_after_shift_end")
    )
    measures = {
        "total_orders": count(),
        "share_workday": mean("is_workday"),
        "after_shift_orders": count(minutes_after_end),
        "median_mins_after": median(),
        "p90_mins_after": quantile(0.9),
    }
    return summarize(enriched, by, measures, minutes_after_end)


def shift_type_summary(
    enriched: DataFrame, by: Sequence[str] = PERSON_KEY
) -> DataFrame:
    """Summarize matched orders, spend and delivery time per shift type, ranked by order count."""
    matched_orders = cast_to_double(
        enriched, ["total_paid", "delivery_minutes"]
    ).dropna(subset="shift_type")
    measures = {
        "orders": count(),
        "avg_spend": mean("total_paid"),
        "median_delivery": median(),
    }
    rank_window = Window.partitionBy(*by).orderBy(desc("orders"), "shift_type")
    return summarize(
        matched_orders, [*by, "shift_type"], measures, "delivery_minutes"
    ).withColumn("type_rank", row_number().over(rank_window))


def template_coverage(timed: DataFrame) -> DataFrame:
    """Count orders per shift type: in total, with template bounds, and at or after the template end."""
    return timed.groupBy("shift_type_norm").agg(
        F.count("*").alias("orders"),
        F.count("shift_end_dt").alias("with_shift_end"),
        count_if(col("is_after_shift_fixed") == 1).alias("after_shift"),
    )


def roster_coverage(orders: DataFrame, shifts: DataFrame) -> DataFrame:
    """Count each person's dated orders by roster match type, or by reason for not matching."""
    reason = (
        when(col("shift_type") == DAY_OFF, "day_off")
        .when(col("shift_type").isNotNull(), "in_shift")
        .when(col("day_plan").isNull(), "date_not_rostered")
        .when(
            exists("day_plan", lambda shift: shift.shift_end_dt.isNull()),
            "unusable_clocks",
        )
        .otherwise("outside_shift")
    )
    reason_counts = (
        with_day_plan(orders, shifts)
        .withColumn("shift_type", current_shift().shift_type)
        .groupBy(*PERSON_KEY, reason.alias("reason"))
        .agg(F.count("*").alias("orders"))
    )
    rostered_people = shifts.select(
        *PERSON_KEY, lit(True).alias("has_roster")
    ).distinct()
    return reason_counts.join(rostered_people, list(PERSON_KEY), "left").select(
        *PERSON_KEY,
        when(col("has_roster"), col("reason")).otherwise("no_roster").alias("reason"),
        "orders",
        (col("orders") / F.sum("orders").over(Window.partitionBy(*PERSON_KEY))).alias(
            "order_share"
        ),
    )


def post_shift_ordering(
    orders: DataFrame, shifts: DataFrame, horizon_minutes: int = POST_SHIFT_MINUTES
) -> DataFrame:
    """Summarize orders placed within ``horizon_minutes`` after a shift ends, per shift type."""
    post_shift_orders = checkpoint_df(
        with_day_plan(orders, shifts, reach_minutes=horizon_minutes)
        .select(*PERSON_KEY, "total_paid", inline(array(recent_shift(horizon_minutes))))
        .dropna(subset="shift_type")
    )
    counts = post_shift_orders.groupBy("shift_type").agg(
        F.count("*").alias("orders"), count_distinct(*PERSON_KEY).alias("subjects")
    )
    measures = {
        "avg_spend": mean("total_paid"),
        "median_delay": median(),
        "p90_delay": quantile(0.9),
    }
    stats = summarize(post_shift_orders, ["shift_type"], measures, "minutes")
    return counts.join(stats, "shift_type")


def shift_order_rates(
    orders: DataFrame, shifts: DataFrame, by: Sequence[str] = PERSON_KEY
) -> DataFrame:
    """Compute orders per 100 hours worked by shift type. An order in two shifts counts for both."""
    shift_key = [*by, "shift_type", *SHIFT_BOUND_COLUMNS]
    shift_days = (
        filter_bounded_shifts(shifts)
        .select(*shift_key)
        .distinct()
        .withColumn("day", explode(dates_spanned()))
    )
    # Pre-aggregate by minute so each shift joins to at most 1,440 rows per date.
    orders_per_minute = (
        filter_dated(orders)
        .groupBy(*by, "ordered_time")
        .agg(F.count("*").alias("placed"))
        .withColumn("day", col("ordered_time").cast("date"))
    )
    in_shift_count = when(
        col("ordered_time").between(*map(col, SHIFT_BOUND_COLUMNS)), col("placed")
    )
    orders_per_shift = (
        shift_days.join(orders_per_minute, [*by, "day"], "left")
        .groupBy(*shift_key)
        .agg(sum_or_zero(in_shift_count).alias("orders"))
    )
    total_hours = F.sum(seconds_between(*SHIFT_BOUND_COLUMNS)) / SECONDS_PER_HOUR
    return orders_per_shift.groupBy("shift_type").agg(
        F.count("*").alias("shifts"),
        count_if(col("orders") > 0).alias("shifts_with_order"),
        total_hours.alias("interval_hours"),
        F.sum("orders").alias("orders"),
        (100 * F.sum("orders") / total_hours).alias("orders_per_100_hours"),
    )


def build_person_days(
    orders: DataFrame, shifts: DataFrame, by: Sequence[str] = PERSON_KEY
) -> DataFrame:
    """Return one row per person and rostered date, with its day type, hours, orders and spend."""
    earliest_shift = F.min(
        when(
            is_work_shift(),
            struct(isnull("shift_start_dt"), "shift_start_dt", "shift_type"),
        )
    )
    distinct_shifts = shifts.select(*by, *SHIFT_COLUMNS).distinct()
    roster_days = distinct_shifts.groupBy(*by, "shift_date").agg(
        coalesce(earliest_shift["shift_type"], lit(DAY_OFF)).alias("day_type"),
        sum_or_zero(when(is_work_shift(), col("work_hours"))).alias("work_hours"),
        weekday("shift_date").alias("weekday"),
    )
    daily_orders = aggregate_orders_and_spend(
        filter_dated(orders), *by, col("order_date").alias("shift_date")
    )
    return roster_days.join(daily_orders, [*by, "shift_date"], "left").fillna(
        {"orders": 0, "spend": 0.0}
    )


def summarize_work_streaks(
    person_days: DataFrame, by: Sequence[str] = PERSON_KEY
) -> DataFrame:
    """Summarize orders by consecutive days worked, from :func:`build_person_days` output."""
    date_window = Window.partitionBy(*by).orderBy("shift_date")
    worked_date = when(col("day_type") != DAY_OFF, col("shift_date"))
    worked_previous_day = (
        lag(worked_date).over(date_window).eqNullSafe(date_sub("shift_date", 1))
    )
    with_streak_starts = person_days.withColumn(
        "fresh_start", when(~worked_previous_day, col("shift_date"))
    )
    streak_day = datediff(worked_date, F.max("fresh_start").over(date_window)) + 1
    return (
        with_streak_starts.withColumn("streak_day", coalesce(streak_day, lit(0)))
        .groupBy("streak_day")
        .agg(
            F.count("*").alias("person_days"),
            count_if(col("orders") > 0).alias("days_with_order"),
            F.sum("orders").alias("orders"),
            avg("spend").alias("avg_daily_spend"),
        )
    )


def compute_unexplained_spend_variance(
    person_days: DataFrame, by: Sequence[str] = PERSON_KEY
) -> DataFrame:
    """Compute the share of daily spend variance unexplained by each of day type, weekday and weekend."""
    factors = {
        "day_type": {"level": col("day_type")},
        "weekday": {"level": col("weekday").cast("string")},
        "weekend": {"level": is_weekend("shift_date").cast("string")},
    }
    level_stats = (
        person_days.select(*by, "spend", explode_cases("factor", factors))
        .groupBy(*by, "factor", "level")
        .agg(
            F.count("*").alias("days"),
            avg("spend").alias("mean"),
            var_pop("spend").alias("variance"),
            F.min("spend").alias("lowest"),
            F.max("spend").alias("highest"),
        )
    )
    day_count = col("days")
    factor_window = Window.partitionBy(*by, "factor")
    overall_mean = F.sum(day_count * col("mean")).over(factor_window) / F.sum(
        day_count
    ).over(factor_window)
    ss_within = F.sum(day_count * col("variance"))
    ss_between = F.sum(day_count * col("offset") ** 2)
    has_variance = F.max("highest") - F.min("lowest") > _AMOUNT_TOLERANCE
    return (
        level_stats.withColumn("offset", col("mean") - overall_mean)
        .groupBy(*by, "factor")
        .agg(
            F.sum(day_count).alias("person_days"),
            F.count("*").alias("group_count"),
            when(has_variance, try_divide(ss_within, ss_within + ss_between)).alias(
                "unexplained_share"
            ),
        )
    )
