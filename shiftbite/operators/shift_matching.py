"""Match orders to each person's roster: during a shift, on a day off, or after a shift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    isnull,
    lag,
    lead,
    lit,
    lower,
    sequence,
    sort_array,
    struct,
)

from shiftbite.functions.cells import flag, trim_whitespace
from shiftbite.functions.names import map_lookup
from shiftbite.functions.times import (
    SECONDS_PER_HOUR,
    timestamp_at_seconds,
    minutes_between,
    seconds_between,
)
from shiftbite.operators.cleaning import filter_dated
from shiftbite.operators.joins import lookup_join
from shiftbite.operators.roster import (
    SHIFT_BOUND_COLUMNS,
    DAY_OFF,
    SHIFT_COLUMNS,
    UNKNOWN_SHIFT_TYPE,
    is_work_shift,
    filter_bounded_shifts,
)
from shiftbite.operators.schema import (
    ORDER_KEY,
    ORDER_TIME_COLUMNS,
    PERSON_KEY,
    find_first_column,
    require_columns,
    union_all,
    parse_timestamp_columns,
)
from shiftbite.operators.sequences import with_forward_fill

# Orders placed up to this many minutes after a shift ends count as post-shift orders.
POST_SHIFT_MINUTES = 180

# Standard start and end of each shift type, in hours since midnight on its start date.
SHIFT_TEMPLATES = {
    "morning shift": (7, 15),
    "evening shift": (15, 23),
    "night shift": (23, 24 + 7),
}
# Common misspellings of shift types.
TYPE_CORRECTIONS = {"evenning shift": "evening shift"}

CONTEXT_COLUMNS = (
    "shift_type",
    *SHIFT_BOUND_COLUMNS,
    "work_hours",
    "is_workday",
    "mins_after_shift_end",
    "is_after_shift",
)
TEMPLATE_COLUMNS = (
    "shift_type_norm",
    *SHIFT_BOUND_COLUMNS,
    "mins_from_shift_start_fixed",
    "mins_after_shift_end_fixed",
    "is_after_shift_fixed",
)


def build_day_plans(
    shifts: DataFrame, by: Sequence[str] = PERSON_KEY, reach_minutes: int | None = None
) -> DataFrame:
    """Return one row per person and date, with an array of shifts sorted by match priority.

    Shifts sort by latest start, then earliest end, with days off last. A shift is listed on its
    start date or, if ``reach_minutes`` is set, on every date up to that many minutes after its end.

    Rows are deduplicated before the shuffle and pruned by :func:`_prune_dominated_shifts`, so array
    size is bounded by the number of clock times, even for a shared account with many rows per day.
    """
    plan_date = col("shift_date")
    if reach_minutes is not None:
        last_date = expr(f"date(shift_end_dt + INTERVAL {reach_minutes:d} MINUTES)")
        plan_date = explode(sequence(plan_date, coalesce(last_date, plan_date)))
    daily_shifts = (
        shifts.select(*by, *SHIFT_COLUMNS)
        .distinct()
        .withColumn("order_date", plan_date)
    )
    entry = struct(*_shift_priority_order(), "shift_date", "shift_start_dt")
    return (
        _prune_dominated_shifts(
            daily_shifts.withColumn("is_off", ~is_work_shift()), [*by, "order_date"]
        )
        .groupBy(*by, "order_date")
        .agg(sort_array(collect_list(entry)).alias("day_plan"))
    )


def with_day_plan(
    orders: DataFrame,
    shifts: DataFrame,
    by: Sequence[str] = PERSON_KEY,
    reach_minutes: int | None = None,
) -> DataFrame:
    """Join each dated order to the ``day_plan`` for its person and date, or null if there is none.

    Plans are unique per join key, so the join cannot fan out and needs no ranking afterwards.
    """
    require_columns(orders, ["ordered_time", *by], "The fact table")
    parsed_orders = filter_dated(parse_timestamp_columns(orders, ["ordered_time"]))
    dated_orders = parsed_orders.withColumn("order_date", expr("date(ordered_time)"))
    joined = lookup_join(
        dated_orders, build_day_plans(shifts, by, reach_minutes), [*by, "order_date"]
    )
    return joined.select(*dated_orders.columns, "day_plan")


def current_shift(overnight: bool = False) -> Column:
    """Return the first ``day_plan`` entry that contains the order, falling back to a day off."""

    def matches_order(shift: Column) -> Column:
        contains_order = col("ordered_time").between(
            shift.shift_start_dt, shift.shift_end_dt
        )
        if not overnight:
            contains_order &= shift.shift_date == col("order_date")
        return contains_order | (shift.shift_type == DAY_OFF)

    return get(F.filter("day_plan", matches_order), 0)


def recent_shift(horizon_minutes: int) -> Column:
    """Return the ``shift_type`` and elapsed ``minutes`` of the last shift to end within the horizon.

    The order's ``day_plan`` must cover the horizon. Ties are broken by latest start, then by type.
    """
    ended_shifts_sql = f"""filter(day_plan, shift -> shift.shift_end_dt <= ordered_time
        AND shift.shift_end_dt >= ordered_time - INTERVAL {horizon_minutes:d} MINUTES)"""
    elapsed_sql = """struct(
        bigint(ordered_time - shift.shift_end_dt) / 60 AS minutes,
        ordered_time - shift.shift_start_dt AS since_start,
        shift.shift_type AS shift_type)"""
    return expr(f"array_min(transform({ended_shifts_sql}, shift -> {elapsed_sql}))")


def enrich_orders(
    orders: DataFrame,
    shifts: DataFrame,
    by: Sequence[str] = PERSON_KEY,
    overnight: bool = False,
) -> DataFrame:
    """Enrich each dated order with the shift that contains it (bounds inclusive) or its day off.

    A shift matches only on its start date, unless ``overnight`` is set. An unmatched order counts
    as a workday order and has a null ``shift_type``.
    """
    minutes_after_end = minutes_between("shift.shift_end_dt", "ordered_time")
    context_columns = {
        **{name: expr(f"shift.{name}") for name in SHIFT_COLUMNS},
        "is_workday": 1 - flag(col("shift.shift_type") == DAY_OFF),
        "mins_after_shift_end": minutes_after_end,
        "is_after_shift": (minutes_after_end >= 0).cast("int"),
    }
    return (
        with_day_plan(orders, shifts, by, reach_minutes=0 if overnight else None)
        .withColumn("shift", current_shift(overnight))
        .withColumns(context_columns)
        .drop("day_plan", "shift")
    )


def join_orders_to_shifts(
    orders: DataFrame, shifts: DataFrame, by: Sequence[str] = PERSON_KEY
) -> DataFrame:
    """Inner join each order to every row of ``shifts`` that starts on its date and contains it."""
    keyed_shifts = shifts.select(
        *by,
        col("shift_start_dt").cast("date").alias("order_date"),
        "shift_type",
        *SHIFT_BOUND_COLUMNS,
    )
    joined = lookup_join(orders, keyed_shifts, [*by, "order_date"], how="inner")
    is_in_shift = col("ordered_time").between(*map(col, SHIFT_BOUND_COLUMNS))
    return joined.filter(is_in_shift).select(
        *orders.columns, "shift_type", *SHIFT_BOUND_COLUMNS
    )


def with_last_finished_shift(
    orders: DataFrame,
    shifts: DataFrame,
    by: Sequence[str] = PERSON_KEY,
    horizon_minutes: int = POST_SHIFT_MINUTES,
) -> DataFrame:
    """As-of join each dated order to the most recently ended shift, with no lookback limit.

    Shift ends and orders are unioned into one timeline per person, and the latest shift end is
    forward-filled. An order is therefore never paired with more than one shift.
    """
    # Among shifts with the same end time, the shortest has the latest start.
    shortest_shift = F.min(struct(seconds_between(*SHIFT_BOUND_COLUMNS), "shift_type"))
    shift_ends = (
        filter_bounded_shifts(shifts)
        .groupBy(*by, "shift_end_dt")
        .agg(shortest_shift["shift_type"].alias("shift_type"))
        .select(
            *by,
            col("shift_end_dt").alias("ordered_time"),
            struct("shift_type", "shift_end_dt").alias("ending"),
        )
    )
    timeline = union_all([filter_dated(orders), shift_ends])
    # A shift end has a null order key, so it sorts before orders with the same timestamp.
    filled = with_forward_fill(
        timeline, by, ["ordered_time", *ORDER_KEY], "ending", "finished"
    )
    minutes_since_end = minutes_between("finished.shift_end_dt", "ordered_time")
    return filled.filter(col("ending").isNull()).select(
        *orders.columns,
        "finished.*",
        minutes_since_end.alias("mins_since_shift_end"),
        flag(minutes_since_end <= horizon_minutes).alias("is_post_shift"),
    )


def with_template_bounds(
    orders: DataFrame, templates: Mapping[str, tuple[int, int]] = SHIFT_TEMPLATES
) -> DataFrame:
    """Replace the shift bounds with the shift type's template hours on the order's date."""
    time_col = find_first_column(
        orders, ORDER_TIME_COLUMNS, "The enriched orders table"
    )
    require_columns(orders, ["shift_type"], "The enriched orders table")
    cleaned_type = coalesce(
        lower(trim_whitespace("shift_type")), lit(UNKNOWN_SHIFT_TYPE)
    )

    def template_bound(index: int) -> Column:
        offsets = {
            shift_type: hours[index] * SECONDS_PER_HOUR
            for shift_type, hours in templates.items()
        }
        return timestamp_at_seconds(
            col(time_col).cast("date"), map_lookup(col("shift_type_norm"), offsets)
        )

    return (
        parse_timestamp_columns(orders, [time_col])
        .withColumn(
            "shift_type_norm",
            coalesce(map_lookup(cleaned_type, TYPE_CORRECTIONS), cleaned_type),
        )
        .withColumns(
            {
                name: template_bound(index)
                for index, name in enumerate(SHIFT_BOUND_COLUMNS)
            }
        )
    )


def template_timing(
    orders: DataFrame, templates: Mapping[str, tuple[int, int]] = SHIFT_TEMPLATES
) -> DataFrame:
    """Apply :func:`with_template_bounds` and add each order's signed minutes from those bounds."""
    time_col = find_first_column(
        orders, ORDER_TIME_COLUMNS, "The enriched orders table"
    )
    minutes_after_end = minutes_between("shift_end_dt", time_col)
    return with_template_bounds(orders, templates).withColumns(
        {
            "mins_from_shift_start_fixed": minutes_between("shift_start_dt", time_col),
            "mins_after_shift_end_fixed": minutes_after_end,
            "is_after_shift_fixed": flag(minutes_after_end >= 0),
        }
    )


def _shift_priority_order() -> list[Column | str]:
    latest_start_first = seconds_between(
        "shift_start_dt", col("order_date").cast("timestamp_ntz")
    )
    tie_breakers = ["shift_type", isnull("work_hours"), "work_hours"]
    return ["is_off", latest_start_first, "shift_end_dt", *tie_breakers]


def _prune_dominated_shifts(
    daily_shifts: DataFrame, day_key: Sequence[str]
) -> DataFrame:
    """Drop shifts that can never be an order's in-shift or post-shift match.

    Shifts with identical bounds are deduplicated by priority. A shift is also dropped if it is
    covered by the next shorter shift with the same start plus the next shorter one with the same
    end, since both have higher priority. Each remaining shift is either the shortest at its start
    or end, or over twice as long as the next shorter one there. This leaves at most 18 shifts per
    clock time, because a day has fewer than 2 ** 17 seconds.
    """
    bounds = struct("is_off", *SHIFT_BOUND_COLUMNS)
    priority_window = Window.partitionBy(*day_key).orderBy(*_shift_priority_order())
    same_end_window = Window.partitionBy(*day_key, "shift_end_dt").orderBy(
        "shift_start_dt"
    )
    is_covered = "previous.shift_start_dt = shift_start_dt AND later_start <= previous.shift_end_dt"
    return (
        daily_shifts.withColumn("previous", lag(bounds).over(priority_window))
        .filter(~bounds.eqNullSafe(col("previous")))
        .withColumn("later_start", lead("shift_start_dt").over(same_end_window))
        .filter(f"({is_covered}) IS NOT TRUE")
    )
