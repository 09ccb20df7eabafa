"""Parsing of manually entered roster rows into shifts with a start, an end and work hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    least,
    lit,
    lower,
    pmod,
    when,
)

from shiftbite.functions.cells import block_filter_pushdown, number, text_value
from shiftbite.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    timestamp_at_seconds,
    calendar_date,
    seconds_since_midnight,
    normalize_clock_time,
    minutes_between,
)
from shiftbite.operators.joins import lookup_join
from shiftbite.operators.schema import (
    PERSON_KEY,
    require_columns,
    add_missing_columns,
    with_standard_names,
)
from shiftbite.scratch import checkpoint_df

DAY_OFF = "day off"
UNKNOWN_SHIFT_TYPE = "unknown"

SHIFT_BOUND_COLUMNS = ("shift_start_dt", "shift_end_dt")
SHIFT_COLUMNS = ("shift_date", "shift_type", *SHIFT_BOUND_COLUMNS, "work_hours")

# Accepted headers for each roster column, in priority order. A name ending in _1 is usually a
# legend beside the roster, so it is used only if the sheet lacks the primary column entirely.
ROSTER_HEADERS = {
    "shift_date": ("shift_date", "date"),
    "shift_start": ("shift_start", "shift_start_1"),
    "shift_end": ("shift_end", "shift_end_1"),
    "shift_type": ("shift_type", "shift_type_1"),
    "shift_hours": ("shift_hours", "hours"),
}


def resolve_columns(sheet: DataFrame, keep: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Select the five roster columns under their standard names. Only the hours are optional."""
    standardized = add_missing_columns(
        with_standard_names(sheet, ROSTER_HEADERS), {"shift_hours": "string"}
    )
    require_columns(standardized, [*keep, *ROSTER_HEADERS], "The roster")
    return standardized.select(
        *keep, *(col(name).cast("string") for name in ROSTER_HEADERS)
    )


def parse_lines(sheet: DataFrame, keep: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Parse each row's date, type, stated hours, and start and end as seconds since midnight."""
    normalized = resolve_columns(sheet, keep).withColumns(
        {name: normalize_clock_time(name) for name in ("shift_start", "shift_end")}
    )
    return normalized.select(
        *keep,
        block_filter_pushdown(calendar_date("shift_date")).alias("shift_date"),
        coalesce(lower(text_value("shift_type")), lit(UNKNOWN_SHIFT_TYPE)).alias(
            "shift_type"
        ),
        seconds_since_midnight("shift_start").alias("start_seconds"),
        seconds_since_midnight("shift_end").alias("end_seconds"),
        number("shift_hours").alias("stated_hours"),
    )


def build_line_intervals(
    sheet: DataFrame, keep: Sequence[str] = PERSON_KEY
) -> DataFrame:
    """Build a shift interval for every row with a valid date, without deduplicating.

    An end time at or before the start falls on the next day, so equal times mean 24 hours. Days
    off and rows with an unparsable time have null bounds. Stated hours take precedence over the
    computed duration.
    """
    parsed = parse_lines(sheet, keep).filter("shift_date IS NOT NULL")
    start = col("start_seconds")
    seconds_until_end = pmod(col("end_seconds") - start - 1, lit(SECONDS_PER_DAY)) + 1
    duration = when(is_work_shift(), seconds_until_end)
    return parsed.select(
        *keep,
        "shift_date",
        "shift_type",
        when(duration.isNotNull(), timestamp_at_seconds("shift_date", start)).alias(
            "shift_start_dt"
        ),
        timestamp_at_seconds("shift_date", start + duration).alias("shift_end_dt"),
        coalesce("stated_hours", duration / SECONDS_PER_HOUR).alias("work_hours"),
    )


def shift_intervals(sheet: DataFrame, by: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Return the distinct shifts and days off in a raw roster."""
    return build_line_intervals(sheet, by).distinct()


def is_work_shift() -> Column:
    """Return whether the shift type is anything other than a day off."""
    return col("shift_type") != DAY_OFF


def filter_bounded_shifts(shifts: DataFrame) -> DataFrame:
    """Keep the shifts that have a start and an end."""
    return shifts.filter("shift_end_dt IS NOT NULL")


def dates_spanned(start: str = "shift_start_dt", end: str = "shift_end_dt") -> Column:
    """Return the one or two dates a shift spans, used to turn a range join into an equi-join."""
    return array_distinct(array(col(start).cast("date"), col(end).cast("date")))


def find_overlapping_shifts(
    shifts: DataFrame, by: Sequence[str] = PERSON_KEY
) -> DataFrame:
    """Find the pairs of distinct shift intervals that overlap for the same person.

    The later interval of such a pair starts inside the earlier one, so each interval is compared
    only with those that start on a date it spans. Skewed days are spread across several tasks.
    """
    intervals = checkpoint_df(
        filter_bounded_shifts(shifts).select(*by, *SHIFT_BOUND_COLUMNS).distinct()
    )
    first = intervals.toDF(*by, "first_start", "first_end").withColumn(
        "day", explode(dates_spanned("first_start", "first_end"))
    )
    second = intervals.toDF(*by, "second_start", "second_end").withColumn(
        "day", col("second_start").cast("date")
    )
    is_ordered_pair = array("first_start", "first_end") < array(
        "second_start", "second_end"
    )
    overlap_minutes = minutes_between("second_start", least("first_end", "second_end"))
    return (
        lookup_join(
            first,
            second,
            [*by, "day"],
            spread_by=["first_start", "first_end"],
            how="inner",
        )
        .withColumn("overlap_minutes", overlap_minutes)
        .filter(is_ordered_pair & (col("overlap_minutes") > 0))
        .drop("day")
    )
