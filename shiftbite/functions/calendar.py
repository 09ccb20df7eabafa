"""Calendar periods, dayparts, and pay and rent cycles. Monday is weekday 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_format,
    date_sub,
    datediff,
    dayofmonth,
    last_day,
    least,
    lit,
    pmod,
    trunc,
    weekday,
    when,
)

from shiftbite.functions.cells import as_column, flag

# Payday is every Friday. Rent is due on the 30th and is flagged as near from three days before.
PAYDAY = 4
RENT_DUE_DAY = 30
NEAR_RENT_DAYS = 3

# Inclusive range of dinner hours, and the full list of late-night hours.
DINNER_HOURS = (18, 21)
LATE_NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)

SATURDAY = 5
PERIODS = ("year", "quarter", "month", "week")


def month_label(day: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return date_format(as_column(day).cast("date"), "yyyy-MM")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(as_column(day).cast("date"), "week")


def validate_period(period: str) -> str:
    """Return ``period`` if supported, else raise. Spark truncates to null for unknown periods."""
    if period not in PERIODS:
        raise ValueError(f"The period must be one of {PERIODS}, not {period!r}")
    return period


def is_weekend(day: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days or null."""
    return flag(weekday(day) >= SATURDAY)


def is_dinner(hour: Column | str) -> Column:
    """Return 1 from 18:00 to 21:59, and 0 for other hours or null."""
    return flag(as_column(hour).between(*DINNER_HOURS))


def is_late_night(hour: Column | str) -> Column:
    """Return 1 from 22:00 to 05:59, and 0 for other hours or null."""
    return flag(as_column(hour).isin(*LATE_NIGHT_HOURS))


def daypart(hour: Column | str) -> Column:
    """Classify an hour as ``dinner``, ``late_night`` or ``day``."""
    return (
        when(is_dinner(hour) == 1, "dinner")
        .when(is_late_night(hour) == 1, "late_night")
        .otherwise("day")
    )


def days_since_payday(day: Column | str, payday: Column | int = PAYDAY) -> Column:
    """Return the number of days since the last payday, from 0 (on payday) to 6."""
    return pmod(weekday(day) - payday, lit(7))


def pay_week_start(day: Column | str, payday: Column | int = PAYDAY) -> Column:
    """Return the payday on or before a date."""
    return date_sub(day, days_since_payday(day, payday))


def pay_cycle_columns(day: Column | str, payday: int = PAYDAY) -> dict[str, Column]:
    """Return columns describing a date's position in the weekly pay cycle."""
    return {
        "weekday": weekday(day),
        "is_payday": flag(weekday(day) == payday),
        "days_since_payday": days_since_payday(day, payday),
    }


def rent_cycle_columns(
    day: Column | str, due_day: int = RENT_DUE_DAY
) -> dict[str, Column]:
    """Return columns comparing a date's day of the month with the rent due day.

    ``days_to_rent_due`` is negative after the due day. A month without that day has no due date.
    """
    days_to_due = due_day - dayofmonth(day)
    return {
        "day_of_month": dayofmonth(day),
        "is_rent_due": flag(days_to_due == 0),
        "days_to_rent_due": days_to_due,
        "is_near_rent_due": flag(days_to_due.between(0, NEAR_RENT_DAYS)),
    }


def days_until_rent(day: Column | str, due_day: Column) -> Column:
    """Return the number of days until the first rent due date on or after ``day``.

    In short months, the due date is clamped to the last day of the month.
    """
    day = as_column(day)

    def due_date_in_month(date: Column) -> Column:
        return least(date_add(trunc(date, "month"), due_day - 1), last_day(date))

    current_due_date = due_date_in_month(day)
    next_due_date = when(current_due_date >= day, current_due_date).otherwise(
        due_date_in_month(add_months(day, 1))
    )
    return datediff(next_due_date, day)
