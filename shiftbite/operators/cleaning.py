"""Clean raw platform exports into one typed orders table with delivery anomaly flags."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from shiftbite.functions.cells import block_filter_pushdown, number, text_value
from shiftbite.functions.times import (
    truncate_to_minute,
    format_day_first,
    minutes_between,
    repaired_time,
)
from shiftbite.operators.schema import (
    ORDER_KEY,
    PERSON_KEY,
    union_all,
    add_missing_columns,
)
from shiftbite.operators.summaries import quantile, summarize

# A delivery at least this many calendar years from its order is treated as a typo. A difference of
# one year can be valid on New Year's Eve.
YEAR_MISMATCH_THRESHOLD = 2
# Deliveries slower than this quantile of all deliveries are outliers.
OUTLIER_QUANTILE = 0.995

# Maps every supported export column to its parser.
COLUMN_PARSERS = {
    "platform": text_value,
    "order_number": text_value,
    "ordered_time": repaired_time,
    "delivered_time": repaired_time,
    "order_status": text_value,
    "restaurant_name": text_value,
    "restaurant_category": text_value,
    "restaurant_type": text_value,
    "payment_type": text_value,
    "deliver_address": text_value,
    "items_count": number,
    "food_cost": number,
    "service_fee": number,
    "delivery_fee": number,
    "rider_tip": number,
    "deposit_return_scheme": number,
    "paid_with_voucher": number,
    "paid_with_visa": number,
    "total_paid": number,
    "restaurant_name_1": text_value,
    "restaurant_category_1": text_value,
    "restaurant_type_1": text_value,
    "discount": number,
}
TIME_COLUMNS = ("ordered_time", "delivered_time")
DERIVED_COLUMNS = (
    "delivery_before_order",
    "year_diff",
    "year_mismatch",
    "delivery_time_bad",
    "delivery_minutes",
    "delivery_minutes_outlier",
    "order_date",
    "order_hour",
    "order_weekday",
)
CONTENT_COLUMNS = (*COLUMN_PARSERS, *DERIVED_COLUMNS)
CLEAN_COLUMNS = (*ORDER_KEY, *PERSON_KEY, *CONTENT_COLUMNS)


def union_exports(exports: Iterable[DataFrame]) -> DataFrame:
    """Union the raw string-typed exports, numbering them by ``source_no`` in input order."""
    combined = union_all(
        df.withColumn("source_no", lit(source_no))
        for source_no, df in enumerate(exports, 1)
    )
    return add_missing_columns(combined, dict.fromkeys(COLUMN_PARSERS, "string"))


def parse_columns(exports: DataFrame) -> DataFrame:
    """Parse each string column to its type. Invalid values become null; no rows are dropped."""
    return exports.withColumns(
        {
            name: block_filter_pushdown(parser(name))
            for name, parser in COLUMN_PARSERS.items()
        }
    )


def flag_delivery_times(orders: DataFrame) -> DataFrame:
    """Flag delivery times that are inconsistent with the order time. Flags are never null."""
    is_before_order = expr("coalesce(delivered_time < ordered_time, false)")
    year_diff = expr("year(delivered_time) - year(ordered_time)")
    has_year_gap = coalesce(F.abs(year_diff) >= YEAR_MISMATCH_THRESHOLD, lit(False))
    return orders.withColumns(
        {
            "delivery_before_order": is_before_order,
            "year_diff": year_diff,
            "year_mismatch": ~year_diff.eqNullSafe(0),
            "delivery_time_bad": is_before_order | has_year_gap,
        }
    )


def mask_flagged(rows: DataFrame, flag: str, *columns: str) -> DataFrame:
    """Set ``columns`` to null in flagged rows, without dropping the rows."""
    return rows.withColumns({name: when(~col(flag), col(name)) for name in columns})


def with_delivery_minutes(orders: DataFrame) -> DataFrame:
    """Add the fractional minutes from order to delivery."""
    return orders.withColumn("delivery_minutes", minutes_between(*TIME_COLUMNS))


def with_calendar_parts(orders: DataFrame) -> DataFrame:
    """Add the date, hour and English weekday name of the order time."""
    return orders.withColumns(
        {
            "order_date": expr("date(ordered_time)"),
            "order_hour": expr("hour(ordered_time)"),
            "order_weekday": expr("date_format(date(ordered_time), 'EEEE')"),
        }
    )


def parse_and_validate_orders(exports: DataFrame) -> DataFrame:
    """Apply all row-level cleaning. Requires no shuffle and supports streaming DataFrames."""
    return with_validated_times(parse_columns(exports))


def with_validated_times(orders: DataFrame) -> DataFrame:
    """Flag and mask invalid delivery times, then add the duration and calendar columns.

    The duration is computed before the timestamps are truncated to the minute.
    """
    return (
        orders.transform(flag_delivery_times)
        .transform(mask_flagged, "delivery_time_bad", "delivered_time")
        .transform(with_delivery_minutes)
        .withColumns({name: truncate_to_minute(name) for name in TIME_COLUMNS})
        .transform(with_calendar_parts)
    )


def compute_outlier_threshold(
    orders: DataFrame,
    probability: float = OUTLIER_QUANTILE,
    frequency: str | None = None,
) -> float:
    """Compute the exact quantile of delivery minutes in one pass, or infinity if there are none."""
    threshold_df = summarize(
        orders,
        [],
        {"cap": quantile(probability)},
        "delivery_minutes",
        frequency=frequency,
    )
    return threshold_df.fillna(math.inf).collect()[0].cap


def flag_outliers(
    orders: DataFrame, threshold: float | None = None, mask_duration: bool = False
) -> DataFrame:
    """Flag deliveries strictly slower than ``threshold`` and set their delivery time to null.

    The threshold defaults to :func:`compute_outlier_threshold` of these orders. Outliers keep their
    ``delivery_minutes``, and so count in the delivery KPIs, unless ``mask_duration`` is set.
    """
    is_outlier = col("delivery_minutes") > (
        compute_outlier_threshold(orders) if threshold is None else threshold
    )
    columns_to_mask = (
        ["delivered_time", "delivery_minutes"] if mask_duration else ["delivered_time"]
    )
    flagged = orders.withColumn(
        "delivery_minutes_outlier", coalesce(is_outlier, lit(False))
    )
    return mask_flagged(flagged, "delivery_minutes_outlier", *columns_to_mask)


def clean_orders(exports: DataFrame, mask_duration: bool = False) -> DataFrame:
    """Build the clean orders table from the output of :func:`union_exports`."""
    return flag_outliers(
        parse_and_validate_orders(exports), mask_duration=mask_duration
    ).select(*CLEAN_COLUMNS)


def format_times_day_first(orders: DataFrame) -> DataFrame:
    """Format both timestamps as day-first strings for publishing, matching the exports."""
    return orders.withColumns({name: format_day_first(name) for name in TIME_COLUMNS})


def filter_dated(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null order time."""
    return orders.filter("ordered_time IS NOT NULL")


def filter_dated_with_total(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null order time and total."""
    return filter_dated(orders).filter("total_paid IS NOT NULL")
