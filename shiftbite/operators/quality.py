"""Data quality reports on missing, repaired, duplicate and inconsistent order data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    format_string,
    inline,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from shiftbite.functions.calendar import month_label
from shiftbite.functions.cells import number, text_value
from shiftbite.functions.times import repaired_time, parse_strict_timestamp
from shiftbite.operators.cleaning import CONTENT_COLUMNS, TIME_COLUMNS
from shiftbite.operators.joins import lookup_join
from shiftbite.operators.schema import ORDER_KEY, PERSON_KEY
from shiftbite.operators.sequences import with_row_number
from shiftbite.operators.summaries import sum_or_zero
from shiftbite.scratch import checkpoint_df, stage_as_parquet

AMOUNT_FIELDS = ("food_cost", "delivery_fee", "service_fee", "total_paid")
EXTRA_CHARGES = ("service_fee", "delivery_fee", "rider_tip", "deposit_return_scheme")

# The columns ending in _1 are a restaurant list pasted beside the orders, not part of any order.
FINGERPRINT_COLUMNS = (
    "source_no",
    *PERSON_KEY,
    *(name for name in CONTENT_COLUMNS if not name.endswith("_1")),
)


def missing_rates(
    rows: DataFrame, columns: Sequence[str] = CONTENT_COLUMNS
) -> DataFrame:
    """Compute each column's null count and null rate, ranked from most to fewest nulls."""
    counts = rows.agg(
        count("*").alias("total_rows"), *(count(c).alias(c) for c in columns)
    )
    sorted_counts = sort_array(
        array([struct(col(c).alias("filled"), lit(c).alias("name")) for c in columns])
    )
    null_count = col("total_rows") - col("column.filled")
    ranked = counts.select(
        "total_rows", posexplode(sorted_counts).alias("place", "column")
    )
    return ranked.select(
        col("column.name").alias("column_name"),
        "total_rows",
        null_count.alias("missing_rows"),
        try_divide(null_count, "total_rows").alias("missing_rate"),
        (col("place") + 1).alias("missing_rank"),
    )


def format_missing_rates_report(rates: DataFrame) -> DataFrame:
    """Format the output of :func:`missing_rates` as a text report in a ``value`` column."""
    percentage = coalesce(col("missing_rate") * 100, lit(0.0))
    line = format_string("- %s: %.1f%%", "column_name", percentage).alias("line")
    # The collected list is bounded: one line per column of the table.
    lines = array_join(
        sort_array(collect_list(struct("missing_rank", line)))["line"], "\n"
    )
    template = "Data quality of the clean orders\n\nRows: %d\n\nMissing values, worst first:\n%s"
    return rates.agg(format_string(template, F.max("total_rows"), lines).alias("value"))


def audit_timestamp_repairs(exports: DataFrame) -> DataFrame:
    """List each non-blank timestamp that fails strict parsing, and whether it was repaired."""
    unpivoted = exports.unpivot(list(ORDER_KEY), list(TIME_COLUMNS), "field", "cell")
    invalid = unpivoted.filter(
        parse_strict_timestamp("cell").isNull() & text_value("cell").isNotNull()
    )
    outcome = when(col("parsed_time").isNull(), "unparsable").otherwise("repaired")
    return invalid.withColumn("parsed_time", repaired_time("cell")).select(
        *ORDER_KEY,
        "field",
        text_value("cell").alias("raw_text"),
        outcome.alias("outcome"),
        "parsed_time",
    )


def profile_amount_fields(
    export: DataFrame, fields: Sequence[str] = AMOUNT_FIELDS
) -> DataFrame:
    """Count missing, valid and unparsable values and sum each amount field of a raw export."""
    amounts = export.withColumns({f"{field}_amount": number(field) for field in fields})

    def profile_field(field: str) -> Column:
        amount = col(f"{field}_amount")
        missing_count = count_if(amount.isNull() & text_value(field).isNull())
        return struct(
            lit(field).alias("field"),
            missing_count.alias("missing_cells"),
            count(amount).alias("valid_cells"),
            (count("*") - missing_count - count(amount)).alias("unparsable_cells"),
            sum_or_zero(amount).alias("total_amount"),
        )

    return amounts.agg(array(*map(profile_field, fields)).alias("tallies")).select(
        inline("tallies")
    )


def monthly_row_counts(fact: DataFrame) -> DataFrame:
    """Count rows per month, alongside the table's total and dated row counts."""
    monthly_counts = fact.groupBy(month_label("ordered_time").alias("month")).agg(
        count("*").alias("month_rows")
    )
    is_dated = col("month").isNotNull()
    # The collected list is bounded: one entry per calendar month, regardless of table size.
    totals = monthly_counts.agg(
        collect_list(when(is_dated, struct("month", "month_rows"))).alias("months"),
        F.sum("month_rows").alias("total_rows"),
        F.sum(when(is_dated, col("month_rows"))).alias("dated_rows"),
    )
    return totals.select(inline(sort_array("months")), "total_rows", "dated_rows")


def preview_rows(rows: DataFrame, columns: Sequence[str], limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows in load order."""
    return rows.select(*ORDER_KEY, *columns).orderBy(*ORDER_KEY).limit(limit)


def compute_fingerprints(
    orders: DataFrame, columns: Sequence[str] = FINGERPRINT_COLUMNS
) -> DataFrame:
    """Hash each order's content. JSON includes field names, so nulls cannot shift other values."""
    digest = sha2(to_json(struct(*columns)), 256)
    return orders.select(*ORDER_KEY, *PERSON_KEY, digest.alias("fingerprint"))


def with_content_ids(fingerprinted: DataFrame) -> DataFrame:
    """Add an ``order_id`` built from the fingerprint and the row number among its duplicates.

    The ID is unique per row and stable when other orders are added, removed or reordered.
    """
    numbered = with_row_number(
        fingerprinted, ["fingerprint"], ["source_seq"], "order_id"
    )
    return numbered.withColumn("order_id", concat_ws("-", "fingerprint", "order_id"))


def find_duplicates(fingerprinted: DataFrame) -> DataFrame:
    """Return the orders that share a fingerprint, numbered within each duplicate group."""
    duplicate_groups = stage_as_parquet(
        fingerprinted.groupBy("fingerprint")
        .agg(count("*").alias("copies"), F.min("source_seq").alias("first_seq"))
        .filter(col("copies") > 1)
    )
    duplicates = checkpoint_df(
        lookup_join(
            fingerprinted, duplicate_groups, ["fingerprint"], ORDER_KEY, "inner"
        )
    )
    return with_row_number(
        duplicates, ["fingerprint"], ["source_seq"], "occurrence"
    ).select(
        *ORDER_KEY, *PERSON_KEY, "copies", "occurrence", "first_seq", "fingerprint"
    )


def find_payment_mismatches(orders: DataFrame) -> DataFrame:
    """Return the orders whose total differs from their charges or tenders by at least a cent."""

    def zero_if_null(name: str) -> Column:
        return coalesce(name, lit(0.0))

    charge_diff = col("total_paid") - col("food_cost")
    for charge in EXTRA_CHARGES:
        charge_diff -= zero_if_null(charge)
    tender_diff = (
        col("total_paid") - col("paid_with_visa") - zero_if_null("paid_with_voucher")
    )
    gaps = orders.select(
        *ORDER_KEY,
        *PERSON_KEY,
        "total_paid",
        F.round(charge_diff + zero_if_null("discount"), 2).alias("charge_gap"),
        F.round(tender_diff, 2).alias("tender_gap"),
    )
    return gaps.filter((col("charge_gap") != 0) | (col("tender_gap") != 0))
