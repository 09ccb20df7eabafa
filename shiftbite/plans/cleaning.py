"""Jobs that clean the order exports, report on data quality and publish the results."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shiftbite.operators import cleaning, privacy, quality
from shiftbite.operators.schema import ORDER_KEY, PERSON_KEY, union_all
from shiftbite.plans.inputs import read_exports, read_orders
from shiftbite.scratch import stage_as_parquet
from shiftbite.sources import raw
from shiftbite.sources.tables import Warehouse

SECRET_SETTING = "spark.shiftbite.pseudonym.secret"


def clean_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the exports into one typed table with repaired timestamps and delivery anomaly flags.

    Writes ``orders_clean`` and ``data_quality_report``.
    """
    warehouse = Warehouse(spark, output_dir)
    orders = warehouse.replace(
        "orders_clean", cleaning.clean_orders(read_exports(spark, input_dir))
    )
    warehouse.replace("data_quality_report", quality.missing_rates(orders))
    return orders


def data_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the columns of the cleaned orders by missing-value rate."""
    return quality.missing_rates(cleaning.clean_orders(read_exports(spark, input_dir)))


def repair_timestamps(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every malformed order or delivery timestamp and whether it could be repaired."""
    return quality.audit_timestamp_repairs(read_exports(spark, input_dir))


def coerce_amounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the valid, missing and unparseable monetary values in each export."""
    return union_all(
        quality.profile_amount_fields(table.read(spark, input_dir)).select(
            lit(source_no).alias("source_no"), "*"
        )
        for source_no, table in enumerate(raw.get_export_tables(spark), start=1)
    )


def duplicate_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the duplicate orders caused by overlapping exports."""
    orders = cleaning.clean_orders(read_exports(spark, input_dir))
    return quality.find_duplicates(
        stage_as_parquet(quality.compute_fingerprints(orders))
    )


def payment_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the orders whose total does not match their charges or the amount tendered."""
    return quality.find_payment_mismatches(read_orders(spark, input_dir))


def export_clean_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned orders as CSV with day-first timestamps, and read the files back.

    Writes ``csv/orders_clean``. Returns the columns most likely to be corrupted by a CSV round
    trip, with timestamps as the strings that were written.
    """
    orders = cleaning.clean_orders(read_exports(spark, input_dir))
    dataset = Warehouse(spark, output_dir).csv("orders_clean")
    return dataset.replace(cleaning.format_times_day_first(orders)).select(
        *ORDER_KEY,
        *PERSON_KEY,
        *cleaning.TIME_COLUMNS,
        "restaurant_name",
        "deliver_address",
        "total_paid",
        "delivery_time_bad",
    )


def publish_pseudonymous_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Publish pseudonymized orders, without subject IDs, addresses or card digits.

    Overwrites ``orders_shareable`` as a plain Parquet directory, so no keys derived from a previous
    secret are retained. Person keys are stable for a given ``secret``, which defaults to the
    ``spark.shiftbite.pseudonym.secret`` setting. If that is also unset, a random secret is
    generated for this session, so its keys cannot be linked to any other published dataset.
    """
    if secret is None and spark.conf.get(SECRET_SETTING, None) is None:
        spark.conf.set(SECRET_SETTING, secrets.token_hex(32))
    pseudonymized_df = privacy.pseudonymize(
        read_orders(spark, input_dir),
        spark.conf.get(SECRET_SETTING) if secret is None else secret,
    )
    dataset = Warehouse(spark, output_dir).publication("orders_shareable", "parquet")
    return dataset.replace(pseudonymized_df)
