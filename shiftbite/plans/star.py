"""Jobs that build and audit the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shiftbite.operators import cleaning, quality, star
from shiftbite.operators.schema import ORDER_KEY, union_all
from shiftbite.parallel import map_concurrently, run_concurrently
from shiftbite.plans import uploads
from shiftbite.plans.inputs import read_exports, read_orders
from shiftbite.scratch import briefly_staged, stage_as_parquet
from shiftbite.sources import raw
from shiftbite.sources.tables import Warehouse

# Alias for a platform with no export. The unified history uses it when no aliases are configured.
UPLOAD_ALIASES = "nibble cart=NibbleCart"


def star_schema(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Model the cleaned orders as a fact table with platform, date and restaurant dimensions.

    Writes ``dim_platform``, ``dim_date``, ``dim_restaurant`` and ``fact_orders``.
    """
    warehouse = Warehouse(spark, output_dir)
    return warehouse.replace(
        "fact_orders", build_fact(read_orders(spark, input_dir), warehouse)
    )


def unified_order_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine uploaded and exported orders into one star schema.

    Loads new order files with ``ingest_order_files``, then writes ``fact_orders`` and the
    dimensions. Dimension members found only in uploads get surrogate keys after those from the
    exports, so the export keys match ``star_schema``. Export rows have ``record_no`` 0.
    """
    warehouse = Warehouse(spark, output_dir)
    platform_aliases = star.get_platform_aliases(spark, if_unset=UPLOAD_ALIASES)
    parsed_exports = cleaning.parse_and_validate_orders(read_exports(spark, input_dir))
    exported_orders = star.with_fact_columns(parsed_exports, platform_aliases)
    upload_source_no = len(raw.get_export_tables(spark)) + 1
    upload_records = uploads.ingest_order_files(spark, input_dir, warehouse.root)
    uploaded_orders = star.conform_uploaded_orders(
        upload_records, upload_source_no, platform_aliases
    )
    all_orders = union_all(
        [exported_orders.withColumn("record_no", lit(0).cast("long")), uploaded_orders]
    )

    with briefly_staged(spark, star.project_fact(all_orders, ["record_no"])) as orders:
        is_upload = col("source_no") == upload_source_no
        # Remap the sort key so that each upload sorts as a source and its records as source rows.
        upload_sort_columns = {
            "source_no": col("source_seq"),
            "source_seq": col("record_no"),
        }

        def write_dimension(dimension: star.Dimension) -> tuple[str, DataFrame]:
            export_members = stage_as_parquet(
                dimension.build(orders.filter(~is_upload))
            )
            new_members = dimension.build(
                orders.filter(is_upload).withColumns(upload_sort_columns),
                export_members,
            )
            return dimension.table, warehouse.replace(
                dimension.table, export_members.union(new_members)
            )

        dimensions = dict(map_concurrently(spark, write_dimension, star.DIMENSIONS))
        fact = star.build_fact_table(
            cleaning.flag_outliers(orders), dimensions, ["record_no"]
        )
        output_columns = dict.fromkeys([*ORDER_KEY, "record_no", *fact.columns])
        return warehouse.replace("fact_orders", fact.select(*output_columns))


def dim_platform(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign surrogate keys to canonical platform names in order of first appearance."""
    return star.PLATFORMS.build(read_orders(spark, input_dir))


def dim_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign surrogate keys to order dates in order of first appearance."""
    return star.DATES.build(read_orders(spark, input_dir))


def dim_restaurant(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign surrogate keys to restaurant names in order of first appearance, at any scale."""
    return star.RESTAURANTS.build(read_orders(spark, input_dir))


def fact_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the fact table's total, dated and monthly row counts.

    Writes ``fact_audit``, and the first ten order timestamps as ``fact_preview``.
    """
    orders = read_orders(spark, input_dir)
    tables = {
        "fact_audit": quality.monthly_row_counts(orders),
        "fact_preview": quality.preview_rows(orders, ["ordered_time"]),
    }
    return Warehouse(spark, output_dir).replace_all(tables)["fact_audit"]


def build_fact(
    orders: DataFrame, warehouse: Warehouse, census: DataFrame | None = None
) -> DataFrame:
    """Write the three dimension tables for ``orders`` and return the fact table referencing them.

    ``census`` holds the value counts of ``orders`` and is computed if omitted.
    """
    if census is None:
        census = stage_as_parquet(star.build_value_counts(orders))
    outlier_threshold, dimensions = run_concurrently(
        warehouse.spark,
        lambda: cleaning.compute_outlier_threshold(census, frequency="orders"),
        lambda: warehouse.replace_all(star.build_dimension_tables(census)),
    )
    return star.build_fact_table(
        cleaning.flag_outliers(orders, outlier_threshold), dimensions, census=census
    )
